"""Geographic regions of suppliers, for regional spend and weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.operators.kmeans import with_centre
from ledgervane.operators.ranking import top_per_group
from ledgervane.plans.catalog import job
from ledgervane.plans.suppliers.zips import read_supplier_positions

NUM_REGIONS = 8


def assign_regions(positions: DataFrame, regions: int = NUM_REGIONS) -> DataFrame:
    """Assign each ZIP a region and cluster centre using k-means. Regions are numbered in order of their lowest ZIP."""
    clustered = with_centre(
        top_per_group(positions, ["zip"], ["lat", "lon"], 1).drop("place"), regions
    )
    min_zips = clustered.groupBy("cluster").agg(F.min("zip").alias("zip")).collect()
    sorted_clusters = F.lit(
        [row.cluster for row in sorted(min_zips, key=lambda row: row.zip)]
    ).cast("array<int>")
    region_id = F.array_position(sorted_clusters, F.col("cluster")).cast("int")
    return clustered.select(
        "zip", region_id.alias("region_id"), "centre_lat", "centre_lon"
    )


@job
def supplier_regions(
    spark: SparkSession, data_dir: str, regions: int = NUM_REGIONS
) -> DataFrame:
    """Cluster the supplier ZIPs into geographic regions."""
    return assign_regions(read_supplier_positions(spark, data_dir), regions)
