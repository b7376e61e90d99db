"""Load ZIP areas from the tab-delimited gazetteer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgervane.errors import BadInputError, MissingInputError
from ledgervane.functions.parsing import parse_double
from ledgervane.period import BOOKS_CLOSED_AT
from ledgervane.plans.catalog import job
from ledgervane.plans.loads.audit import GAZETTEER_TARGET, log_attempts, log_failure
from ledgervane.plans.loads.staging import GAZETTEER_PATH, read_landed_files
from ledgervane.schemas import GAZETTEER_COLUMNS
from ledgervane.session import staged
from ledgervane.sinks.warehouse import Warehouse, publish_view
from ledgervane.sources.delimited import (
    TSV,
    read_validated_records,
    split_valid_and_rejected,
)
from ledgervane.sources.landing import path_equals, get_latest_listings


def store_gazetteer(
    files: DataFrame,
    warehouse: Warehouse,
    path: str = GAZETTEER_PATH,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Overwrite the raw `gazetteer` table and log the attempt. A missing file or any invalid record fails the load."""
    records = read_validated_records(
        get_latest_listings(files.filter(path_equals(path))), TSV, GAZETTEER_COLUMNS
    )
    observation = Observation()
    with staged(
        records.observe(
            observation, F.count("*").alias("rows"), F.count("reason").alias("faults")
        )
    ) as validated_df:
        parsed = split_valid_and_rejected(validated_df)
        error_count = observation.get["faults"]
        if not observation.get["rows"]:
            raise MissingInputError(f"The gazetteer {path} has not landed.")
        if error_count:
            log_failure(warehouse, GAZETTEER_TARGET, parsed.versions, now)
            first_reject = parsed.rejects.orderBy("record_no").first()
            cause = (
                f"{first_reject.reason} in {first_reject.bad_column}"
                if first_reject.bad_column
                else first_reject.reason
            )
            raise BadInputError(
                f"{path} has {error_count} bad record(s); the first is number {first_reject.record_no}: {cause}."
            )
        areas = parsed.rows.select("file_path", "record_no", "typed.*", "extra_columns")
        gazetteer = warehouse.table("gazetteer").replace(areas)
        log_attempts(warehouse, GAZETTEER_TARGET, parsed.versions, now)
    return gazetteer


def zip_areas(gazetteer: DataFrame) -> DataFrame:
    """Return the gazetteer with descriptive column names, parsed centroids and the total area."""
    return gazetteer.select(
        F.col("geoid").alias("zcta5"),
        "geoid",
        F.col("aland").alias("land_area_m2"),
        F.col("awater").alias("water_area_m2"),
        F.col("aland_sqmi").alias("land_area_sqmi"),
        F.col("awater_sqmi").alias("water_area_sqmi"),
        parse_double(F.col("intptlat")).alias("centroid_lat"),
        parse_double(F.col("intptlong")).alias("centroid_lon"),
        (F.col("aland_sqmi") + F.col("awater_sqmi")).alias("total_area_sqmi"),
    )


@job
def load_zip_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    path: str = GAZETTEER_PATH,
    now: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Load the gazetteer with strict validation and publish the `zip_areas` view over it."""
    files = read_landed_files(spark, data_dir, "gazetteer_files", landing_dir)
    return publish_view(
        zip_areas(store_gazetteer(files, Warehouse(spark, output_dir), path, now)),
        "zip_areas",
    )
