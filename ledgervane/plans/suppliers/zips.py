"""Normalize supplier postal codes to five-digit ZIPs and geocode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.geo import is_valid_coordinate
from ledgervane.functions.postal import (
    ZIP_LENGTH,
    digits_only,
    pad_zip,
    zip5,
    zip5_or_null,
)
from ledgervane.operators.joins import skew_join
from ledgervane.plans.catalog import job
from ledgervane.sinks.warehouse import publish_view
from ledgervane.sources.inputs import read_input

POSTAL_CODE = "postalpostalcode"

_ZIP_PLUS_FOUR_LENGTH = 9
_MAX_BROADCAST_ROWS_PER_ZIP = 10


def broadcast_if_small(df: DataFrame, rows_per_zip: int = 1) -> DataFrame:
    """Broadcast `df` if its maximum number of rows per supplier ZIP is small; otherwise let Spark shuffle it.

    A supplier ZIP has five digits, so there are at most 100,000 distinct ZIPs regardless of data volume.
    """
    return F.broadcast(df) if rows_per_zip <= _MAX_BROADCAST_ROWS_PER_ZIP else df


def get_distinct_zips(suppliers: DataFrame) -> DataFrame:
    """Return the distinct ZIPs from postal codes that contain at least one digit."""
    return suppliers.select(zip5_or_null(POSTAL_CODE).alias("zip")).dropna().distinct()


def extract_supplier_zips(suppliers: DataFrame) -> DataFrame:
    """Return `supplier_id` and `zip5` for every row with a non-blank postal code, keeping duplicates."""
    with_postal_code = suppliers.filter(F.trim(POSTAL_CODE) != "")
    return with_postal_code.select(
        F.col("supplierid").alias("supplier_id"), zip5(POSTAL_CODE).alias("zip5")
    )


def extract_centroids(
    areas: DataFrame, lat_column: str = "intptlat", lon_column: str = "intptlong"
) -> DataFrame:
    """Return `zip`, `zip_lat` and `zip_lon` for every area with a `geoid`, keeping duplicates and null coordinates."""
    return areas.filter(F.col("geoid").isNotNull()).select(
        pad_zip(F.trim("geoid")).alias("zip"),
        F.col(lat_column).alias("zip_lat"),
        F.col(lon_column).alias("zip_lon"),
    )


def zip_positions(area_centroids: DataFrame) -> DataFrame:
    """Return `zip`, `lat` and `lon` for the centroids with valid coordinates."""
    positions = area_centroids.select(
        "zip", F.col("zip_lat").alias("lat"), F.col("zip_lon").alias("lon")
    )
    return positions.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))


def get_supplier_positions(
    suppliers: DataFrame, area_centroids: DataFrame
) -> DataFrame:
    """Return the coordinates of ZIPs with at least one supplier."""
    return zip_positions(area_centroids).join(
        broadcast_if_small(get_distinct_zips(suppliers)), "zip", "left_semi"
    )


def read_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_centroids(read_input(spark, data_dir, "zip_gazetteer"))


def read_supplier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_supplier_positions(
        read_input(spark, data_dir, "supplier_master"), read_centroids(spark, data_dir)
    )


def classify_postal_code_quality(
    suppliers: DataFrame, area_centroids: DataFrame
) -> DataFrame:
    """Return the geocoding status of each distinct supplier and postal code pair."""
    postal_code = F.col("postal_code")
    digit_count = F.length(digits_only("postal_code"))
    supplier_codes = (
        suppliers.select("supplierid", POSTAL_CODE)
        .toDF("supplier_id", "postal_code")
        .distinct()
    )
    has_position = (
        F.count_if(is_valid_coordinate(F.col("zip_lat"), F.col("zip_lon"))) > 0
    )
    zip_lookup = area_centroids.groupBy("zip").agg(has_position.alias("has_position"))
    status = (
        F.when(postal_code.isNull() | (F.trim(postal_code) == ""), "missing")
        .when(F.col("zip").isNull(), "no_digits")
        .when(F.col("has_position").isNull(), "unknown_zip")
        .when(~F.col("has_position"), "no_centroid")
        .otherwise("located")
    )
    has_invalid_length = postal_code.isNotNull() & ~digit_count.isin(
        0, ZIP_LENGTH, _ZIP_PLUS_FOUR_LENGTH
    )
    return skew_join(
        supplier_codes.withColumn("zip", zip5_or_null(postal_code)),
        zip_lookup,
        ["zip"],
        "left",
    ).select(
        *supplier_codes.columns,
        "zip",
        status.alias("status"),
        has_invalid_length.alias("odd_length"),
    )


@job
def supplier_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of distinct five-digit ZIPs derived from supplier postal codes."""
    return publish_view(
        get_distinct_zips(read_input(spark, data_dir, "supplier_master")),
        "supplier_zips",
    )


@job
def supplier_zip5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that maps each supplier row to a five-digit ZIP."""
    return publish_view(
        extract_supplier_zips(read_input(spark, data_dir, "supplier_master")),
        "supplier_zip5",
    )


@job
def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that maps each gazetteer area to a five-character ZIP and its centroid."""
    return publish_view(read_centroids(spark, data_dir), "zip_centroids")


@job
def postal_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which supplier postal codes can be geocoded, with a failure reason for the rest."""
    return classify_postal_code_quality(
        read_input(spark, data_dir, "supplier_master"), read_centroids(spark, data_dir)
    )
