"""Daily high temperatures per supplier ZIP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import clamp, coalesce_zero
from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group
from ledgervane.operators.spatial import SpatialIndex
from ledgervane.plans.catalog import job
from ledgervane.plans.suppliers.zips import (
    broadcast_if_small,
    read_supplier_positions,
    extract_supplier_zips,
)
from ledgervane.plans.weather.readings import (
    STATION_ID,
    is_plausible,
    extract_metric_highs,
    read_reported_highs,
    get_latest_valid_highs,
)
from ledgervane.plans.weather.stations import (
    RANKED_STATIONS,
    filter_to_mapped_stations,
    rank_nearest_stations,
    read_station_map,
    get_station_positions,
)
from ledgervane.session import checkpoint, run_concurrently
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input

SHORTLIST_SIZE = 10

_ZIP_DAY_KEY = ["zip", "wx_date"]
_RESULT_COLUMNS = [*_ZIP_DAY_KEY, "station_id", "distance_km", "high_temp"]


def map_highs_to_zips(station_map: DataFrame, highs: DataFrame) -> DataFrame:
    """Join each reported high to its station's supplier ZIPs. A small map is broadcast to avoid shuffling readings."""
    zip_stations = broadcast_if_small(station_map.select("zip", "station_id"))
    return highs.join(zip_stations, "station_id").select("zip", "wx_date", "high_temp")


def _date_range_aggregates() -> list[Column]:
    return [F.min("wx_date").alias("first_date"), F.max("wx_date").alias("last_date")]


def store_zip_weather(
    station_map: DataFrame, highs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the `zip_weather` table and report its date range."""
    return warehouse.table("zip_weather").replace(
        map_highs_to_zips(station_map, highs), report=_date_range_aggregates()
    )


def interpolate_highs(
    ranked_stations: DataFrame, daily: DataFrame, count: int
) -> DataFrame:
    """Average the valid highs of the `count` ranked stations per ZIP and day, weighted by inverse squared distance."""
    weight = F.col("weight")
    high = F.col("high_temp").cast("double")
    weights = ranked_stations.select(
        "zip",
        "station_id",
        F.pow(F.greatest("distance_km", F.lit(1.0)), -2).alias("weight"),
    )
    # Clamp so that floating-point error cannot push the mean outside the range of its inputs.
    weighted_mean = clamp(
        F.sum(weight * high) / F.sum(weight), F.min(high), F.max(high)
    )
    highs = get_latest_valid_highs(
        filter_to_mapped_stations(daily, ranked_stations, count)
    )
    return (
        skew_join(highs, broadcast_if_small(weights, count), ["station_id"])
        .groupBy("zip", F.col("observation_date").alias("wx_date"))
        .agg(
            F.count("*").cast("int").alias("station_count"),
            weighted_mean.alias("high_temp"),
        )
    )


def find_nearest_reported_highs(
    zip_days: DataFrame,
    positions: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """For each distinct `zip` and `wx_date`, return the valid high from the nearest station that has one.

    Most rows match the nearest station with any valid reading. Unmatched rows fall back to the rest of
    the `shortlist` nearest stations, and only those still unmatched are searched against all stations
    reporting that day. ZIPs without a position are dropped, and the result is empty if no station has
    valid coordinates.
    """
    valid_stations = get_station_positions(stations)
    daily = daily.filter(is_plausible("tmax"))
    reporting_stations = skew_join(
        valid_stations,
        daily.select("station_id").distinct(),
        ["station_id"],
        "left_semi",
    )
    geocoded_zip_days = skew_join(
        zip_days.distinct(), positions.select("zip").distinct(), ["zip"], "left_semi"
    )
    lookup_keys, ranked_stations = run_concurrently(
        daily.sparkSession,
        lambda: checkpoint(geocoded_zip_days.filter(valid_stations.exists())),
        lambda: checkpoint(
            SpatialIndex(reporting_stations, "station_id").nearest(
                positions, "zip", shortlist
            )
        ),
    )
    is_nearest = F.col("place") == 1
    is_matched = F.col("high_temp").isNotNull()
    first_pass = checkpoint(
        _join_station_highs(
            lookup_keys, ranked_stations.filter(is_nearest), 1, daily, "left"
        ).select(*_RESULT_COLUMNS)
    )
    unmatched_keys = first_pass.filter(~is_matched).select(*_ZIP_DAY_KEY)
    shortlist_matches = _join_station_highs(
        unmatched_keys,
        ranked_stations.filter(~is_nearest),
        shortlist - 1,
        daily,
        "inner",
    )
    second_pass = checkpoint(
        _join_results(
            unmatched_keys, top_per_group(shortlist_matches, _ZIP_DAY_KEY, ["place"], 1)
        )
    )
    results = first_pass.filter(is_matched).union(second_pass)

    remaining_keys = second_pass.filter(~is_matched).select(*_ZIP_DAY_KEY)
    remaining_dates = remaining_keys.select(
        F.col("wx_date").alias("observation_date")
    ).distinct()
    # Safe to broadcast: there is at most one row per calendar day.
    fallback_readings = skew_join(
        daily, F.broadcast(remaining_dates), remaining_dates.columns, "left_semi"
    )
    if fallback_readings.isEmpty():
        return results
    daily_index = SpatialIndex(
        skew_join(
            _get_station_highs(fallback_readings), valid_stations, ["station_id"]
        ),
        "station_id",
        within=["wx_date"],
    )
    fallback_matches = daily_index.nearest(
        skew_join(remaining_keys, positions.distinct(), ["zip"]), "zip"
    )
    return results.filter(is_matched).union(
        _join_results(remaining_keys, fallback_matches)
    )


def _get_station_highs(daily: DataFrame) -> DataFrame:
    return get_latest_valid_highs(daily).select(
        "station_id", F.col("observation_date").alias("wx_date"), "high_temp"
    )


def _join_station_highs(
    zip_days: DataFrame,
    ranked_stations: DataFrame,
    stations_per_zip: int,
    daily: DataFrame,
    how: str,
) -> DataFrame:
    """Join each distinct ZIP and day to the ZIP's ranked stations and their highs for that day."""
    candidates = skew_join(
        zip_days, broadcast_if_small(ranked_stations, stations_per_zip), ["zip"], how
    )
    # Each station and day matches a ZIP at most once, so no skew handling is needed. A plain join reuses
    # the partitioning from deduplicating the readings.
    return candidates.join(
        _get_station_highs(
            filter_to_mapped_stations(daily, ranked_stations, stations_per_zip)
        ),
        ["station_id", "wx_date"],
        how,
    )


def _join_results(zip_days: DataFrame, matches: DataFrame) -> DataFrame:
    return zip_days.join(matches, _ZIP_DAY_KEY, "left").select(*_RESULT_COLUMNS)


@job
def zip_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    map_dir: str | None = None,
    station_column: str = STATION_ID,
) -> DataFrame:
    """Store the daily highs for each supplier ZIP, taken from its nearest station."""
    highs = read_reported_highs(spark, data_dir, station_column)
    station_map = read_station_map(spark, data_dir, map_dir, station_column)
    return store_zip_weather(station_map, highs, Warehouse(spark, output_dir))


@job
def zip_weather_from_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "TMAX",
    value_column: str = "metric_value",
) -> DataFrame:
    """Store the daily highs for each supplier ZIP from the long-format metrics feed."""
    highs = extract_metric_highs(
        read_input(spark, data_dir, "weather_metrics", declared=False),
        metric,
        value_column,
    )
    return store_zip_weather(
        read_station_map(spark, data_dir), highs, Warehouse(spark, output_dir)
    )


@job
def weather_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and row count of `zip_weather` without building the table."""
    highs = read_reported_highs(spark, data_dir)
    station_stats = highs.groupBy("station_id").agg(
        *_date_range_aggregates(), F.count("*").alias("readings")
    )
    return station_stats.join(
        broadcast_if_small(read_station_map(spark, data_dir)), "station_id"
    ).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        coalesce_zero(F.sum("readings")).alias("row_count"),
    )


@job
def zip_high_interpolated(
    spark: SparkSession, data_dir: str, count: int = RANKED_STATIONS
) -> DataFrame:
    """Estimate each supplier ZIP's daily high from its nearest stations, using inverse distance weighting."""
    positions = read_supplier_positions(spark, data_dir)
    stations = read_input(spark, data_dir, "weather_stations")
    ranked_stations = checkpoint(rank_nearest_stations(positions, stations, count))
    return interpolate_highs(
        ranked_stations, read_input(spark, data_dir, "weather_daily"), count
    )


@job
def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supplier ZIP and transaction date, return the high from the nearest station that reported one."""
    supplier_days = (
        read_input(spark, data_dir, "invoice_ledger")
        .select("supplier_id", "transaction_date")
        .dropna()
        .distinct()
    )
    zips = extract_supplier_zips(
        read_input(spark, data_dir, "supplier_master")
    ).distinct()
    zip_days = (
        skew_join(supplier_days, zips, ["supplier_id"])
        .select("zip5", "transaction_date")
        .toDF("zip", "wx_date")
    )
    positions = read_supplier_positions(spark, data_dir)
    stations = read_input(spark, data_dir, "weather_stations")
    return find_nearest_reported_highs(
        zip_days, positions, stations, read_input(spark, data_dir, "weather_daily")
    )
