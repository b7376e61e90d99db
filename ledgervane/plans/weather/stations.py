"""Weather stations and their mapping to ZIP areas."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.geo import is_valid_coordinate
from ledgervane.functions.parsing import parse_double
from ledgervane.operators.columns import first_existing_column
from ledgervane.operators.joins import skew_join
from ledgervane.operators.linkage import with_cluster
from ledgervane.operators.spatial import SpatialIndex, distance_ordering
from ledgervane.period import YEAR_START
from ledgervane.plans.catalog import job
from ledgervane.plans.suppliers.zips import (
    broadcast_if_small,
    read_centroids,
    read_supplier_positions,
    zip_positions,
)
from ledgervane.plans.weather.readings import STATION_ID, is_plausible
from ledgervane.session import checkpoint, run_concurrently
from ledgervane.sinks.warehouse import Warehouse, publish_view
from ledgervane.sources.inputs import read_input

RANKED_STATIONS = 5
COVERAGE_RADIUS_KM = 50.0
SITE_STEP_KM = 1.0

_DAYS_PER_WORD = 64


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return `station_id`, `lat` and `lon` for stations with numeric, in-range coordinates."""
    lat, lon = (
        parse_double(F.trim(F.col(name).cast("string")))
        for name in ("latitude", "longitude")
    )
    positions = stations.select("station_id", lat.alias("lat"), lon.alias("lon"))
    return positions.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))


def build_station_index(stations: DataFrame) -> SpatialIndex:
    return SpatialIndex(get_station_positions(stations), "station_id")


def find_nearest_stations(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return `zip`, `station_id` and `distance_km` for each ZIP's nearest station, with no distance limit."""
    return build_station_index(stations).nearest(positions, "zip").drop("place")


def rank_nearest_stations(
    positions: DataFrame, stations: DataFrame, count: int = RANKED_STATIONS
) -> DataFrame:
    return (
        build_station_index(stations)
        .nearest(positions, "zip", count)
        .select("zip", "place", "station_id", "distance_km")
    )


def _compute_station_map(
    spark: SparkSession, data_dir: str, station_column: str
) -> DataFrame:
    stations = read_input(
        spark, data_dir, "weather_stations", declared=station_column == STATION_ID
    )
    stations_with_id = stations.withColumn(
        STATION_ID, first_existing_column(stations, [station_column])
    )
    return find_nearest_stations(
        read_supplier_positions(spark, data_dir), stations_with_id
    )


def read_station_map(
    spark: SparkSession,
    data_dir: str,
    map_dir: str | None = None,
    station_column: str = STATION_ID,
) -> DataFrame:
    """Read each supplier ZIP's nearest station from the batch output in `map_dir`, or compute and checkpoint it."""
    if map_dir:
        return Warehouse(spark, map_dir).table("nearest_station").read()
    return checkpoint(_compute_station_map(spark, data_dir, station_column))


def filter_to_mapped_stations(
    readings: DataFrame, station_map: DataFrame, stations_per_zip: int = 1
) -> DataFrame:
    """Keep readings from stations mapped to a supplier ZIP. A small map is broadcast to filter before any shuffle."""
    return readings.join(
        broadcast_if_small(station_map.select(STATION_ID), stations_per_zip),
        STATION_ID,
        "left_semi",
    )


def refresh_station_map(
    warehouse: Warehouse, positions: DataFrame, stations: DataFrame, is_new: Column
) -> DataFrame:
    """Incrementally refresh `station_map` and return it with each ZIP's `previous_station_id`.

    A stored row is retained if its ZIP is still in `positions` and neither its centroid nor its station has
    changed. The remaining ZIPs are first mapped to stations that are not new. All ZIPs are then compared against
    only the new stations and those added or moved since `mapped_stations`, the snapshot from the last refresh.
    """
    map_table = warehouse.table("station_map")
    snapshot_table = warehouse.table("mapped_stations")
    position_hash = F.xxhash64("lat", "lon")
    centroid_hashes = (
        positions.distinct()
        .groupBy("zip")
        .agg(F.bit_xor(position_hash).alias("centroid_hash"))
    )
    station_hashes = get_station_positions(stations).select(
        STATION_ID, position_hash.alias("place_hash")
    )

    def map_to_nearest(candidates: DataFrame, zips: DataFrame) -> DataFrame:
        return find_nearest_stations(zips, candidates).join(
            broadcast_if_small(centroid_hashes), "zip"
        )

    # If the last refresh stopped between the two table writes, they are inconsistent and need a full rebuild.
    if map_table.note("refresh") is not None and map_table.note(
        "refresh"
    ) == snapshot_table.note("refresh"):
        unchanged_stations = skew_join(
            station_hashes, snapshot_table.read(), station_hashes.columns, "left_semi"
        )
        unchanged_zips = skew_join(
            map_table.read(), centroid_hashes, centroid_hashes.columns, "left_semi"
        )
        retained_map = skew_join(
            unchanged_zips, unchanged_stations, [STATION_ID], "left_semi"
        )
        unmapped_zips = skew_join(positions, retained_map, ["zip"], "left_anti")
        base_map = retained_map.unionByName(
            map_to_nearest(stations.filter(~is_new), unmapped_zips)
        )
        changed_stations = skew_join(
            stations.filter(~is_new), unchanged_stations, [STATION_ID], "left_anti"
        )
        candidate_stations = stations.filter(is_new).union(changed_stations)
    else:
        base_map, candidate_stations = map_to_nearest(
            stations.filter(~is_new), positions
        ), stations.filter(is_new)

    previous_map, candidate_map = run_concurrently(
        warehouse.spark,
        lambda: map_table.replace(base_map),
        lambda: map_to_nearest(candidate_stations, positions),
    )
    refresh_id = uuid.uuid4().hex
    map_table.noting(refresh=refresh_id).merge(
        find_reassignments(previous_map, candidate_map), ["zip"]
    )
    snapshot_table.noting(refresh=refresh_id).replace(station_hashes)
    previous_stations = previous_map.select(
        "zip", F.col(STATION_ID).alias("previous_station_id")
    )
    return map_table.read().drop("centroid_hash").join(previous_stations, "zip", "left")


def find_reassignments(station_map: DataFrame, candidate_map: DataFrame) -> DataFrame:
    """Return the `candidate_map` rows whose ZIP is unmapped or whose station ranks nearer than the current one."""
    sort_key = F.struct(
        *[
            sort_col.alias(f"part_{i}")
            for i, sort_col in enumerate(distance_ordering("station_id"))
        ]
    )
    joined = candidate_map.join(
        station_map.select("zip", sort_key.alias("to_beat")), "zip", "left"
    )
    return joined.filter(
        F.col("to_beat").isNull() | (sort_key < F.col("to_beat"))
    ).drop("to_beat")


def compute_coverage(
    positions: DataFrame, stations: DataFrame, daily: DataFrame, radius_km: float
) -> DataFrame:
    """For each ZIP, count the stations within the radius, those that report, and the distinct days they cover.

    Each station's reporting days are encoded as a bitmap of 64-bit words and merged per spatial patch
    before the join to ZIPs, so ZIPs are never joined to individual readings.
    """
    index = build_station_index(stations)
    epoch_day = F.unix_date("observation_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, _DAYS_PER_WORD)
    )
    station_bitmaps = (
        daily.filter(is_plausible("tmax"))
        .groupBy("station_id", F.floor(epoch_day / _DAYS_PER_WORD).alias("word_no"))
        .agg(F.bit_or(day_bit).alias("days"))
    )
    reporting_stations = station_bitmaps.select(
        "station_id", F.lit(True).alias("reports")
    ).distinct()
    patch_members = index.patch_members()
    zip_patches = index.patches_within(positions, "zip", radius_km)

    patch_counts = (
        skew_join(patch_members, reporting_stations, ["station_id"], "left")
        .groupBy("patch")
        .agg(F.count("*").alias("stations"), F.count("reports").alias("reporting"))
    )
    zip_counts = (
        skew_join(zip_patches, patch_counts, ["patch"])
        .groupBy("zip")
        .agg(
            F.sum("stations").alias("station_count"),
            F.sum("reporting").alias("reporting_count"),
        )
    )
    merged_bitmap = F.bit_or("days").alias("days")
    patch_bitmaps = (
        skew_join(station_bitmaps, patch_members, ["station_id"])
        .groupBy("patch", "word_no")
        .agg(merged_bitmap)
    )
    covered_days = (
        skew_join(zip_patches, patch_bitmaps, ["patch"])
        .groupBy("zip", "word_no")
        .agg(merged_bitmap)
        .groupBy("zip")
        .agg(F.sum(F.bit_count("days")).alias("covered_days"))
    )
    return (
        positions.select("zip")
        .distinct()
        .join(zip_counts, "zip", "left")
        .join(covered_days, "zip", "left")
        .fillna(0)
    )


def cluster_stations_into_sites(
    stations: DataFrame, step_km: float = SITE_STEP_KM
) -> DataFrame:
    """Label each station that has valid coordinates with its single-linkage cluster's lowest station ID and size."""
    members = with_cluster(get_station_positions(stations), step_km).select(
        "station_id", "cluster"
    )
    sites = members.groupBy("cluster").agg(
        F.min("station_id").alias("site_id"), F.count("*").alias("site_size")
    )
    return skew_join(members, sites, ["cluster"]).drop("cluster")


@job
def nearest_station(
    spark: SparkSession, data_dir: str, station_column: str = STATION_ID
) -> DataFrame:
    """Publish a view mapping each supplier ZIP to its nearest weather station."""
    return publish_view(
        _compute_station_map(spark, data_dir, station_column), "nearest_station"
    )


@job
def rank_stations_by_distance(
    spark: SparkSession, data_dir: str, count: int = RANKED_STATIONS
) -> DataFrame:
    """Rank the nearest stations for every ZIP area, whether or not it has a supplier."""
    positions = zip_positions(read_centroids(spark, data_dir))
    return rank_nearest_stations(
        positions, read_input(spark, data_dir, "weather_stations"), count
    )


@job
def approx_nearest_station(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Map each ZIP area to a station at most 1 + `tolerance` times as far as the nearest, using a cheaper search."""
    index = build_station_index(read_input(spark, data_dir, "weather_stations"))
    return index.nearly_nearest(
        zip_positions(read_centroids(spark, data_dir)), "zip", tolerance
    ).drop("place")


@job
def refresh_nearest_station(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    opened_since: date = YEAR_START,
) -> DataFrame:
    """Update the stored `station_map` for newly opened stations and for moved or removed stations and ZIPs."""
    positions = read_supplier_positions(spark, data_dir)
    stations = read_input(spark, data_dir, "weather_stations")
    is_new = F.coalesce(F.col("opened_on") >= opened_since, F.lit(False))
    refreshed = refresh_station_map(
        Warehouse(spark, output_dir), positions, stations, is_new
    )
    return refreshed.withColumn(
        "reassigned", ~F.col(STATION_ID).eqNullSafe(F.col("previous_station_id"))
    )


@job
def stations_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Measure station coverage within `radius_km` of each supplier ZIP."""
    stations = read_input(spark, data_dir, "weather_stations")
    daily = read_input(spark, data_dir, "weather_daily")
    return compute_coverage(
        read_supplier_positions(spark, data_dir), stations, daily, radius_km
    )


@job
def station_sites(
    spark: SparkSession, data_dir: str, step_km: float = SITE_STEP_KM
) -> DataFrame:
    """Cluster stations that are co-located, or were relocated in short steps, into sites."""
    return cluster_stations_into_sites(
        read_input(spark, data_dir, "weather_stations"), step_km
    )
