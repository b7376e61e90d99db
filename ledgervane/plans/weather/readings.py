"""Provider station readings: extracting daily highs, applying corrections, and detecting gaps and spikes.

Window functions here run over one row per station and day, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgervane.operators.columns import first_existing_column
from ledgervane.operators.ranking import greatest_per_group
from ledgervane.plans.catalog import job
from ledgervane.session import checkpoint
from ledgervane.sinks.tables import StoredTable
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.inputs import read_input

STATION_ID = "station_id"

# Column names that providers use for the date and the daily high, in order of preference.
DATE_COLUMN_NAMES = ("DATE", "OBSERVATION_DATE", "DAY", "OBS_DATE")
HIGH_COLUMN_NAMES = ("TMAX", "MAX_TEMP", "DAILY_MAX_TEMPERATURE", "TMAX_F", "TMAX_C")

LOWEST_HIGH, HIGHEST_HIGH = -90.0, 60.0
MEASURES = ("tmax", "tmin", "prcp")
STATION_DAY_KEY = ["station_id", "observation_date"]

BASELINE_DAYS = 30
MIN_BASELINE_DAYS = 15
SPIKE_THRESHOLD_DEGREES = 15


def is_plausible(high_column: str) -> Column:
    """Check that a Celsius high is in the plausible range. Null, NaN and sentinels such as -999.9 do not pass."""
    return F.col(high_column).between(LOWEST_HIGH, HIGHEST_HIGH)


def extract_reported_highs(
    readings: DataFrame, station_column: str = STATION_ID
) -> DataFrame:
    """Return `station_id`, `wx_date` and `high_temp` for every non-null high, without validating or deduplicating."""
    day = first_existing_column(readings, DATE_COLUMN_NAMES)
    high = first_existing_column(readings, HIGH_COLUMN_NAMES)
    return readings.filter(high.isNotNull()).select(
        first_existing_column(readings, [station_column]).alias(STATION_ID),
        day.cast("date").alias("wx_date"),
        high.cast("double").alias("high_temp"),
    )


def extract_metric_highs(feed: DataFrame, metric: str, value_column: str) -> DataFrame:
    """Like `extract_reported_highs`, but for a long-format feed with one measure per row."""
    metric_rows = feed.filter(F.upper("metric") == metric.upper())
    return extract_reported_highs(
        metric_rows.withColumn(
            HIGH_COLUMN_NAMES[0], first_existing_column(feed, [value_column])
        )
    )


def read_reported_highs(
    spark: SparkSession, data_dir: str, station_column: str = STATION_ID
) -> DataFrame:
    return extract_reported_highs(
        read_input(spark, data_dir, "weather_daily", declared=False), station_column
    )


def get_latest_valid_highs(daily: DataFrame) -> DataFrame:
    """Return the most recently received plausible high per station and day, rounded to one decimal place."""
    valid_readings = daily.filter(is_plausible("tmax")).select(
        *STATION_DAY_KEY, "received_at", "tmax"
    )
    high = F.col("tmax").cast("decimal(4,1)").alias("high_temp")
    return greatest_per_group(valid_readings, STATION_DAY_KEY, ["received_at"]).select(
        *STATION_DAY_KEY, high, "received_at"
    )


def find_gaps(daily: DataFrame) -> DataFrame:
    """Return each station's date ranges without a valid high, excluding leading and trailing gaps."""
    day = F.col("observation_date")
    next_day = F.col("next_day")
    return (
        daily.filter(is_plausible("tmax"))
        .select(*STATION_DAY_KEY)
        .distinct()
        .withColumn(
            "next_day", F.lead(day).over(Window.partitionBy("station_id").orderBy(day))
        )
        .select(
            "station_id",
            F.date_add(day, 1).alias("gap_start"),
            F.date_sub(next_day, 1).alias("gap_end"),
            (F.datediff(next_day, day) - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_spikes(highs: DataFrame) -> DataFrame:
    """Return the valid highs that deviate from their station's trailing mean by more than the spike threshold."""
    # Use integer tenths of a degree so that the comparison is exact.
    tenths = F.col("tenths")
    baseline_days = F.col("baseline_days")
    baseline_sum = F.col("baseline_tenths")
    baseline_window = (
        Window.partitionBy("station_id")
        .orderBy("day_no")
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    return (
        highs.withColumns(
            {
                "tenths": (F.col("high_temp") * 10).cast("int"),
                "day_no": F.unix_date("observation_date"),
            }
        )
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_tenths": F.sum(tenths).over(baseline_window),
            }
        )
        .filter(
            (baseline_days >= MIN_BASELINE_DAYS)
            & (
                F.abs(tenths * baseline_days - baseline_sum)
                > 10 * SPIKE_THRESHOLD_DEGREES * baseline_days
            )
        )
        .select(
            *STATION_DAY_KEY,
            "high_temp",
            baseline_days.cast("int"),
            (baseline_sum / (10 * baseline_days)).alias("baseline_mean"),
        )
    )


def _get_latest_measures(readings: DataFrame) -> DataFrame:
    """Return one row per station and day, with the latest (`received_at`, `value`) struct for each measure."""
    non_empty = readings.filter(F.coalesce(*MEASURES).isNotNull())
    return non_empty.groupBy(*STATION_DAY_KEY).agg(
        *[F.max(measure).alias(measure) for measure in MEASURES]
    )


def _timestamp_value(value: Column) -> Column:
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.struct("received_at", value.alias("value")),
    )


def build_daily_measures(daily: DataFrame) -> DataFrame:
    """Convert daily readings to the target schema of `merge_feed`, with a `received_at` for each measure."""
    return _get_latest_measures(
        daily.select(
            *STATION_DAY_KEY,
            *[_timestamp_value(F.col(name)).alias(name) for name in MEASURES],
        )
    )


def merge_feed(table: StoredTable, feed: DataFrame) -> None:
    """Upsert the feed by station and day. Days not in the feed are neither read nor rewritten."""
    measure_values = {
        name: F.when(F.lower("metric") == name, F.col("metric_value"))
        for name in MEASURES
    }
    readings = feed.select(
        *STATION_DAY_KEY,
        *[
            _timestamp_value(value).alias(name)
            for name, value in measure_values.items()
        ],
    )
    incoming = checkpoint(_get_latest_measures(readings))
    existing = table.lookup(incoming, STATION_DAY_KEY)
    table.merge(_get_latest_measures(existing.unionByName(incoming)), STATION_DAY_KEY)


@job
def station_daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one valid high per station and day, with corrections replacing earlier readings."""
    return get_latest_valid_highs(read_input(spark, data_dir, "weather_daily"))


@job
def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a station has no valid high."""
    return find_gaps(read_input(spark, data_dir, "weather_daily"))


@job
def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily highs that are outliers relative to the station's trailing mean."""
    return find_spikes(station_daily_highs(spark, data_dir))


@job
def merge_weather_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the long-format metrics feed into `daily_weather`, which has one column per measure."""
    table = Warehouse(spark, output_dir).table(
        "daily_weather", cluster_by="observation_date"
    )
    if not table.exists():
        table.replace(
            build_daily_measures(read_input(spark, data_dir, "weather_daily"))
        )
    merge_feed(table, read_input(spark, data_dir, "weather_metrics"))
    return table.read().select(
        *STATION_DAY_KEY, *[F.col(name)["value"].alias(name) for name in MEASURES]
    )
