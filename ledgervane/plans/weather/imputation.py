"""Impute missing daily high temperatures for weather stations.

The baseline estimate is the mean of the station's nearest known highs before and after the day. A
linear model then corrects it for the day's position in the gap, the curvature of the station's time
series, and that day's temperature anomaly at neighbouring stations. The model is trained on every
known day, with features computed as if that day were missing (leave-one-out).
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgervane.functions.numbers import clamp
from ledgervane.operators.joins import skew_join
from ledgervane.plans.catalog import job
from ledgervane.plans.weather.readings import (
    HIGHEST_HIGH,
    LOWEST_HIGH,
    STATION_DAY_KEY,
    station_daily_highs,
)
from ledgervane.plans.weather.stations import get_station_positions
from ledgervane.session import checkpoint
from ledgervane.sources.inputs import read_input

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 10

# Grid cell widths in degrees. A station is compared with the others in its cell at each resolution.
_GRID_CELL_SIZES = {"local": 4, "regional": 12}
_RIDGE_PENALTY = 1e-3


def _station_day_window() -> WindowSpec:
    """Return a per-station window ordered by date. Partition size is bounded at one row per day."""
    return Window.partitionBy("station_id").orderBy("observation_date")


def build_station_calendar(highs: DataFrame) -> DataFrame:
    """Build a date spine from each station's first high to its last. `known` is the high, or null if missing or held out."""
    day = F.col("observation_date")
    next_day = F.lead("observation_date").over(_station_day_window())
    last_char_code = F.ascii(F.substring("station_id", -1, 1))
    is_holdout = (F.dayofyear(day) + last_char_code) % HOLDOUT_MODULUS == 0
    return (
        highs.withColumn("span", F.coalesce(F.datediff(next_day, day), F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "station_id",
            F.date_add(day, "offset").alias("observation_date"),
            F.when(F.col("offset") == 0, F.col("high_temp")).alias("actual_high"),
        )
        .withColumn("held_out", F.col("actual_high").isNotNull() & is_holdout)
        .withColumn(
            "known", F.when(~F.col("held_out"), F.col("actual_high").cast("double"))
        )
    )


def _with_neighbour_anomalies(calendar: DataFrame, stations: DataFrame) -> DataFrame:
    """For each grid size, add the daily mean anomaly (deviation from station mean) of the cell's other stations."""
    anomaly = F.col("anomaly")
    station_days = calendar.withColumn(
        "anomaly",
        F.col("known") - F.avg("known").over(Window.partitionBy("station_id")),
    )
    station_days = checkpoint(
        skew_join(station_days, get_station_positions(stations), ["station_id"], "left")
    )
    enriched = station_days
    for name, cell_size in _GRID_CELL_SIZES.items():
        grid_cell = {
            "square": F.floor(F.col("lat") / cell_size) * 360
            + F.floor((F.col("lon") + 180) / cell_size)
        }
        join_keys = ["square", "observation_date"]
        cell_totals = (
            station_days.withColumns(grid_cell)
            .groupBy(*join_keys)
            .agg(F.sum(anomaly).alias("sum"), F.count(anomaly).alias("n"))
        )
        own_anomaly = F.coalesce(anomaly, F.lit(0.0))
        own_count = anomaly.isNotNull().cast("int")
        neighbour_mean = F.try_divide(
            F.col("sum") - own_anomaly, F.col("n") - own_count
        )
        enriched = skew_join(
            enriched.withColumns(grid_cell), cell_totals, join_keys, "left"
        ).withColumn(name, neighbour_mean)
        enriched = enriched.drop("sum", "n")
    return enriched


def with_features(calendar: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `baseline` estimate and `features`. Both exclude the row's own high to avoid target leakage."""
    observation = F.when(
        F.col("known").isNotNull(),
        F.struct("observation_date", "known", *_GRID_CELL_SIZES),
    )
    offset_exprs = {
        "earlier": "lag(state, 2)",
        "before": "lag(state)",
        "after": "lead(state)",
        "later": "lead(state, 2)",
    }
    lag_lead_columns = {
        name: F.expr(f"{expr} IGNORE NULLS").over(_station_day_window())
        for name, expr in offset_exprs.items()
    }

    def days_between(start_column: str, end_column: str) -> Column:
        return F.datediff(
            f"{end_column}.observation_date", f"{start_column}.observation_date"
        )

    def interpolate(
        field: str, start_column: str = "before", end_column: str = "after"
    ) -> Column:
        start = F.col(start_column)[field]
        end = F.col(end_column)[field]
        fraction = F.datediff(
            "observation_date", f"{start_column}.observation_date"
        ) / days_between(start_column, end_column)
        return start + (end - start) * fraction

    prev_high = F.col("before.known")
    next_high = F.col("after.known")
    baseline = F.coalesce((prev_high + next_high) / 2, prev_high, next_high, F.lit(0.0))
    local_residual, regional_residual = (
        F.col(name) - interpolate(name) for name in _GRID_CELL_SIZES
    )
    features = [
        interpolate("known") - baseline,
        (interpolate("known") - interpolate("known", "earlier", "later"))
        / days_between("before", "after"),
        F.coalesce(local_residual, regional_residual),
        regional_residual,
    ]
    return (
        _with_neighbour_anomalies(calendar, stations)
        .withColumn("state", observation)
        .withColumns(lag_lead_columns)
        .select(
            *calendar.columns,
            baseline.alias("baseline"),
            F.array(*[F.coalesce(feature, F.lit(0.0)) for feature in features]).alias(
                "features"
            ),
        )
    )


def _fit_baseline_correction(station_days: DataFrame) -> Column:
    """Fit the baseline residuals of all known days and return the correction, or zero if they have no variance."""
    training_data = station_days.filter(F.col("known").isNotNull()).withColumn(
        "label", F.col("known") - F.col("baseline")
    )
    if not training_data.agg(F.stddev("label")).first()[0]:
        return F.lit(0.0)
    estimator = LinearRegression(
        solver="normal", fitIntercept=False, regParam=_RIDGE_PENALTY
    )
    model = estimator.fit(
        training_data.select("label", array_to_vector("features").alias("features"))
    )
    return sum(
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )


def impute_highs(highs: DataFrame, stations: DataFrame) -> DataFrame:
    """Return an `estimated_high` for each missing or held-out day. Held-out days also have their `actual_high`."""
    station_days = checkpoint(with_features(build_station_calendar(highs), stations))
    estimate = clamp(
        F.col("baseline") + _fit_baseline_correction(station_days),
        LOWEST_HIGH,
        HIGHEST_HIGH,
    )
    imputed = station_days.filter(F.col("known").isNull()).withColumn(
        "estimated_high", estimate
    )
    rmse_exprs = [
        F.sqrt(F.avg((F.col(name) - F.col("actual_high")) ** 2))
        for name in ("estimated_high", "baseline")
    ]
    metrics = imputed.agg(F.count_if("held_out"), *rmse_exprs).first()
    log.info(
        "Root mean squared error on %d held-out highs: %s, against %s for the baseline",
        *metrics,
    )
    return imputed.select(*STATION_DAY_KEY, "held_out", "actual_high", "estimated_high")


@job
def impute_missing_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to impute missing daily highs, and evaluate it on held-out readings."""
    return impute_highs(
        station_daily_highs(spark, data_dir),
        read_input(spark, data_dir, "weather_stations"),
    )
