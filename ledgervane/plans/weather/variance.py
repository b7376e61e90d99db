"""Statistics relating invoice variance (invoiced vs. quoted amount) to temperature.

These statistics cover the rows of the final table, where duplicate supplier rows and duplicate
readings cause join fan-out. Duplicates are counted before the join and carried as a `weight`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.numbers import clamp, coalesce_zero
from ledgervane.functions.times import month_start
from ledgervane.operators.joins import skew_join
from ledgervane.operators.regression import fit_least_squares
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.reconciliation import read_reconciled_ledger
from ledgervane.plans.suppliers.regions import NUM_REGIONS, supplier_regions
from ledgervane.plans.suppliers.zips import broadcast_if_small
from ledgervane.plans.weather.invoices import (
    join_weather,
    read_supplier_stations_and_readings,
)
from ledgervane.plans.weather.readings import is_plausible, extract_reported_highs
from ledgervane.schemas import CENTS_TOTAL
from ledgervane.session import checkpoint

BAND_DEGREES = 5
MIN_CORRELATION_ROWS = 3

_VARIANCE_COLUMN = "invoiced_vs_quoted"


def build_weighted_observations(
    reconciled: DataFrame, locations: DataFrame, highs: DataFrame
) -> DataFrame:
    """Return the final table's rows that have a valid high, each representing `weight` identical rows."""
    highs = (
        highs.filter(is_plausible("high_temp"))
        .groupBy(*highs.columns)
        .agg(F.count("*").alias("readings"))
    )
    return join_weather(reconciled, locations, highs).withColumn(
        "weight", F.col("supplier_rows") * F.col("readings")
    )


def _read_observations(
    spark: SparkSession, data_dir: str, map_dir: str | None
) -> DataFrame:
    locations, daily = read_supplier_stations_and_readings(spark, data_dir, map_dir)
    return build_weighted_observations(
        read_reconciled_ledger(spark, data_dir),
        locations,
        extract_reported_highs(daily),
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("weight") * value)


def aggregate_by_temperature_band(observations: DataFrame) -> DataFrame:
    """Compute row counts and the net and mean absolute invoice variance per five-degree band of the daily high."""
    variance = F.col(_VARIANCE_COLUMN)
    whole_degrees = F.floor("high_temp")
    band_start = (whole_degrees - F.pmod(whole_degrees, BAND_DEGREES)).cast("int")
    return observations.groupBy(band_start.alias("band_start")).agg(
        F.sum("weight").alias("row_count"),
        _weighted_sum((variance < 0).cast("int")).alias("over_billed_count"),
        _weighted_sum(variance).cast(CENTS_TOTAL).alias("net_variance"),
        (_weighted_sum(F.abs(variance)).cast("double") / F.sum("weight")).alias(
            "mean_abs_variance"
        ),
    )


def aggregate_by_region_and_month(observations: DataFrame) -> DataFrame:
    """Compute the invoiced amount, net invoice variance and mean high per `region_id` and month."""
    return observations.groupBy(
        "region_id", month_start("wx_date").alias("invoice_month")
    ).agg(
        F.sum("weight").alias("row_count"),
        _weighted_sum(coalesce_zero("amount_excluding_tax"))
        .cast(CENTS_TOTAL)
        .alias("invoiced_amount"),
        _weighted_sum(F.col(_VARIANCE_COLUMN)).cast(CENTS_TOTAL).alias("net_variance"),
        (_weighted_sum(F.col("high_temp")) / F.sum("weight")).alias("mean_high"),
    )


def compute_correlations(observations: DataFrame) -> DataFrame:
    """Compute each supplier's Pearson correlation of invoice variance with the high, and the slope per degree."""
    variables = {
        "high": F.col("high_temp"),
        "variance": F.col(_VARIANCE_COLUMN).cast("double"),
    }
    points = checkpoint(
        observations.withColumns(variables).select("supplier_id", "weight", *variables)
    )
    # Center on the means first to avoid catastrophic cancellation in the sums of squares for large amounts.
    supplier_means = points.groupBy("supplier_id").agg(
        *[
            (_weighted_sum(F.col(name)) / F.sum("weight")).alias(f"mean_{name}")
            for name in variables
        ],
        (
            (F.min("high") < F.max("high")) & (F.min("variance") < F.max("variance"))
        ).alias("both_vary"),
    )
    x, y = (F.col(name) - F.col(f"mean_{name}") for name in variables)
    is_defined = F.bool_and("both_vary") & (F.sum("weight") >= MIN_CORRELATION_ROWS)
    correlation = F.try_divide(
        _weighted_sum(x * y), F.sqrt(_weighted_sum(x * x) * _weighted_sum(y * y))
    )
    return (
        skew_join(points, supplier_means, ["supplier_id"])
        .groupBy("supplier_id")
        .agg(
            F.sum("weight").alias("row_count"),
            F.when(is_defined, clamp(correlation, -1.0, 1.0)).alias("correlation"),
            F.when(
                is_defined, F.try_divide(_weighted_sum(x * y), _weighted_sum(x * x))
            ).alias("slope"),
        )
    )


@job
def variance_by_temperature_band(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Compare invoice variance across five-degree bands of the daily high."""
    return aggregate_by_temperature_band(_read_observations(spark, data_dir, map_dir))


@job
def variance_temperature_correlation(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Measure the correlation between invoice variance and temperature for each supplier."""
    return compute_correlations(_read_observations(spark, data_dir, map_dir))


@job
def variance_weather_regression(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Regress invoice variance on the daily high, controlling for order amount."""
    with_amount = _read_observations(spark, data_dir, map_dir).filter(
        F.col("amount_excluding_tax").isNotNull()
    )
    return fit_least_squares(
        with_amount, _VARIANCE_COLUMN, ["high_temp", "po_total_amount"], "weight"
    )


@job
def regional_spend_weather(
    spark: SparkSession,
    data_dir: str,
    regions: int = NUM_REGIONS,
    map_dir: str | None = None,
) -> DataFrame:
    """Report invoiced amounts, invoice variance and the mean high by supplier region and month."""
    zip_regions = supplier_regions(spark, data_dir, regions).select(
        F.col("zip").alias("zip_code"), "region_id"
    )
    locations, daily = read_supplier_stations_and_readings(spark, data_dir, map_dir)
    locations = locations.join(broadcast_if_small(zip_regions), "zip_code")
    return aggregate_by_region_and_month(
        build_weighted_observations(
            read_reconciled_ledger(spark, data_dir),
            locations,
            extract_reported_highs(daily),
        )
    )
