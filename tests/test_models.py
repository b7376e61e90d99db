"""Test sketches, models and clustering against error bounds, held-out data or reference implementations."""

import itertools
import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgervane.operators.regression import fit_least_squares
from ledgervane.plans.payables import estimates
from ledgervane.plans.payables.risk import overbilling_risk_model
from ledgervane.plans.suppliers.regions import assign_regions, supplier_regions
from ledgervane.plans.weather.imputation import impute_missing_highs
from ledgervane.plans.weather.variance import (
    regional_spend_weather,
    variance_weather_regression,
)
from tests import awkward_tables
from tests.globe import to_unit_vector, distance_km
from tests.support import (
    assert_same_rows,
    make_df,
    read_input_rows,
    to_sorted_rows,
    settings,
    run_reference_sql,
)


def assert_quantiles(result, values_by_month):
    actual = to_sorted_rows(result)
    assert [row[:2] for row in actual] == list(
        itertools.product(sorted(values_by_month), estimates.PERCENTILES)
    )
    for month, pct, count, quantile in actual:
        values = values_by_month[month]
        min_rank = sum(value < quantile for value in values) + 1
        max_rank = sum(value <= quantile for value in values)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - (count / 1000 + 1)
            <= count * pct / 100
            <= max_rank + (count / 1000 + 1)
        )
    assert all(
        prev[3] <= curr[3]
        for prev, curr in zip(actual, actual[1:])
        if prev[0] == curr[0]
    )


def test_monthly_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    by_month = defaultdict(list)
    for row in run_reference_sql(data_dir, "reconcile_invoices").to_pylist():
        if row["transaction_date"]:
            by_month[row["transaction_date"].replace(day=1)].append(
                row["invoiced_vs_quoted"]
            )
    assert_quantiles(estimates.approx_variance_quantiles(spark, data_dir), by_month)


def test_quantiles_beyond_sketch_capacity_and_double_precision(spark):
    base = Decimal("9000000000000000.01")
    count = 200_000
    month = date(2024, 1, 1)
    reconciled = spark.range(count).select(
        F.lit(month).alias("transaction_date"),
        (F.col("id") + base).cast("decimal(18,2)").alias("invoiced_vs_quoted"),
    )
    assert_quantiles(
        estimates.estimate_variance_quantiles(reconciled),
        {month: [base + step for step in range(count)]},
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = to_sorted_rows(run_reference_sql(data_dir, "exact_distinct_orders"))
    for actual, exact in zip(
        to_sorted_rows(estimates.approx_distinct_orders(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_regression_matches_exact_arithmetic(spark, data_dir):
    pdf = run_reference_sql(data_dir, "invoice_weather").to_pandas()
    pdf = pdf[pdf.high_temp.between(-90, 60) & pdf.amount_excluding_tax.notna()].assign(
        intercept=1
    )
    terms = ["intercept", "high_temp", "po_total_amount"]
    design = pdf[terms].map(Fraction).to_numpy()
    target = pdf.invoiced_vs_quoted.map(Fraction).to_numpy()
    a, b, c = design.T @ design
    inverse = np.array([np.cross(b, c), np.cross(c, a), np.cross(a, b)]) / (
        a @ np.cross(b, c)
    )
    coefficients = inverse @ (design.T @ target)
    residual_variance = sum((target - design @ coefficients) ** 2) / (len(pdf) - 3)
    std_errors = [math.sqrt(residual_variance * weight) for weight in np.diag(inverse)]
    expected = zip(terms, map(float, coefficients), std_errors, [len(pdf)] * 3)
    assert_same_rows(variance_weather_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 1), (2, 5), (3, 2)],
        [(x, 7) for x in range(9)],
        [(x / 10, 3 * x + 1) for x in range(9)],
    ],
    ids=["no rows", "three rows", "constant", "collinear"],
)
def test_regression_returns_nulls_for_degenerate_input(spark, points):
    df = make_df(
        spark,
        "a double, b double, y double, n bigint",
        [(a, b, a * a, 1) for a, b in points],
    )
    expected = [(term, None, None, len(points)) for term in ("intercept", "a", "b")]
    assert_same_rows(fit_least_squares(df, "y", ["a", "b"], "n"), expected)


def split_labelled_orders(data_dir):
    """Split billed orders by date into train and test sets, each mapping an order key to its over-billed label."""
    splits = {}, {}
    for *order, order_date, _, _, _, _, _, status in to_sorted_rows(
        run_reference_sql(data_dir, "order_reconciliation")
    ):
        if order_date and status in ("matched", "over_billed", "under_billed"):
            splits[order_date >= date(2024, 10, 1)][tuple(order)] = (
                status == "over_billed"
            )
    return splits


def test_risk_model_scores_every_test_set_order(spark, data_dir):
    scored = to_sorted_rows(overbilling_risk_model(spark, data_dir))
    assert [(row[:2], row[2]) for row in scored] == sorted(
        split_labelled_orders(data_dir)[1].items()
    )
    assert all(0 <= risk <= 1 for *_, risk in scored)


def test_risk_model_beats_short_delivery_baseline_on_brier_score(spark, sample_dir):
    train, test = split_labelled_orders(sample_dir)
    short = set(to_sorted_rows(run_reference_sql(sample_dir, "short_orders")))
    rates = [
        statistics.mean(
            label for order, label in train.items() if (order in short) == flag
        )
        for flag in (0, 1)
    ]
    baseline = statistics.mean(
        (rates[order in short] - label) ** 2 for order, label in test.items()
    )
    scored = to_sorted_rows(overbilling_risk_model(spark, sample_dir))
    assert statistics.mean((risk - label) ** 2 for *_, label, risk in scored) < baseline


def test_risk_model_has_no_leakage_from_test_set_invoices(spark, small_dir, tmp_path):
    test_orders = split_labelled_orders(small_dir)[1]
    ledger = read_input_rows(small_dir, "invoice_ledger")
    for invoice in ledger:
        if (invoice["purchase_order_id"], invoice["supplier_id"]) in test_orders:
            invoice["amount_excluding_tax"] = Decimal(10**9)
    changed_dir = awkward_tables.write(
        tmp_path,
        {"invoice_ledger": ledger, "po_lines": read_input_rows(small_dir, "po_lines")},
    )
    assert_same_rows(
        *[
            overbilling_risk_model(spark, path).drop("over_billed")
            for path in (changed_dir, small_dir)
        ]
    )


def is_held_out(station_id, day):
    return (
        day.timetuple().tm_yday + (ord(station_id[-1]) if station_id else 0)
    ) % 10 == 0


def assert_gaps_and_held_out_days_are_estimated(spark, data_dir):
    highs = to_sorted_rows(run_reference_sql(data_dir, "station_daily_highs"))
    expected = [
        (station, day, True, high)
        for station, day, high, _ in highs
        if is_held_out(station, day)
    ]
    for station, start, _, length in to_sorted_rows(
        run_reference_sql(data_dir, "weather_gaps")
    ):
        expected += [
            (station, start + timedelta(offset), False, None)
            for offset in range(length)
        ]
    imputed = impute_missing_highs(spark, data_dir)
    assert_same_rows(
        imputed.where("estimated_high BETWEEN -90 AND 60").drop("estimated_high"),
        expected,
    )
    assert imputed.count() == len(expected)


def test_imputation_covers_all_gaps_and_held_out_days(spark, data_dir):
    assert_gaps_and_held_out_days_are_estimated(spark, data_dir)


def test_holdout_split_uses_unicode_code_point(spark, awkward_dir, tmp_path):
    id_map = {"S0": "", "S2": "Süd é", "S3": "箱", "S4": "😀"}
    readings = read_input_rows(awkward_dir, "weather_daily")
    daily = [
        row | {"station_id": id_map.get(row["station_id"], "x")} for row in readings
    ]
    assert_gaps_and_held_out_days_are_estimated(
        spark, awkward_tables.write(tmp_path, {"weather_daily": daily})
    )


def test_imputation_beats_adjacent_mean_baseline(spark, sample_dir):
    train_highs = defaultdict(list)
    for station, day, high, _ in to_sorted_rows(
        run_reference_sql(sample_dir, "station_daily_highs")
    ):
        if not is_held_out(station, day):
            train_highs[station].append((day, float(high)))
    model_sse = baseline_sse = 0.0
    for station, day, _, actual, estimate in to_sorted_rows(
        impute_missing_highs(spark, sample_dir).where("held_out")
    ):
        before = [high for train_day, high in train_highs[station] if train_day < day][
            -1:
        ]
        after = [high for train_day, high in train_highs[station] if train_day > day][
            :1
        ]
        baseline_sse += (statistics.mean(before + after or [0]) - float(actual)) ** 2
        model_sse += (estimate - float(actual)) ** 2
    assert 0 < model_sse < baseline_sse


def test_imputation_has_no_leakage_from_held_out_highs(spark, small_dir, tmp_path):
    daily = read_input_rows(small_dir, "weather_daily")
    for reading in daily:
        if (
            is_held_out(reading["station_id"], reading["observation_date"])
            and abs(reading["tmax"] or 99) < 60
        ):
            reading["tmax"] = 59.0
    tables = {
        "weather_daily": daily,
        "weather_stations": read_input_rows(small_dir, "weather_stations"),
    }
    data_dirs = awkward_tables.write(tmp_path, tables), small_dir
    assert_same_rows(
        *[impute_missing_highs(spark, path).drop("actual_high") for path in data_dirs]
    )


def test_imputation_model_trains_on_short_series(spark, tmp_path):
    days = [day for day in range(60) if day % 7 not in (2, 3, 4)]
    start = date(2024, 1, 1)
    received_at = datetime(2024, 4, 1)
    linear_series = [
        ("a", start + timedelta(day), None, day - 20.0, None, None, received_at)
        for day in days
    ]
    imputed = impute_missing_highs(
        spark, awkward_tables.write(tmp_path, {"weather_daily": linear_series})
    )
    rows = imputed.where(
        "observation_date BETWEEN '2024-01-08' AND '2024-02-20'"
    ).collect()
    assert rows and all(
        abs(row.estimated_high + 20 - (row.observation_date - start).days) < 0.1
        for row in rows
    )


def assert_regions_converged(result, points):
    members, centroids = defaultdict(list), {}
    for zip_code, region, *centroid in to_sorted_rows(result):
        members[region].append(zip_code)
        assert centroids.setdefault(region, centroid) == centroid
    assert sorted(zip_code for zips in members.values() for zip_code in zips) == sorted(
        points
    )
    assert list(members) == list(range(1, min(8, len(set(points.values()))) + 1))
    for region, zips in members.items():
        x, y, z = np.sum(
            [to_unit_vector(points[zip_code]) for zip_code in zips], axis=0
        )
        mean = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
            math.atan2(y, x)
        )
        assert distance_km(mean, centroids[region]) <= 1
        for point in map(points.get, zips):
            min_distance = min(
                distance_km(point, centroid) for centroid in centroids.values()
            )
            assert distance_km(point, centroids[region]) <= min_distance + 1


def test_region_clustering_converges(spark, data_dir):
    supplier_zips = {
        zip_code
        for (zip_code,) in to_sorted_rows(run_reference_sql(data_dir, "supplier_zips"))
    }
    positions = reversed(to_sorted_rows(run_reference_sql(data_dir, "zip_positions")))
    points = {
        zip_code: (lat, lon)
        for zip_code, lat, lon in positions
        if zip_code in supplier_zips
    }
    assert_regions_converged(supplier_regions(spark, data_dir), points)


@pytest.mark.parametrize("spots", [1, 8, 9])
def test_no_empty_regions_when_most_zips_share_coordinates(spark, spots):
    points = {
        f"{index:05}": (10.0, 179.9999 + min(index, spots - 1) * 1e-5)
        for index in range(300)
    }
    positions = make_df(
        spark,
        "zip string, lat double, lon double",
        [(key, *point) for key, point in points.items()],
    )
    assert_regions_converged(assign_regions(positions), points)


def test_regional_report_aggregates_invoice_weather_by_region(spark, data_dir):
    expected = run_reference_sql(
        data_dir,
        "totals_by_given_region",
        supplier_regions=supplier_regions(spark, data_dir).toArrow(),
    )
    assert_same_rows(regional_spend_weather(spark, data_dir), expected)


def test_regions_are_independent_of_partitioning(spark, sample_dir):
    regions = supplier_regions(spark, sample_dir)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(supplier_regions(spark, sample_dir), regions)
