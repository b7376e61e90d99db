"""Example-based tests for the weather reading rules, including boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgervane.errors import MissingInputError
from ledgervane.plans.weather.readings import (
    extract_metric_highs,
    extract_reported_highs,
    find_spikes,
    get_latest_valid_highs,
)
from tests.support import assert_same_rows, make_df

TODAY = date(2024, 3, 1)


def make_daily_readings_df(spark, *readings):
    """Build a weather_daily DataFrame for one station from (days_ago, high, arrival_hour) tuples."""
    rows = [
        (
            "a",
            TODAY - timedelta(days_ago),
            None,
            high,
            None,
            None,
            datetime(2024, 3, 2, arrival_hour),
        )
        for days_ago, high, arrival_hour in readings
    ]
    return make_df(spark, "weather_daily", rows)


def test_only_valid_correction_replaces_reading(spark):
    readings_df = make_daily_readings_df(
        spark,
        (0, 30.0, 1),
        (0, 1.15, 2),
        (0, -5.0, 2),
        (0, -999.9, 3),
        (0, float("nan"), 4),
    )
    assert_same_rows(
        get_latest_valid_highs(readings_df),
        [("a", TODAY, Decimal("1.2"), datetime(2024, 3, 2, 2))],
    )


@pytest.mark.parametrize(
    "baseline_days, high, is_spike",
    [
        pytest.param(range(16, 31), 15.2, True, id="just over fifteen degrees"),
        pytest.param(range(16, 31), -15.0, True, id="downwards"),
        pytest.param(range(16, 31), 15.1, False, id="exactly fifteen degrees"),
        pytest.param(range(17, 32), 50.0, False, id="one baseline day is too old"),
    ],
)
def test_spike_detection_boundaries(spark, baseline_days, high, is_spike):
    readings_df = make_daily_readings_df(
        spark, (0, high, 0), *[(days_ago, 0.1, 0) for days_ago in baseline_days]
    )
    spikes_df = find_spikes(get_latest_valid_highs(readings_df)).select(
        "observation_date", "baseline_days", "baseline_mean"
    )
    assert_same_rows(spikes_df, [(TODAY, 15, 0.1)] if is_spike else [])


def test_resolves_first_candidate_column_case_insensitively(spark):
    series_df = make_df(
        spark,
        "Station_Id string, day string, Max_Temp double, tMax int",
        [("a", "2024-01-02", 9.5, 3)],
    )
    assert_same_rows(extract_reported_highs(series_df), [("a", date(2024, 1, 2), 3.0)])


def test_missing_high_column_raises_error_listing_available_columns(spark):
    with pytest.raises(MissingInputError, match="TMAX.*'station_id', 'day', 'value'"):
        extract_reported_highs(
            make_df(spark, "station_id string, day date, value double", [])
        )


def test_supports_custom_metric_name_and_value_column(spark):
    rows = [
        ("a", TODAY, "High", 7.0),
        ("a", TODAY, "low", 1.0),
        ("a", TODAY, "high", None),
    ]
    feed_df = make_df(
        spark, "station_id string, obs_date date, metric string, reading double", rows
    )
    assert_same_rows(
        extract_metric_highs(feed_df, "HIGH", "reading"), [("a", TODAY, 7.0)]
    )
