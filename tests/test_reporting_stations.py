"""Test that the nearest reporting station lookup falls back to farther stations only on outage days."""

from datetime import date, datetime, timedelta

from ledgervane.plans.weather.zip_series import (
    SHORTLIST_SIZE,
    find_nearest_reported_highs,
)
from tests.support import assert_same_rows, make_df, capture_shuffles

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(100)]
ZIPS = [f"{number:05}" for number in range(30)]


def test_falls_back_to_farther_stations_only_for_missing_days(spark, as_if_large):
    ranks = range(SHORTLIST_SIZE)
    stations = [
        {"station_id": f"s{rank}", "latitude": "0", "longitude": str(rank + 1)}
        for rank in ranks
    ]
    highs = {(rank, day): float(rank) for rank in ranks for day in DAYS[1:]}
    highs |= {(0, DAYS[1]): None, (0, DAYS[2]): -999.9, (1, DAYS[2]): None}
    daily = [
        {
            "station_id": f"s{rank}",
            "observation_date": day,
            "tmax": high,
            "received_at": datetime(2024, 6, 1),
        }
        for (rank, day), high in highs.items()
    ]
    keys = [(code, day) for code in ZIPS for day in [*DAYS, None]]
    with capture_shuffles(spark) as shuffles:
        actual = find_nearest_reported_highs(
            make_df(
                spark, "zip string, wx_date date", [*keys, *keys[:5], (None, DAYS[3])]
            ).coalesce(2),
            make_df(
                spark,
                "zip string, lat double, lon double",
                [(code, 0.0, 0.0) for code in ZIPS],
            ),
            make_df(spark, "weather_stations", stations),
            make_df(spark, "weather_daily", daily * 2).coalesce(2),
        )
    outages = {
        None: (None, None),
        DAYS[0]: (None, None),
        DAYS[1]: ("s1", 1),
        DAYS[2]: ("s2", 2),
    }
    assert_same_rows(
        actual.drop("distance_km"),
        [(code, day, *outages.get(day, ("s0", 0))) for code, day in keys],
    )
    assert len(keys) <= max(row_count for _, row_count in shuffles) < 2 * len(keys)
