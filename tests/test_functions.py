import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgervane.functions.geo import haversine_km
from ledgervane.functions.money import cast_decimal_or_fail, line_amount
from ledgervane.functions.parsing import parse_as
from ledgervane.functions.postal import zip5, zip5_or_null
from ledgervane.functions.times import add_years, timestamp_ntz_lit
from ledgervane.schemas import (
    BIGINT,
    BOOLEAN,
    CENTS,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    TIMESTAMP,
    WHOLE_NUMBER,
)
from tests import plain_readers as plain
from tests.support import assert_same_rows, make_df, to_sorted_rows, settings

INVALID_NUMBER_CASES = dict.fromkeys(
    [
        "",
        ".",
        "-",
        "1,200",
        "$5",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1e",
        "1\n",
        " 1",
        "١",
        None,
    ]
)

PARSE_CASES = {
    BIGINT: {
        **INVALID_NUMBER_CASES,
        **{
            "2.5": 3,
            "-2.5": -3,
            "+007": 7,
            ".5": 1,
            "1.": 1,
            "1.25E3": 1250,
            "0E99": 0,
            "1e-2147483647": 0,
        },
        **{
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "1E2147483647": None,
        },
        "0" * 50 + "1": 1,
    },
    INT: {"2147483647.4": 2**31 - 1, "2147483647.5": None, "2147483648": None},
    MONEY: {
        **INVALID_NUMBER_CASES,
        **{
            "360.50": Decimal("360.5"),
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
        },
        **{
            "0.00004" + "9" * 50: 0,
            "99999999999999.99994": Decimal("99999999999999.9999"),
            "1E14": None,
        },
    },
    DOUBLE: {**INVALID_NUMBER_CASES, "-1.5e1": -15.0, "1E400": None},
    BOOLEAN: {
        **INVALID_NUMBER_CASES,
        "1": True,
        "0.5": True,
        "1.5": False,
        "0": False,
        "2": False,
        "1E50": None,
        "true": None,
    },
    DATE: {
        **{
            "2013-01-02": date(2013, 1, 2),
            "1/2/2013": date(2013, 1, 2),
            "02/29/2024": date(2024, 2, 29),
        },
        **dict.fromkeys(
            [
                "2013-02-30",
                "2/29/2023",
                "2013",
                "2013-1-2",
                "1/2/13",
                "2013-01-02 x",
                "0000-01-01",
                "",
            ]
        ),
    },
    TIMESTAMP: {
        "2013-01-07 09:00:00.1234569": datetime(2013, 1, 7, 9, 0, 0, 123456),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2013-01-07 09:00:00.12345678",
                "2013-01-07T09:00:00",
                "2013-01-07",
                "2013-01-07 23:59:60",
            ]
        ),
    },
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(
    "data_type", PARSE_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_parse_as_returns_typed_value_or_null(spark, data_type):
    input_df = make_df(
        spark, "text string", [(text,) for text in PARSE_CASES[data_type]]
    ).repartition(2)
    assert_same_rows(
        input_df.withColumn("value", parse_as(F.col("text"), data_type)),
        PARSE_CASES[data_type].items(),
    )


def test_parse_as_matches_reference_parser_on_fuzzed_input(spark):
    rng = random.Random(1)
    data_types = [BIGINT, MONEY, WHOLE_NUMBER, DOUBLE, BOOLEAN, DATE, TIMESTAMP]
    valid_texts = ["-12.50", "1.25E3", "0.5e-1", "9" * 19, "9" * 38]
    valid_texts += ["2024-02-29", "12/31/1999", "2024-12-31 23:59:59.9999999"]

    def mutate(text):
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", *"0123569.+-/: \n"])
            + text[position + rng.randint(0, 1) :]
        )

    texts = {mutate(rng.choice([text, mutate(text)])) for text in valid_texts * 1500}
    df = make_df(spark, "text string", zip(texts)).repartition(2)
    df = df.withColumns(
        {
            f"as_{i}": parse_as(F.col("text"), data_type)
            for i, data_type in enumerate(data_types)
        }
    )
    assert_same_rows(
        df,
        [
            (text, *[plain.value(text, data_type) for data_type in data_types])
            for text in texts
        ],
    )


def test_line_amount_rounds_to_cents_half_away_from_zero(spark):
    half_cent = Decimal("0.005")
    cent = Decimal("0.01")
    cases = [
        (1, half_cent, cent),
        (-1, half_cent, -cent),
        (5, half_cent, 3 * cent),
        (None, cent, 0),
        (3, None, 0),
    ]
    lines_df = make_df(
        spark,
        "received_outers long, expected_unit_price_per_outer decimal(18,4)",
        [c[:2] for c in cases],
    )
    assert_same_rows(lines_df.withColumn("amount", line_amount()), cases)


def test_decimal_cast_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="too large"):
        spark.range(1).select(
            cast_decimal_or_fail(F.col("id") + Decimal(10**16), CENTS)
        ).collect()


def test_zip_codes_are_normalized_idempotently(spark):
    cases = [
        *[
            ("92093-0021", "92093", "92093"),
            (" 501 ", "00501", "00501"),
            ("501-1234", "50112", "50112"),
        ],
        *[("N/A", "00000", None), ("５０１", "00000", None), (None, None, None)],
    ]
    codes_df = make_df(spark, "code string", [case[:1] for case in cases])
    assert_same_rows(codes_df.select("code", zip5("code"), zip5_or_null("code")), cases)
    assert_same_rows(
        codes_df.select("code", zip5(zip5("code")), zip5_or_null(zip5_or_null("code"))),
        cases,
    )


def test_haversine_km_matches_known_distances(spark):
    cases = {
        (0, 0, 0, 1): 111.195,
        (0, 179.5, 0, -179.5): 111.195,
        (90, 0, 90, 77): 0,
        (0, 0, None, 1): None,
    }
    cases |= {(lat / 7, 10, -lat / 7, -170): 20015.087 for lat in range(600)}
    pairs_df = make_df(spark, "a double, b double, c double, d double", cases)
    actual = to_sorted_rows(
        pairs_df.withColumn("km", haversine_km(*map(F.col, "abcd")))
    )
    assert {row[:4]: row[4] for row in actual} == pytest.approx(cases, abs=1e-3)


def test_add_years_clamps_leap_day_to_february_28(spark):
    result_df = spark.range(1).select(
        add_years(timestamp_ntz_lit(datetime(2024, 2, 29, 12)), -1)
    )
    assert_same_rows(result_df, [(datetime(2023, 2, 28, 12),)])
