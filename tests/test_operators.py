import itertools
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgervane.operators.components import with_component
from ledgervane.operators.joins import (
    as_of_join,
    build_range_filter,
    pruned_lookup,
    skew_join,
)
from ledgervane.operators.ranking import greatest_per_group
from ledgervane.operators.running import (
    lower_median,
    running_max,
    running_sum,
    with_rank,
    with_running_aggregates,
)
from ledgervane.plans.payables.orphans import suggest_orders
from tests.support import assert_same_rows, get_final_plan, make_df, settings

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_SCHEMA = "key int, step int, amount int"


@pytest.fixture(scope="module")
def groups():
    """Return skewed amounts by key. Two hot keys hold most rows, so each spans several partitions."""
    rng = random.Random(1)
    sizes = {None: 150, 0: 301, **{key: key for key in range(1, 12)}}
    return {
        key: [rng.choice([None, *range(-9, 40)]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def skewed(spark, groups):
    return make_df(
        spark,
        SKEWED_SCHEMA,
        [
            (key, *entry)
            for key, amounts in groups.items()
            for entry in enumerate(amounts)
        ],
    )


def known(amounts):
    return [amount for amount in amounts if amount is not None]


def test_running_aggregates_span_partitions(skewed, groups):
    expected = []
    for key, amounts in groups.items():
        for step, amount in enumerate(amounts):
            prefix = known(amounts[: step + 1])
            suffix = known(amounts[step:])
            expected.append(
                (
                    key,
                    step,
                    amount,
                    sum(prefix) if prefix else None,
                    max(suffix, default=None),
                )
            )
    actual = with_running_aggregates(
        skewed,
        ["key"],
        ["step"],
        total=running_sum("amount"),
        peak=running_max("amount", True),
    )
    assert_same_rows(actual, expected)


def test_lower_median(skewed, groups):
    expected = [
        (key, statistics.median_low(known(values)), len(known(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(lower_median(skewed, ["key"], "amount"), expected)


def test_ties_share_a_rank(skewed, groups):
    amounts = known(itertools.chain(*groups.values()))
    expected = [
        (amount, 1 + sum(other > amount for other in amounts)) for amount in amounts
    ]
    assert_same_rows(
        with_rank(skewed.select("amount").dropna(), "amount", "rank"), expected
    )


def test_greatest_per_group_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_final_plan(
        greatest_per_group(skewed, ["key"], ["amount"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_skew_join_splits_hot_key_between_aggregations(spark):
    facts = spark.range(200_000).select(
        F.greatest(F.col("id") % 300 - 200, F.lit(0)).alias("key"), "id"
    )
    totals = facts.groupBy("key").agg(F.sum("id").alias("total"))
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    def is_skew_optimized(joined):
        return "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.max(F.col("id") / F.col("total")))
        )

    with settings(spark, low_threshold_conf):
        assert is_skew_optimized(skew_join(facts, totals, ["key"]))
        assert not is_skew_optimized(facts.join(totals, "key"))


def test_null_safe_join_is_opt_in(spark):
    left = make_df(spark, "k int", [(None,), (1,)])
    right = make_df(spark, "k int, v int", [(None, 5), (1, 6)])
    assert_same_rows(skew_join(left, right, ["k"], "left"), [(None, None), (1, 6)])
    assert_same_rows(
        skew_join(left, right, ["k"], "left", nulls_match=True), [(None, 5), (1, 6)]
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        skew_join(make_df(spark, "k int", []), make_df(spark, "k bigint", []), ["k"])


def test_pruned_lookup_skips_files_outside_key_range(spark, tmp_path):
    spark.range(0, 1000, numPartitions=10).write.parquet(str(tmp_path / "history"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = pruned_lookup(
            spark.read.parquet(str(tmp_path / "history")),
            spark.range(950, 952),
            ["id"],
            "id",
        )
        assert sorted(actual.collect()) == [(950,), (951,)]
    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


@pytest.mark.parametrize(
    "kind, wanted, unwanted",
    [
        (
            "bigint",
            [-(2**63), -5, 0, 2**63 - 1, None, *range(1_000, 9_000, 7)],
            [500, 10**9],
        ),
        (
            "date",
            [date(1, 1, 1), date(2024, 1, 1), date(9999, 12, 31)],
            [date(2023, 1, 1), None],
        ),
        (
            "timestamp_ntz",
            [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59)],
            [datetime(2000, 1, 1)],
        ),
        ("int", [], [1, None]),
    ],
)
def test_range_filter_keeps_all_keys_and_excludes_wide_gaps(
    spark, kind, wanted, unwanted
):
    range_filter = build_range_filter(make_df(spark, f"v {kind}", zip(wanted)), "v")
    assert_same_rows(
        make_df(spark, f"v {kind}", zip(wanted + unwanted)).filter(range_filter),
        zip(wanted),
    )


def test_as_of_join_includes_same_day_and_excludes_future_rows(spark):
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    timeline = make_df(
        spark,
        "k int, since date, v string",
        [(1, second, "old"), (1, third, None), (None, first, "x")],
    )
    fact_rows = [
        (1, first),
        (1, second),
        (1, second),
        (1, third),
        (1, None),
        (None, third),
    ]
    facts = make_df(spark, "k int, day date", fact_rows)
    unmatched = [
        (1, first, None, None),
        (1, None, None, None),
        (None, third, None, None),
    ]
    expected = [
        *unmatched,
        (1, second, second, "old"),
        (1, second, second, "old"),
        (1, third, third, None),
    ]
    assert_same_rows(as_of_join(facts, timeline, "k", "day", "since"), expected)


def test_connected_components_of_long_chain_and_star(spark):
    nodes = random.Random(2).sample(range(-500, 500), 1000)
    chain = nodes[:600]
    star = nodes[600:990]
    isolated = nodes[990:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], node) for node in star],
        (chain[5], chain[4]),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, *[[node] for node in isolated])
        for node in group
    ]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in nodes])
    assert_same_rows(
        with_component(nodes_df, "node", make_df(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_suggestions_for_high_volume_supplier_match_brute_force(spark):
    rng = random.Random(3)

    def make_row(row_id):
        amount = rng.choice(
            [
                "95",
                "100",
                "105",
                "94.99",
                "105.01",
                "97.5",
                "0",
                "-100",
                rng.randint(90, 110),
            ]
        )
        return (
            row_id,
            1,
            date(1969, 11, 1) + timedelta(rng.randrange(150)),
            Decimal(amount),
        )

    orders = [make_row(index - 50) for index in range(150)]
    orphans = list(map(make_row, range(200)))
    expected = []
    for transaction_id, supplier_id, invoice_date, billed in orphans:
        candidates = [
            (
                abs(received - billed),
                invoice_date - order_date,
                order_id,
                received - billed,
            )
            for order_id, _, order_date, received in orders
            if 0 <= (invoice_date - order_date).days <= 60
            and 0 < received >= 20 * abs(received - billed)
        ]
        expected.append(
            (
                transaction_id,
                supplier_id,
                len(candidates),
                *min(candidates, default=[None] * 4)[2:],
            )
        )
    invoice_columns = (
        "supplier_id long, transaction_date date, amount_excluding_tax decimal(18,4)"
    )
    order_columns = "supplier_id long, order_date date, received_amount decimal(38,2)"
    actual = suggest_orders(
        make_df(spark, f"supplier_transaction_id long, {invoice_columns}", orphans),
        make_df(spark, f"purchase_order_id long, {order_columns}", orders),
    )
    assert_same_rows(actual, expected)
