"""Invoices enriched with the daily high temperature at the supplier's location."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.times import timestamp_ntz_lit, month_start
from ledgervane.operators.joins import as_of_join, skew_join
from ledgervane.operators.ranking import preview, top_per_group
from ledgervane.period import FIRST_HALF_LAST_MONTH, SECOND_HALF_START
from ledgervane.plans.catalog import job
from ledgervane.plans.payables.ledger import TRANSACTION_ID, get_current_invoices
from ledgervane.plans.payables.reconciliation import (
    ORDER_KEY,
    TRANSACTION_KEY,
    read_reconciled_ledger,
)
from ledgervane.plans.suppliers.zips import broadcast_if_small, extract_supplier_zips
from ledgervane.plans.weather.readings import (
    read_reported_highs,
    extract_reported_highs,
    get_latest_valid_highs,
)
from ledgervane.plans.weather.stations import (
    filter_to_mapped_stations,
    read_station_map,
)
from ledgervane.session import checkpoint
from ledgervane.sinks.tables import StoredTable
from ledgervane.sinks.warehouse import Warehouse, log_rows
from ledgervane.sources.inputs import read_input

FINAL_COLUMNS = [
    "purchase_order_id",
    "supplier_id",
    "zip_code",
    "wx_date",
    "po_total_amount",
    "amount_excluding_tax",
    "invoiced_vs_quoted",
    "high_temp",
]


def get_supplier_locations(suppliers: DataFrame) -> DataFrame:
    """Return each distinct `supplier_id` and `zip_code` pair, with its row count as `supplier_rows`."""
    grouped = extract_supplier_zips(suppliers).groupBy(
        "supplier_id", F.col("zip5").alias("zip_code")
    )
    return grouped.agg(F.count("*").alias("supplier_rows"))


def map_suppliers_to_stations(
    suppliers: DataFrame, station_map: DataFrame
) -> DataFrame:
    """Add `station_id` to each supplier location, dropping locations whose ZIP has no station."""
    zip_stations = broadcast_if_small(
        station_map.select(F.col("zip").alias("zip_code"), "station_id")
    )
    return get_supplier_locations(suppliers).join(zip_stations, "zip_code")


def read_supplier_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_suppliers_to_stations(
        read_input(spark, data_dir, "supplier_master"),
        read_station_map(spark, data_dir),
    )


def read_supplier_stations_and_readings(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the supplier-to-station mapping and the daily readings filtered to those stations."""
    daily = read_input(spark, data_dir, "weather_daily", declared=False)
    station_map = read_station_map(spark, data_dir, map_dir)
    locations = map_suppliers_to_stations(
        read_input(spark, data_dir, "supplier_master"), station_map
    )
    return locations, filter_to_mapped_stations(daily, station_map)


def select_primary_stations(locations: DataFrame) -> DataFrame:
    """Return each supplier's lowest mapped `zip_code` and its `station_id`."""
    return top_per_group(locations, ["supplier_id"], ["zip_code"], 1).select(
        "supplier_id", "zip_code", "station_id"
    )


def join_supplier_locations(reconciled: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per invoice and supplier location, with `transaction_date` renamed to `wx_date`."""
    return skew_join(
        reconciled.withColumnRenamed("transaction_date", "wx_date"),
        locations,
        ["supplier_id"],
    )


def join_weather(
    reconciled: DataFrame,
    locations: DataFrame,
    highs: DataFrame,
    by: str = "station_id",
) -> DataFrame:
    """Return one row per invoice, supplier location and high reported there on the invoice date.

    `by` is the join key between `locations` and `highs`. Joining on station rather than ZIP avoids
    duplicating a station's entire time series for every ZIP mapped to it.
    """
    return skew_join(
        join_supplier_locations(reconciled, locations), highs, [by, "wx_date"]
    )


def explode_supplier_rows(joined: DataFrame) -> DataFrame:
    """Repeat each row `supplier_rows` times and select the final columns. Exploding last keeps the joins small."""
    return joined.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "supplier_rows"))
    ).select(*FINAL_COLUMNS)


def build_invoice_weather(
    reconciled: DataFrame,
    locations: DataFrame,
    highs: DataFrame,
    by: str = "station_id",
) -> DataFrame:
    return explode_supplier_rows(join_weather(reconciled, locations, highs, by))


def read_invoice_weather(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    locations, daily = read_supplier_stations_and_readings(spark, data_dir, map_dir)
    return build_invoice_weather(
        read_reconciled_ledger(spark, data_dir),
        locations,
        extract_reported_highs(daily),
    )


def store_invoice_weather(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `invoice_weather` table and log a preview."""
    stored = warehouse.table("invoice_weather").replace(df)
    log_rows("Lowest order ids in invoice_weather", preview(stored))
    return stored


def _with_month(df: DataFrame) -> DataFrame:
    # Rebalancing keeps the file count per month low while still splitting large months across tasks.
    return df.withColumn("wx_month", month_start("wx_date")).hint(
        "rebalance", "wx_month"
    )


def rebuild_month(
    table: StoredTable,
    month: date,
    reconciled: DataFrame,
    locations: DataFrame,
    highs: DataFrame,
) -> None:
    """Overwrite one month's partition, reading only that month's invoices and highs."""
    first_day = month.replace(day=1)
    month_bounds = F.lit(first_day), F.last_day(F.lit(first_day))
    invoices = reconciled.filter(F.col("transaction_date").between(*month_bounds))
    month_df = build_invoice_weather(
        invoices, locations, highs.filter(F.col("wx_date").between(*month_bounds))
    )
    table.replace_partition(_with_month(month_df), "wx_month", first_day)


def classify_drop_reasons(
    ledger: DataFrame,
    po_lines: DataFrame,
    suppliers: DataFrame,
    station_map: DataFrame,
    highs: DataFrame,
) -> DataFrame:
    """Label each distinct transaction as kept, or by the first join that drops it from the final table."""
    supplier_day_key = ["supplier_id", "transaction_date"]
    zip_stations = broadcast_if_small(
        station_map.select(F.col("zip").alias("zip_code"), "station_id")
    )
    locations = get_supplier_locations(suppliers).join(zip_stations, "zip_code", "left")
    highs = filter_to_mapped_stations(highs, station_map)
    reported_days = highs.select(
        "station_id", F.col("wx_date").alias("transaction_date")
    ).distinct()

    # Resolve supplier-dependent outcomes once per supplier and day, before joining to transactions.
    supplier_days = skew_join(
        ledger.select(*supplier_day_key).distinct(), locations, ["supplier_id"]
    )
    supplier_days = skew_join(
        supplier_days,
        reported_days.withColumn("reported", F.lit(True)),
        reported_days.columns,
        "left",
    )
    weather_outcome = F.when(F.count("reported") > 0, "kept").when(
        F.count("station_id") > 0, "no_reading"
    )
    daily_outcomes = supplier_days.groupBy(*supplier_day_key).agg(
        weather_outcome.otherwise("no_station").alias("fate")
    )

    transactions = ledger.groupBy(*TRANSACTION_KEY).agg(
        F.count("*").alias("ledger_rows")
    )
    orders = po_lines.select(*ORDER_KEY).distinct().withColumn("has_lines", F.lit(True))
    joined = skew_join(
        skew_join(transactions, orders, ORDER_KEY, "left"),
        daily_outcomes,
        supplier_day_key,
        "left",
        nulls_match=True,
    )
    outcome = (
        F.when(
            F.col("supplier_id").isNull() | F.col("purchase_order_id").isNull(),
            "missing_key",
        )
        .when(F.col("has_lines").isNull(), "no_order_lines")
        .otherwise(F.coalesce("fate", F.lit("no_postal_code")))
    )
    return joined.select(*TRANSACTION_KEY, "ledger_rows", outcome.alias("outcome"))


def with_recent_high(
    invoices: DataFrame, locations: DataFrame, highs: DataFrame, most_days: int
) -> DataFrame:
    """Add each invoice's `zip`, `station_id` and latest valid high, looking back at most `most_days` days."""
    primary_stations = select_primary_stations(locations).withColumnRenamed(
        "zip_code", "zip"
    )
    invoices_with_station = checkpoint(
        skew_join(invoices, primary_stations, ["supplier_id"], "left")
    )
    station_highs = highs.select(
        "station_id", F.col("observation_date").alias("wx_date"), "high_temp"
    )
    is_recent = F.datediff("transaction_date", "wx_date") <= most_days
    matched = as_of_join(
        invoices_with_station,
        station_highs,
        "station_id",
        "transaction_date",
        since="wx_date",
    )
    return matched.withColumns(
        {name: F.when(is_recent, F.col(name)) for name in ("wx_date", "high_temp")}
    )


@job
def invoice_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    map_dir: str | None = None,
) -> DataFrame:
    """Store each reconciled invoice with that day's high at the station nearest its supplier."""
    return store_invoice_weather(
        read_invoice_weather(spark, data_dir, map_dir), Warehouse(spark, output_dir)
    )


@job
def invoice_weather_preview(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Preview the ten output rows with the lowest purchase order IDs, without storing anything."""
    return preview(read_invoice_weather(spark, data_dir, map_dir))


@job
def backfill_invoice_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = FIRST_HALF_LAST_MONTH,
    published_at: datetime = SECOND_HALF_START,
    map_dir: str | None = None,
) -> DataFrame:
    """Backfill one `month` of the final table with late-arriving weather, leaving other partitions unchanged.

    If `invoice_weather_by_month` does not exist yet, it is first built from the readings
    received before `published_at`.
    """
    table = Warehouse(spark, output_dir).table("invoice_weather_by_month")
    reconciled, (locations, daily) = read_reconciled_ledger(
        spark, data_dir
    ), read_supplier_stations_and_readings(spark, data_dir, map_dir)
    if not table.exists():
        initial_highs = extract_reported_highs(
            daily.filter(F.col("received_at") < timestamp_ntz_lit(published_at))
        )
        table.replace(
            _with_month(build_invoice_weather(reconciled, locations, initial_highs)),
            partition_by="wx_month",
        )
    rebuild_month(table, month, reconciled, locations, extract_reported_highs(daily))
    return table.read()


@job
def invoice_loss_reasons(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Report whether each transaction reaches the final table and, if not, why it is dropped."""
    tables = [
        read_input(spark, data_dir, name)
        for name in ("invoice_ledger", "po_lines", "supplier_master")
    ]
    return classify_drop_reasons(
        *tables,
        read_station_map(spark, data_dir, map_dir),
        read_reported_highs(spark, data_dir),
    )


@job
def invoice_weather_asof(
    spark: SparkSession, data_dir: str, most_days: int = 7, map_dir: str | None = None
) -> DataFrame:
    """Join each current invoice to the latest high at its supplier's station, up to a week old by default."""
    invoices = get_current_invoices(read_input(spark, data_dir, "invoice_ledger"))
    locations, daily = read_supplier_stations_and_readings(spark, data_dir, map_dir)
    invoice_dates = invoices.select(TRANSACTION_ID, "supplier_id", "transaction_date")
    return with_recent_high(
        invoice_dates, locations, get_latest_valid_highs(daily), most_days
    )
