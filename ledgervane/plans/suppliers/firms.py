"""Entity resolution: group supplier ids that belong to the same firm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgervane.functions.postal import digits_only
from ledgervane.operators.components import with_component
from ledgervane.operators.joins import skew_join
from ledgervane.plans.catalog import job
from ledgervane.sources.inputs import read_input

IDENTIFYING_COLUMNS = ("bankaccountnumber", "phonenumber")


def group_suppliers_by_firm(suppliers: DataFrame) -> DataFrame:
    """Return each supplier id with the minimum id and the size of its connected component.

    Suppliers are linked by a shared bank account or phone number, compared on digits only.
    All-zero placeholder values are ignored.
    """
    valid_suppliers = suppliers.filter(
        F.col("supplierid").isNotNull()
    ).withColumnRenamed("supplierid", "supplier_id")
    match_key = ["kind", "digits"]
    identifiers = valid_suppliers.select(
        "supplier_id",
        F.posexplode(F.array(*map(digits_only, IDENTIFYING_COLUMNS))).alias(*match_key),
    )
    identifiers = identifiers.filter(F.col("digits").rlike("[1-9]"))
    # Link each supplier to the minimum id for its match key, which connects them all without a pairwise self-join.
    min_supplier_ids = identifiers.groupBy(*match_key).agg(
        F.min("supplier_id").alias("first_holder")
    )
    edges = skew_join(identifiers, min_supplier_ids, match_key).select(
        "supplier_id", "first_holder"
    )
    members = with_component(
        valid_suppliers.select("supplier_id").distinct(), "supplier_id", edges
    )
    component_sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return skew_join(members, component_sizes, ["component"]).withColumnRenamed(
        "component", "group_id"
    )


@job
def duplicate_supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the supplier ids that are linked through shared bank accounts or phone numbers."""
    return group_suppliers_by_firm(read_input(spark, data_dir, "supplier_master"))
