import math
from datetime import date

import pytest
from ledgervane.plans.suppliers.history import deduplicate_suppliers, sync_suppliers
from ledgervane.sources.inputs import read_input
from tests.support import assert_same_rows


def test_sync_suppliers_matches_current_snapshot_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    changes_df = sync_suppliers(spark, awkward_dir, warehouse.path)
    assert_same_rows(
        changes_df.select("change_kind").distinct(),
        [("insert",), ("update",), ("delete",)],
    )
    current_df = deduplicate_suppliers(
        read_input(spark, awkward_dir, "supplier_master")
    )
    assert_same_rows(warehouse.table("synced_suppliers").read(), current_df)
    assert sync_suppliers(spark, awkward_dir, warehouse.path).isEmpty()
