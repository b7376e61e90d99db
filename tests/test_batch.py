import logging
import os
import re
import shutil
from dataclasses import replace

import pytest

from ledgervane.errors import MissingInputError
from ledgervane.plans import batch
from ledgervane.plans.loads import audit
from ledgervane.plans.payables.reconciliation import reconcile_from_files


@pytest.mark.parametrize("table", ["weather_stations", "weather_daily"])
def test_missing_weather_table_fails_before_any_load(
    spark, awkward_dir, tmp_path, warehouse, table
):
    incomplete_dir = shutil.copytree(
        awkward_dir, tmp_path / "input", ignore=shutil.ignore_patterns(f"{table}.*")
    )
    with pytest.raises(MissingInputError, match=table):
        batch.procurement_full_run(spark, str(incomplete_dir), warehouse.path)
    assert warehouse.table_names() == []
