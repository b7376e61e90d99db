import json
import os
from pathlib import Path

import pytest

from ledgervane.cli import main
from ledgervane.plans.catalog import all_jobs
from ledgervane.plans.statements import render_statement
from tests.support import (
    assert_same_rows,
    write_landing_files,
    run_sql,
    run_reference_sql,
)


@pytest.fixture
def folders(awkward_dir, warehouse):
    return ["--input", awkward_dir, "--output", warehouse.path]


def test_every_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(all_jobs())


def test_rerunning_job_with_parameter_override_supersedes_previous_write(
    awkward_dir, folders, warehouse, capsys
):
    for _ in range(2):
        assert (
            main(
                [
                    "job",
                    "payables_aging",
                    *folders,
                    "--set",
                    "reporting_day=2020-01-01",
                    "--save-as",
                    "aging",
                ]
            )
            == 0
        )
    expected = run_sql(
        awkward_dir,
        render_statement("payables_aging").replace("2025-02-01", "2020-01-01"),
    )
    assert_same_rows(warehouse.table("aging").read(), expected)
    capsys.readouterr()
    assert main(["superseded", *folders[2:]]) == 0
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "table_write=1"
    ]


def test_compaction_preserves_rows_and_metadata_and_skips_single_write_tables(
    spark, warehouse
):
    appended_table = warehouse.table("grown")
    single_write_table = warehouse.table("whole")
    single_write_table.replace(spark.range(1))
    for batch_id in range(3):
        appended_table.noting(batch_id=batch_id).append(spark.range(1))
    assert main(["compact", "--output", warehouse.path]) == 0
    assert_same_rows(spark.read.parquet(appended_table.location()), [(0,)] * 3)
    assert (
        appended_table.note("batch_id") == 2
        and single_write_table.superseded_folders() == []
    )


@pytest.mark.parametrize(
    "assignment, hint",
    [("day=1", "it has: reporting_day"), ("reporting_day=soon", "like 2025")],
)
def test_invalid_parameter_fails_with_hint(folders, capsys, assignment, hint):
    assert main(["job", "payables_aging", *folders, "--set", assignment]) == 1
    assert hint in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [["batch", "--input", "nowhere"], ["sql", "SELECT * FROM nowhere"]]
)
def test_missing_table_is_reported_without_traceback(warehouse, capsys, command):
    assert main([*command, "--output", warehouse.path]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_stream_processes_available_data_and_exits(awkward_dir, warehouse, folders):
    assert main(["stream", "weekly_receipts", *folders]) == 0
    assert_same_rows(
        warehouse.table("live_weekly_receipts").read(),
        run_reference_sql(awkward_dir, "weekly_receipts"),
    )


def test_stream_reprocesses_modified_landing_file(folders, warehouse, tmp_path):
    for mtime, order_ids in enumerate([[1, 2], [3]]):
        landing_dir = write_landing_files(
            tmp_path / "landing",
            {"po_monthly/a.csv": "\n".join(["PurchaseOrderID", *map(str, order_ids)])},
        )
        os.utime(f"{landing_dir}/po_monthly/a.csv", (0, mtime))
        assert main(["stream", "order_files", *folders, "--landing", landing_dir]) == 0
        assert_same_rows(
            warehouse.table("live_order_lines").read().select("purchase_order_id"),
            zip(order_ids),
        )


def test_load_reports_counts_by_outcome(spark, warehouse, tmp_path, capsys):
    files = {
        "po_monthly/a.csv": "PurchaseOrderID\n1\nx\n",
        "gazetteer/zcta_2021.txt": "GEOID\n00501\n",
    }
    assert (
        main(
            [
                "load",
                "--landing",
                write_landing_files(tmp_path / "landing", files),
                "--output",
                warehouse.path,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(line in stdout for line in ("|read|2|", "|loaded|2|", "|skipped|1|"))
