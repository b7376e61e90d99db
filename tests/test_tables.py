from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgervane.errors import MissingInputError
from ledgervane.schemas import INT
from ledgervane.sinks import tables
from tests.support import Stopped, assert_same_rows, make_df, stop_before_publishing


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k int, v string", rows)


def test_table_does_not_exist_after_interrupted_first_write(table, pairs):
    with stop_before_publishing("things"), pytest.raises(Stopped):
        table.replace(pairs((1, "a")))
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


@pytest.mark.parametrize("write", ["replace", "append", "merge"])
def test_interrupted_write_leaves_rows_and_metadata_unchanged(table, pairs, write):
    table.noting(step=1).replace(pairs((1, "a")))
    with stop_before_publishing("things"), pytest.raises(Stopped):
        getattr(table.noting(step=2), write)(
            pairs((1, "b")), *([["k"]] if write == "merge" else [])
        )
    assert table.note("step") == 1
    table.append(pairs((2, "c")))
    assert_same_rows(table.read(), [(1, "a"), (2, "c")])


def test_reader_keeps_snapshot_when_table_is_rewritten(table, pairs):
    snapshot_df = table.replace(pairs((1, "a")))
    table.add_column("twice", INT)
    assert_same_rows(table.read(), [(1, "a", None)])
    assert_same_rows(table.update({"twice": F.col("k") * 2}), [(1, "a", 2)])
    assert_same_rows(snapshot_df, [(1, "a")])


def test_append_resolves_columns_by_name_and_casts_to_table_schema(spark, table, pairs):
    table.create(pairs().schema)
    table.append(make_df(spark, "extra int, V int, K string", [(0, 7, "1")]))
    table.append(make_df(spark, "k int", [(2,)]))
    assert_same_rows(table.read(), pairs((1, "7"), (2, None)))


def test_merge_replaces_all_rows_with_matching_keys(table, pairs):
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.merge(
        tables.build_replacement_changes(
            pairs((2, None)).select("k"), pairs((1, "x"), (None, "y"), (None, "y"))
        ),
        ["k"],
    )
    assert_same_rows(table.read(), [(1, "x"), (3, "d"), (None, "y"), (None, "y")])
    table.merge(
        pairs((2, "back"), (None, "z")).withColumn(tables.CHANGE_KIND, F.lit("new")),
        ["k"],
    )
    expected = [(1, "x", None), (2, "back", "new"), (3, "d", None), (None, "z", "new")]
    assert_same_rows(table.read(with_change_kind=True), expected)


def test_merges_are_compacted_periodically(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 2)
    for step in range(5):
        table.merge(pairs((step, "own"), (None, str(step))), ["k"])
    assert_same_rows(table.read(), [(None, "4"), *[(step, "own") for step in range(5)]])
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_folders = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        len(active_folders) == 2
        and len(superseded_folders) == 5
        and not active_folders & superseded_folders
    )


def test_small_merges_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 2)
    table.replace(spark.range(100))
    for step in range(4):
        deletes_df, inserts_df = (
            make_df(spark, "id bigint", [(row_id,)]) for row_id in (step, 100 + step)
        )
        table.merge(tables.build_replacement_changes(deletes_df, inserts_df), ["id"])
    assert_same_rows(table.read(), spark.range(4, 104))
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert "table_write=1" in active_folders and len(active_folders) <= 3


@pytest.mark.parametrize("keys", [None, ["id"]], ids=["append", "merge"])
def test_small_writes_are_compacted_without_rewriting_large_folder(spark, table, keys):
    table.replace(spark.range(50, 10_000))
    for step in range(50):
        single_row_df = spark.range(step, step + 1, numPartitions=1)
        table.merge(single_row_df, keys) if keys else table.append(single_row_df)
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert (
        "table_write=1" in active_folders
        and len(active_folders) <= tables.MOST_FOLDERS + 1
    )
    assert_same_rows(table.read(), spark.range(10_000))


def test_merge_on_different_keys_and_append_work_after_merge(table, pairs):
    table.merge(pairs((1, "a"), (2, "b")), ["k"])
    table.merge(pairs((3, "a")), ["v"])
    table.append(pairs((4, "a")))
    assert_same_rows(table.read(), [(2, "b"), (3, "a"), (4, "a")])


def test_replace_partition_does_not_rewrite_other_partitions(spark, table):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    table.replace(
        make_df(spark, "month date, v int", [(may, 1), (june, 2)]), partition_by="month"
    )
    may_files = [file for file in table.read().inputFiles() if f"month={may}" in file]
    table.replace_partition(
        make_df(spark, "month date, v int", [(june, 3), (may, 4)]), "month", june
    )
    assert_same_rows(table.read(), [(may, 1), (june, 3)])
    table.replace_partition(make_df(spark, "month date, v int", []), "month", june)
    assert_same_rows(table.read(), [(may, 1)])
    assert table.read().inputFiles() == may_files


def test_registered_view_matches_table_after_each_write_operation(
    spark, warehouse, table, pairs
):
    writes = [
        lambda: table.create(pairs().schema),
        lambda: table.replace(pairs((1, "a"), (None, "b")), partition_by="k"),
        lambda: table.append(pairs((2, "c"), (3, "d"))),
        lambda: table.add_column("more", INT),
        lambda: table.merge(
            tables.build_replacement_changes(
                pairs((2, None)).select("k"), pairs((None, "e"))
            ),
            ["k"],
        ),
        lambda: table.replace(pairs((4, "f"))),
    ]
    for write in writes:
        write()
        warehouse.register("purchasing")
        assert_same_rows(spark.newSession().table("purchasing.things"), table.read())
