"""Parquet tables with atomic, manifest-based commits.

Spark's built-in overwrite deletes the old files first, cannot read the table it replaces, and leaves a
partially written table on failure. Instead, each write goes to a new numbered folder and is committed
with a small manifest listing the folders in the current snapshot. Readers use the latest manifest.
Files are never deleted. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import functools
import itertools
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from ledgervane.errors import MissingInputError
from ledgervane.folders import Folder
from ledgervane.operators.columns import (
    column_named,
    conform_to_schema,
    empty_dataframe,
    quoted,
)
from ledgervane.operators.joins import build_range_filter, skew_join
from ledgervane.schemas import TEXT

log = logging.getLogger(__name__)

CHANGE_KIND = "change_kind"
DELETE = "delete"

# Once appends or merges accumulate this many folders, the small, recent ones are compacted into one.
# A full rewrite happens only if the merged changes reach this fraction of the table's rows, which keeps
# compaction cost proportional to the volume of changes.
MOST_FOLDERS = 16
REWRITE_THRESHOLD_RATIO = 0.25

_MANIFEST = "_manifest.json"
_FOLDER_PREFIX = "table_write="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Manifest(NamedTuple):
    schema: StructType
    folders: Sequence[str] = ()
    merged_folders: Sequence[str] = ()
    merge_keys: Sequence[str] = ()
    row_counts: Mapping[str, int] = {}
    cluster_by: str | None = None
    notes: Mapping[str, Any] = {}

    def rows_in(self, folders: Sequence[str]) -> int:
        return sum(
            self.row_counts.get(write_folder, 0)
            for write_folder in set(map(_get_write_folder, folders))
        )

    def small_tail(self, folders: Sequence[str]) -> int:
        """Return the index of the first folder to compact.

        Start with the newer half and add older folders while each is no larger than all newer ones combined.
        """
        start = len(folders) // 2
        while start > 0 and self.rows_in(folders[start - 1 : start]) <= self.rows_in(
            folders[start:]
        ):
            start -= 1
        return min(start, len(folders) - 2)


class _WriteResult(NamedTuple):
    folder: str
    summary: str
    row_count: int = 0


class StoredTable:
    """A Parquet table at `path`, which need not exist yet.

    Each write logs its row count and the `report` aggregates, both observed during the write.
    It also commits `notes`, the metadata that jobs use to track progress, atomically with the data.

    If `cluster_by` names a date or integer column, files are range-partitioned and sorted by it,
    so that `lookup` can skip files and pages that contain none of the requested values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        notes: Mapping[str, Any] | None = None,
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._notes = dict(notes or {})
        self._cluster_by = cluster_by
        self.path = self._folder.path

    def noting(self, **notes: Any) -> StoredTable:
        """Return a new handle to this table that adds `notes` to the metadata of its commits."""
        return StoredTable(
            self._spark, self.path, self._notes | notes, self._cluster_by
        )

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        manifest = self._newest_manifest()
        return dict(manifest.notes) if manifest else {}

    def note(self, name: str) -> Any:
        return self.notes().get(name)

    def exists(self) -> bool:
        return self._newest_write() is not None

    def read(self, with_change_kind: bool = False) -> DataFrame:
        """Return the current snapshot of the table, isolated from later writes.

        `with_change_kind` adds the `change_kind` of rows from the latest merge, and null for all other rows.
        """
        return self._rows(self._manifest(), F.lit(True), with_change_kind)

    def lookup(
        self, keys_df: DataFrame, keys: Sequence[str], skip_last_append: bool = False
    ) -> DataFrame:
        """Return the rows that match `keys_df` on `keys`. Both `keys` and any merge keys must include `cluster_by`.

        `skip_last_append` avoids scanning the `last_appended` rows, for callers that already have them.
        """
        manifest = self._manifest()
        if skip_last_append:
            manifest = manifest._replace(folders=manifest.folders[:-1])
        candidates_df = self._rows(
            manifest,
            build_range_filter(keys_df, self._cluster_by),
            with_change_kind=False,
        )
        return skew_join(
            candidates_df,
            keys_df.select(*keys).distinct(),
            keys,
            "left_semi",
            nulls_match=True,
        )

    def last_appended(self) -> DataFrame:
        """Return the latest batch of an append-only table, or all rows if it has since been compacted."""
        manifest = self._manifest()
        return self._scan(manifest.schema, manifest.folders[-1:])

    def has_earlier_appends(self) -> bool:
        """Return whether the table has files other than those read by `last_appended`."""
        return len(self._manifest().folders) > 1

    def as_sql(self) -> str:
        """Return a standalone Spark SQL query for the current snapshot."""
        manifest = self._manifest()
        if not manifest.merged_folders:
            return " UNION ALL ".join(
                self._select(manifest.schema, folder)
                for folder in manifest.folders or [None]
            )
        schema = _extend_schema(manifest.schema, {CHANGE_KIND: TEXT})
        version_col = _generate_unique_column_name(manifest.schema)
        versioned_folders = [
            *[(0, folder) for folder in manifest.folders],
            *enumerate(manifest.merged_folders, 1),
        ]
        selects = [
            f"SELECT *, {version} AS {version_col} FROM ({self._select(schema, folder)})"
            for version, folder in versioned_folders
        ]
        keys, columns = (
            ", ".join(map(quoted, names))
            for names in (manifest.merge_keys, manifest.schema.names)
        )
        version_lag_expr = f"max({version_col}) OVER (PARTITION BY {keys}) - {version_col} AS {version_col}"
        subquery = f"SELECT {columns}, {CHANGE_KIND}, {version_lag_expr} FROM ({' UNION ALL '.join(selects)})"
        return f"SELECT {columns} FROM ({subquery}) WHERE {version_col} = 0 AND NOT {CHANGE_KIND} <=> '{DELETE}'"

    def create(self, schema: StructType) -> None:
        """Create an empty table with `schema`, replacing any existing table."""
        self._publish(
            _WriteResult(self._next_folder(), "row_count=0"), _Manifest(schema)
        )

    def replace(
        self,
        rows: DataFrame,
        report: Sequence[Column] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from it, and return the new snapshot."""
        result = self._write(rows, report, partition_by)
        folders = self._partitions(result.folder) if partition_by else [result.folder]
        self._publish(result, _Manifest(rows.schema, folders))
        return self._scan(rows.schema, folders)

    def replace_partition(self, rows: DataFrame, column: str, value: Any) -> None:
        """Overwrite a single date or numeric partition with the matching `rows`, clearing it if none match."""
        manifest = self._manifest()
        result = self._write(
            conform_to_schema(rows, manifest.schema).filter(F.col(column) == value),
            partition_by=column,
        )
        retained_folders = [
            folder
            for folder in manifest.folders
            if not folder.endswith(f"/{column}={value}")
        ]
        self._publish(
            result,
            manifest._replace(
                folders=retained_folders + self._partitions(result.folder)
            ),
        )

    def append(self, rows: DataFrame, report: Sequence[Column] = ()) -> None:
        """Append `rows`, matching columns by name and casting them to the table schema."""
        manifest = self._manifest_to_extend(rows.schema, merge_keys=[])
        result = self._write(conform_to_schema(rows, manifest.schema), report)
        self._publish(
            result, manifest._replace(folders=[*manifest.folders, result.folder])
        )

    def merge(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes_df`, replacing all existing rows for each of its keys. Key matching is null-safe.

        A change whose optional `change_kind` is `delete` only removes the key's existing rows.
        Only the changes are written; they are periodically compacted together or into the base table.
        """
        manifest = self._manifest_to_extend(changes_df.drop(CHANGE_KIND).schema, keys)
        result = self._write(
            conform_to_schema(
                changes_df, _extend_schema(manifest.schema, {CHANGE_KIND: TEXT})
            )
        )
        folders = [*manifest.merged_folders, result.folder]
        self._publish(
            result, manifest._replace(merged_folders=folders, merge_keys=keys)
        )

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column if it does not exist. It is null in existing rows; no data is rewritten."""
        manifest = self._manifest()
        if name not in manifest.schema.names:
            result = _WriteResult(self._next_folder(), f"new column {name}")
            self._publish(
                result,
                manifest._replace(
                    schema=_extend_schema(manifest.schema, {name: data_type})
                ),
            )

    def update(self, assignments: Mapping[str, Column]) -> DataFrame:
        """Apply column `assignments` to every row and return the updated table."""
        df = self.read()
        return self.replace(
            conform_to_schema(df.withColumns(dict(assignments)), df.schema)
        )

    def compact(self) -> None:
        """Compact the append and merge folders into one, preserving rows and commit metadata."""
        manifest = self._manifest()
        unpartitioned = [folder for folder in manifest.folders if "/" not in folder]
        if manifest.merged_folders or len(unpartitioned) > 1:
            self._as_written(manifest).replace(self.read())

    def location(self) -> str | None:
        """Return the table's single Parquet folder if the last write was an unpartitioned overwrite."""
        folder = self._newest_write()
        return (
            f"{self.path}/{folder}"
            if list(self._manifest().folders) == [folder]
            else None
        )

    def superseded_folders(self) -> list[str]:
        """List older folders that the current snapshot does not reference, for the retention policy to expire."""
        manifest = self._manifest()
        write_folders = self._writes()
        active_folders = set(
            map(_get_write_folder, (*manifest.folders, *manifest.merged_folders))
        )
        older_folders = write_folders[write_folders.index(self._newest_write()) + 1 :]
        return [
            f"{self.path}/{folder}"
            for folder in older_folders
            if folder not in active_folders
        ]

    def _writes(self) -> list[str]:
        """List all write folders, committed or not, newest first."""
        return sorted(
            (name for name in self._folder.names() if name.startswith(_FOLDER_PREFIX)),
            key=_parse_write_number,
        )[::-1]

    def _next_folder(self) -> str:
        return f"{_FOLDER_PREFIX}{max(map(_parse_write_number, self._writes()), default=0) + 1}"

    def _partitions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self._spark, f"{self.path}/{folder}").names()
            if "=" in name
        ]

    def _newest_write(self) -> str | None:
        """Return the folder of the latest committed write, if any."""
        return next(
            (
                folder
                for folder in self._writes()
                if self._folder.has(f"{folder}/{_MANIFEST}")
            ),
            None,
        )

    def _newest_manifest(self) -> _Manifest | None:
        folder = self._newest_write()
        if folder is None:
            return None
        payload = json.loads(self._folder.read_text(f"{folder}/{_MANIFEST}"))
        known_fields = {
            name: payload[name] for name in _Manifest._fields if name in payload
        }
        return _Manifest(
            **known_fields | {"schema": StructType.fromJson(payload["schema"])}
        )

    def _manifest(self) -> _Manifest:
        manifest = self._newest_manifest()
        if manifest is None:
            raise MissingInputError(f"No complete table is stored at {self.path}.")
        return manifest

    def _as_written(self, manifest: _Manifest) -> StoredTable:
        """Return a handle with the manifest's metadata, so compaction does not commit a pending write's progress."""
        return StoredTable(self._spark, self.path, manifest.notes, manifest.cluster_by)

    def _manifest_to_extend(
        self, schema: StructType, merge_keys: Sequence[str]
    ) -> _Manifest:
        manifest = self._newest_manifest() or _Manifest(schema)
        appended = manifest.folders
        merged = manifest.merged_folders
        meets_rewrite_threshold = manifest.rows_in(
            merged
        ) >= REWRITE_THRESHOLD_RATIO * manifest.rows_in(appended)
        if merged and (
            manifest.merge_keys != list(merge_keys)
            or (len(merged) >= MOST_FOLDERS and meets_rewrite_threshold)
        ):
            self.compact()
        elif len(merged) >= MOST_FOLDERS:
            start = manifest.small_tail(merged)
            self._fold(
                manifest,
                "merged_folders",
                start,
                self._changes(manifest, merged[start:], F.lit(True))[0],
            )
        elif len(appended) >= MOST_FOLDERS and not merge_keys:
            start = manifest.small_tail(appended)
            self._fold(
                manifest,
                "folders",
                start,
                self._scan(manifest.schema, appended[start:]),
            )
        else:
            return manifest
        return self._manifest()

    def _fold(
        self, manifest: _Manifest, field: str, start: int, rows: DataFrame
    ) -> None:
        table = self._as_written(manifest)
        result = table._write(rows)
        table._publish(
            result,
            manifest._replace(
                **{field: [*getattr(manifest, field)[:start], result.folder]}
            ),
        )

    def _rows(
        self, manifest: _Manifest, key_filter: Column, with_change_kind: bool
    ) -> DataFrame:
        df = self._scan(manifest.schema, manifest.folders).filter(key_filter)
        if not manifest.merged_folders:
            return (
                df.withColumn(CHANGE_KIND, F.lit(None).cast(TEXT))
                if with_change_kind
                else df
            )
        changes_df, changed_keys_df = self._changes(
            manifest, manifest.merged_folders, key_filter
        )
        unchanged_df = skew_join(
            df,
            changed_keys_df,
            list(manifest.merge_keys),
            "left_anti",
            nulls_match=True,
        )
        df = unchanged_df.unionByName(
            changes_df.filter(~F.col(CHANGE_KIND).eqNullSafe(DELETE)),
            allowMissingColumns=True,
        )
        return df if with_change_kind else df.drop(CHANGE_KIND)

    def _changes(
        self, manifest: _Manifest, folders: Sequence[str], key_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest changes per key in the merge `folders`, including deletes, and the changed keys."""
        schema = _extend_schema(manifest.schema, {CHANGE_KIND: TEXT})
        keys = list(manifest.merge_keys)
        version_col = _generate_unique_column_name(schema)
        change_kind = F.col(CHANGE_KIND)
        write_number = F.substring_index(
            F.substring_index("_metadata.file_path", _FOLDER_PREFIX, -1), "/", 1
        )
        changes_df = (
            self._files(schema, folders)
            .withColumn(version_col, write_number.cast("int"))
            .filter(key_filter)
        )
        latest_versions_df = changes_df.groupBy(*keys).agg(
            F.max(version_col).alias(version_col)
        )
        if len(folders) > 1:
            changes_df = skew_join(
                changes_df,
                latest_versions_df,
                [*keys, version_col],
                "left_semi",
                nulls_match=True,
            )
        latest_change_kind = F.when(
            (F.col(version_col) == _parse_write_number(folders[-1]))
            | (change_kind == DELETE),
            change_kind,
        )
        return (
            changes_df.withColumn(CHANGE_KIND, latest_change_kind).drop(version_col),
            latest_versions_df,
        )

    def _files(
        self, schema: StructType, folders: Sequence[str], **options: str
    ) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .options(**options)
            .parquet(*[f"{self.path}/{name}" for name in folders])
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        # Use each write folder as basePath so that partition discovery does not turn its name into a column.
        unpartitioned, partitions = (
            [name for name in folders if ("/" in name) == is_partition]
            for is_partition in (False, True)
        )
        scans = [self._files(schema, unpartitioned)] if unpartitioned else []
        for write_folder, partition_folders in itertools.groupby(
            partitions, _get_write_folder
        ):
            df = self._files(
                schema, list(partition_folders), basePath=f"{self.path}/{write_folder}"
            )
            scans.append(df.select(*map(column_named, schema.names)))
        return (
            functools.reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self._spark, schema)
        )

    def _select(self, schema: StructType, folder: str | None) -> str:
        """Build a SELECT for one folder, filling in its partition value and nulls for columns added later."""
        expressions, source = {}, "WHERE false"
        if folder:
            path = f"{self.path}/{folder}"
            expressions = {
                name: quoted(name) for name in self._spark.read.parquet(path).columns
            }
            source = f"FROM parquet.{quoted(path)}"
            column, _, value = folder.partition("/")[2].partition("=")
            if column and value != _NULL_PARTITION:
                expressions[column] = (
                    f"CAST('{value}' AS {schema[column].dataType.simpleString()})"
                )
        columns = [
            f"{expressions.get(field.name) or f'CAST(NULL AS {field.dataType.simpleString()})'} AS {quoted(field.name)}"
            for field in schema
        ]
        return f"SELECT {', '.join(columns)} {source}"

    def _write(
        self,
        rows: DataFrame,
        report: Sequence[Column] = (),
        partition_by: str | None = None,
    ) -> _WriteResult:
        if self._cluster_by:
            # Break ties with a row hash so that a skewed value can span multiple files.
            tie_breaker = F.xxhash64(*map(column_named, rows.columns))
            rows = rows.repartitionByRange(
                self._cluster_by, tie_breaker
            ).sortWithinPartitions(self._cluster_by)
        folder = self._next_folder()
        observation = Observation()
        observed_df = rows.observe(
            observation, F.count("*").alias("row_count"), *report
        )
        observed_df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        summary = ", ".join(
            f"{name}={value}" for name, value in observation.get.items()
        )
        return _WriteResult(folder, summary, observation.get["row_count"])

    def _publish(self, result: _WriteResult, manifest: _Manifest) -> None:
        active_folders = set(
            map(_get_write_folder, (*manifest.folders, *manifest.merged_folders))
        )
        row_counts = {**manifest.row_counts, result.folder: result.row_count}
        payload = manifest._asdict() | {
            "schema": manifest.schema.jsonValue(),
            "row_counts": {
                folder: count
                for folder, count in row_counts.items()
                if folder in active_folders
            },
            "cluster_by": self._cluster_by or manifest.cluster_by,
            "notes": self._notes,
        }
        self._folder.write_text(f"{result.folder}/{_MANIFEST}", json.dumps(payload))
        log.info("Wrote %s: %s", self.path.rsplit("/", 1)[-1], result.summary)


def build_replacement_changes(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build merge changes that replace the data for `keys` with `rows`, deleting keys that have no new rows."""
    return rows.unionByName(
        keys.withColumn(CHANGE_KIND, F.lit(DELETE)), allowMissingColumns=True
    )


def _get_write_folder(folder: str) -> str:
    return folder.split("/")[0]


def _parse_write_number(folder: str) -> int:
    return int(folder.removeprefix(_FOLDER_PREFIX))


def _generate_unique_column_name(schema: StructType) -> str:
    return "write_no".ljust(max(map(len, schema.names)) + 1, "_")


def _extend_schema(schema: StructType, columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [
            *schema,
            *[StructField(name, data_type) for name, data_type in columns.items()],
        ]
    )
