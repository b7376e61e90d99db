"""Query the landing area as a table of `file_path`, `modified_at`, `size_bytes` and `file_text`.

A file version is identified by its path and modification time. An edited file has several versions, and a
version may be listed more than once. `landed_bytes` lists a file system folder in the same form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.operators.ranking import top_per_group

VERSION_KEY = ["file_path", "modified_at"]
LISTING_COLUMNS = [*VERSION_KEY, "size_bytes"]


def path_matches_regex(regex: str) -> Column:
    """Return a predicate for paths that fully match a regular expression."""
    return F.col("file_path").rlike(rf"^(?:{regex})\z")


def path_matches_wildcard(wildcard: str) -> Column:
    """Return a predicate for paths that match a wildcard pattern, where `*` matches anything except `/`."""
    literals = wildcard.split("*")
    # Unlike the regex, the literal prefix filter is pushed down to the scan.
    return path_starts_with(literals[0]) & path_matches_regex(
        "[^/]*".join(map(re.escape, literals))
    )


def path_equals(path: str) -> Column:
    return F.col("file_path") == path


def path_starts_with(prefix: str) -> Column:
    return F.col("file_path").startswith(prefix)


def path_ends_with(suffix: str) -> Column:
    return F.col("file_path").endswith(suffix)


def deduplicate_versions(files: DataFrame) -> DataFrame:
    """Keep one listing per file version."""
    return top_per_group(files, VERSION_KEY, ["size_bytes"], 1).drop("place")


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the `file_path` and `modified_at` of each path's latest version, without reading file contents."""
    return files.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))


def filter_to_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep the listings, or rows read from files, that belong to one of `versions`, which must be distinct."""
    return skew_join(df, versions, VERSION_KEY, "left_semi")


def get_latest_listings(files: DataFrame) -> DataFrame:
    """Return the listings of each path's latest version."""
    return filter_to_versions(files, get_latest_versions(files))
