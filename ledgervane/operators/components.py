"""Connected components of a graph with integer node IDs.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). It shortens paths geometrically and uses only min aggregations and
joins, so no task has to hold a node's adjacency list in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.operators.joins import skew_join
from ledgervane.session import checkpoint


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column with the smallest node ID reachable from each row's `node_col`.

    `edges_df` has two columns, one per endpoint. An isolated node is its own component.
    """
    edges = _contract_edges(_canonicalize_edges(edges_df, *edges_df.columns))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    labelled_df = skew_join(df, edges.toDF(node_col, "component"), [node_col], "left")
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _canonicalize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Orient edges from the larger ID (`node`) to the smaller (`lower`), dropping self-loops and duplicates."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    return edges.filter(F.col("node") != F.col("lower")).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined_df = skew_join(
        edges, _lowest_neighbours(edges).toDF("lower", "lowest"), ["lower"], "left"
    )
    return _canonicalize_edges(joined_df, "node", F.coalesce("lowest", "lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(edges, _lowest_neighbours(edges), ["node"])
    return _canonicalize_edges(
        joined_df,
        F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
            F.col("lower")
        ),
        "lowest",
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges of each Arrow batch into stars, which saves iterations without a shuffle."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoint_indices = np.unique(
                np.concatenate([batch["node"], batch["lower"]]), return_inverse=True
            )
            src, dst = np.split(endpoint_indices, 2)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch(
                {"node": nodes[is_leaf], "lower": nodes[root][is_leaf]}
            )

    return checkpoint(edges.mapInArrow(contract_batches, "node bigint, lower bigint"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_higher_end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_higher_end").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
