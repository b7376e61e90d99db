"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification.

Each vector is indexed in its nearest cell (its home cell) and probes nearby cells within a margin. The margin
is the smallest that meets the target recall on two calibration sets: synthetic neighbours exactly at the
threshold, and the true neighbours of sampled query vectors, found by brute-force search over all rows.

Identical vectors are deduplicated and weighted by their count. Hot cells are split into tiles to compare their
indexed and probing vectors. Each tile returns link counts and a spanning forest instead of individual pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    to_list_array,
    list_lengths,
    run_ids,
    positions_in_runs,
)
from ledgervane.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    checkpoint_to_parquet,
    assign_tiles,
)
from ledgervane.llm.multi_index import BLOCK_ROWS, MultiIndex
from ledgervane.operators.components import with_component
from ledgervane.operators.joins import skew_join

log = logging.getLogger(__name__)

_MARGIN_STEP = 1 / 1_024
_SAMPLE_ROWS_PER_CODEWORD = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for training and searching the multi-index.

    Codebooks are fitted on at most `sample_rows` vectors, of which `trial_queries` are used to measure recall.
    The codebook size targets `cell_rows` vectors per cell for the largest label, capped by what the sample
    can train. `tile` limits the number of vectors that a task compares at a time.
    """

    target_recall: float = 0.99
    sample_rows: int = 20_000
    trial_queries: int = 1_000
    cell_rows: int = 32
    tile: int = 256


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link same-label vectors (`vec_id`, `embedding`, `label`) with cosine similarity of at least `threshold`.

    Returns one row per `vec_id` with `n_links` (the number of linked vectors), `component_id` (the smallest id
    in its connected component) and `kept` (whether `vec_id` equals `component_id`). There are no false
    positives, and recall is approximately the target recall. The measured recall is logged.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has no
    label. Vectors of different dimensions are never linked. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored.
    """
    rows = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding", "label"), "vec_id"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashed = valid_rows.select(
        "vec_id",
        "embedding",
        F.concat_ws(":", F.size("embedding"), "label").alias("space"),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias(
            "signature"
        ),
    )
    agg_exprs = (
        F.min("vec_id").alias("original"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct_vectors = checkpoint_to_parquet(
        hashed.groupBy("space", "signature").agg(*agg_exprs), "distinct-vectors"
    )

    tile_links = checkpoint_to_parquet(
        _link_within_tiles(
            _assign_probe_cells(
                distinct_vectors.drop("signature"), threshold, settings
            ),
            threshold,
            settings,
        ),
        "links",
    )
    neighbour_counts = tile_links.groupBy("original").agg(
        F.sum("neighbours").alias("neighbours")
    )
    with_counts = distinct_vectors.drop("embedding").join(
        neighbour_counts, "original", "left"
    )
    representatives = with_component(
        with_counts, "original", tile_links.select("original", "root")
    )
    members = skew_join(
        hashed.drop("embedding"), representatives, ["space", "signature"]
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(members, "vec_id", "left")
        .select(
            "vec_id",
            (
                F.coalesce("neighbours", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def _assign_probe_cells(
    distinct_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return one row per vector and probed `cell`. `cells` lists all its probed cells, starting with its `home`."""
    sampled_rows = distinct_vectors.orderBy(F.xxhash64("original"), "original").limit(
        settings.sample_rows
    )
    sample = (
        sampled_rows.withColumn("draw", F.xxhash64("original"))
        .toArrow()
        .sort_by("draw")
        .combine_chunks()
    )
    (max_space_size,) = (
        distinct_vectors.groupBy("space").count().agg(F.max("count")).first()
    )
    if not max_space_size:
        return distinct_vectors.selectExpr(
            "*", "array(0L) AS cells", "0L AS home", "0L AS cell"
        )
    n_codewords = min(
        math.sqrt(max_space_size / settings.cell_rows),
        len(sample) / _SAMPLE_ROWS_PER_CODEWORD,
    )
    vectors = _normalize_embeddings(sample["embedding"].chunk(0))
    index = MultiIndex.fit(vectors, max(math.ceil(n_codewords), 2))

    simulated_margins = _simulate_margins(index, vectors, threshold)
    margins, pair_counts = _measure_true_pair_margins(
        index, distinct_vectors, sample[: settings.trial_queries], threshold
    )
    margin = float(np.quantile(simulated_margins, settings.target_recall))
    if pair_counts.any():
        margin = max(
            margin,
            margins[
                np.searchsorted(
                    np.cumsum(pair_counts), settings.target_recall * pair_counts.sum()
                )
            ],
        )
        log.info(
            "The index finds %d of %d pairs that brute force finds.",
            pair_counts[margins <= margin].sum(),
            pair_counts.sum(),
        )

    def find_probe_cells(embeddings: pa.Array) -> pa.Array:
        cell_lists = []
        for start in range(0, len(embeddings), BLOCK_ROWS):
            row_ids, cell_ids = index.traverse(
                _normalize_embeddings(embeddings[start : start + BLOCK_ROWS]), margin
            )
            cell_lists.append(to_list_array(cell_ids, np.bincount(row_ids)))
        return pa.concat_arrays(cell_lists)

    indexed = checkpoint_to_parquet(
        distinct_vectors.withColumn(
            "cells", F.arrow_udf(find_probe_cells, "array<bigint>")("embedding")
        ),
        "indexed-vectors",
    )
    return indexed.select(
        "*", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell")
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Return L2-normalized float64 vectors, zero-padded to a common dimension."""
    lengths = list_lengths(embeddings)
    vectors = np.zeros((len(lengths), max(lengths.max(), 2)))
    vectors[run_ids(lengths), positions_in_runs(lengths)] = (
        embeddings.flatten().to_numpy()
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _simulate_margins(
    index: MultiIndex, sample: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the margins needed to find random synthetic neighbours whose cosine similarity equals `threshold`."""
    rng, margins = np.random.default_rng(0), []
    for _ in range(8):
        vectors = rng.choice(sample, BLOCK_ROWS)
        noise = rng.normal(size=vectors.shape)
        noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
        noise *= math.sqrt(1 - threshold**2) / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        margins.append(
            index.margins(
                vectors, threshold * vectors + noise, np.diag_indices(BLOCK_ROWS)
            )
        )
    return np.concatenate(margins)


def _measure_true_pair_margins(
    index: MultiIndex, distinct_vectors: DataFrame, queries: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the margins needed to find the queries' true neighbours, ascending, and the pair count for each."""
    query_vectors = _normalize_embeddings(queries["embedding"].combine_chunks())
    query_ids = queries["original"].to_numpy()
    query_spaces = queries["space"].to_numpy()

    def count_pairs_by_margin(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[start : start + BLOCK_ROWS]
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        ):
            vectors = _normalize_embeddings(block["embedding"])
            dim = min(query_vectors.shape[1], vectors.shape[1])
            query_idx, row_idx = np.nonzero(
                query_vectors[:, :dim] @ vectors[:, :dim].T >= threshold
            )
            same_space = (
                query_spaces[query_idx]
                == block["space"].to_numpy(zero_copy_only=False)[row_idx]
            )
            is_match = same_space & (
                query_ids[query_idx] != block["original"].to_numpy()[row_idx]
            )
            required_margins = (
                np.ceil(
                    index.margins(
                        query_vectors, vectors, (query_idx[is_match], row_idx[is_match])
                    )
                    / _MARGIN_STEP
                )
                * _MARGIN_STEP
            )
            yield pa.record_batch(
                list(np.unique(required_margins, return_counts=True)),
                ["margin", "pairs"],
            )

    by_margin = distinct_vectors.mapInArrow(
        count_pairs_by_margin, "margin double, pairs bigint"
    ).groupBy("margin")
    histogram = by_margin.agg(F.sum("pairs").alias("pairs")).toArrow().sort_by("margin")
    return histogram["margin"].to_numpy(), histogram["pairs"].to_numpy()


def _link_within_tiles(
    probes: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the `neighbours` count and spanning tree `root` of each linked vector in each tile.

    A pair is compared when one vector probes the other's home cell. If both do, only the probe from the
    smaller id is counted.
    """
    cell_key = ["space", "cell"]
    is_home_cell = F.col("cell") == F.col("home")
    cell_sizes = probes.groupBy(*cell_key).agg(
        F.count("*").alias("visitors"), F.count_if(is_home_cell).alias("residents")
    )
    hot_cells = checkpoint_to_parquet(
        cell_sizes.filter(F.col("visitors") > settings.tile), "crowded-cells"
    )
    with_sizes = skew_join(
        probes, broadcast_if_small(hot_cells, 64 * hot_cells.count()), cell_key, "left"
    )
    row_axis = ("row", F.col("visitors"))
    column_axis = ("column", F.col("residents"))
    probe_side = assign_tiles(
        with_sizes.drop("cells"), "original", row_axis, column_axis, settings.tile
    )
    index_side = assign_tiles(
        with_sizes.filter(is_home_cell),
        "original",
        column_axis,
        row_axis,
        settings.tile,
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, copy_counts, home_cells = (
            tile[name].to_numpy() for name in ("original", "copies", "home")
        )
        is_indexed = tile["cells"].is_valid().to_numpy()
        probe_lists = tile["cells"].combine_chunks().drop_null()
        probe_rows, cell_positions = np.nonzero(
            home_cells[~is_indexed, None] == probe_lists.flatten().to_numpy()
        )
        indexed_rows = run_ids(list_lengths(probe_lists))[cell_positions]
        vectors = _normalize_embeddings(tile["embedding"].combine_chunks())
        links = vectors[~is_indexed] @ vectors[is_indexed].T >= threshold
        links[probe_rows, indexed_rows] &= (
            ids[~is_indexed][probe_rows] < ids[is_indexed][indexed_rows]
        )
        neighbours, roots = np.zeros_like(ids), ids.copy()
        neighbours[~is_indexed], neighbours[is_indexed] = (
            links @ copy_counts[is_indexed],
            copy_counts[~is_indexed] @ links,
        )
        int64_max = np.iinfo(np.int64).max
        while (links & (roots[~is_indexed, None] != roots[is_indexed])).any():
            roots[is_indexed] = np.minimum(
                roots[is_indexed],
                np.where(links, roots[~is_indexed, None], int64_max).min(axis=0),
            )
            roots[~is_indexed] = np.minimum(
                roots[~is_indexed],
                np.where(links, roots[is_indexed], int64_max).min(axis=1),
            )
        return pa.table(
            {"original": ids, "neighbours": neighbours, "root": roots}
        ).filter(neighbours > 0)

    tile_rows = probe_side.unionByName(index_side, allowMissingColumns=True).drop(
        "visitors", "residents"
    )
    tiles = tile_rows.groupBy(*cell_key, "row", "column")
    return tiles.applyInArrow(
        compare_tile, "original bigint, neighbours bigint, root bigint"
    )
