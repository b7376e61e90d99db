"""Exact n-gram Jaccard similarity join using vertical partitioning (based on Rong et al., FS-Join, 2017).

The global n-gram order is range-partitioned into balanced fragments, which splits each set into segments.
A pair's overlap is computed independently in each fragment, using only its two segments, and the partial
overlaps are summed per pair.

Two sets can be similar only if their prefixes (the rarest tokens of each set) share a token. A large cluster
of near-duplicates still produces quadratically many candidate pairs, so they are processed in two passes:

1. The sets in each prefix token's posting list are paired with two pivots from that list. This takes linear
   work and connects most of each cluster.
2. The remaining cross-component pairs are pruned tile by tile with length, positional and bitmap filters,
   none of which produce false negatives. The remaining candidates are verified as in the first pass.

A pair is skipped only if it cannot meet the threshold or is already connected, so the components are exact.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgervane.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    combine,
    list_lengths,
    lookup,
    run_ids,
    run_sums,
)
from ledgervane.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    checkpoint_to_parquet,
    assign_tiles,
)
from ledgervane.llm.parcels import BUCKET_BYTES
from ledgervane.llm.shingles import BITMAP_WORDS, HOT_SHINGLE_DOCUMENTS, shingle_sets
from ledgervane.operators.components import with_component
from ledgervane.operators.joins import skew_join


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    fragments: int = 4,
    tile: int = 256,
    bucket_bytes: int = BUCKET_BYTES,
    crowded_documents: int = HOT_SHINGLE_DOCUMENTS,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least `percent`.

    Each document is represented by its set of `width`-word shingles, with A-Z lowercased. A shorter text is a
    single shingle. Null or blank texts have no shingles and are never linked. Returns one row per `doc_id`
    with `n_shingles` and `component_id`, the smallest id in its component.

    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    The last four parameters tune performance and do not affect the result.
    """
    sets, duplicates, distinct_sets = _prepare_sets(
        documents, width, percent, bucket_bytes, crowded_documents
    )
    components = _find_components(distinct_sets, percent, fragments, tile)
    members = sets.select("doc_id", "size").join(duplicates, "doc_id", "left")
    members = members.withColumn("original", F.coalesce("original", "doc_id"))
    return skew_join(
        members, components.toDF("original", "component"), ["original"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "original").alias("component_id"),
    )


def jaccard_links(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    fragments: int = 4,
    tile: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and exact duplicates, using the same matching rules as `jaccard_components`.

    The first DataFrame has one row per linked pair of distinct sets: `one`, `other` (the smaller id) and
    `similarity`. Each set is represented by its smallest id. The second maps every other `doc_id` with the same
    set to that id, as `original`. A cluster of n distinct near-duplicates can have n * (n - 1) / 2 links.
    """
    _, duplicates, distinct_sets = _prepare_sets(
        documents, width, percent, BUCKET_BYTES, HOT_SHINGLE_DOCUMENTS
    )
    candidates = _cross_component_pairs(
        distinct_sets.withColumn("component", F.col("doc_id")), percent, tile
    )
    return (
        _similar(candidates, _split_into_segments(distinct_sets, fragments), percent),
        duplicates,
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` component, plus all rows with a null id."""
    deduplicated = deduplicate_by_key(documents, "doc_id")
    components = jaccard_components(deduplicated, width, percent)
    duplicates = checkpoint_to_parquet(
        components.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    duplicates = broadcast_if_small(duplicates, 16 * duplicates.count())
    representatives = deduplicated.join(
        duplicates, deduplicated["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return representatives.union(documents.filter(F.col("doc_id").isNull()))


def _prepare_sets(
    documents: DataFrame,
    width: int,
    percent: int,
    bucket_bytes: int,
    crowded_documents: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the exact duplicates, and the distinct sets that could link, with their `prefix`."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    texts = deduplicate_by_key(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    sets = checkpoint_to_parquet(
        shingle_sets(texts, width, bucket_bytes, crowded_documents), "shingle-sets"
    )
    linkable = sets.filter(
        (F.col("size") > 0)
        & (100 * (F.col("size") - F.col("singles")) >= percent * F.col("size"))
    )
    duplicates = checkpoint_to_parquet(_find_duplicate_sets(linkable), "equal-sets")
    distinct_sets = linkable.join(duplicates, "doc_id", "left_anti").withColumn(
        "prefix", _prefix_tokens(percent)
    )
    return sets, duplicates, checkpoint_to_parquet(distinct_sets, "distinct-sets")


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map the `doc_id` of each duplicate set to `original`, the smallest id with an identical set."""
    signatures = sets.filter("singles = 0").select(
        "doc_id",
        F.col("tokens")[0].alias("rarest"),
        F.xxhash64("tokens").alias("signature"),
    )
    representatives = signatures.groupBy("rarest", "signature").agg(
        F.min("doc_id").alias("original")
    )
    members = skew_join(signatures, representatives, ["rarest", "signature"])
    return members.select("doc_id", "original").filter("doc_id != original")


def _prefix_tokens(percent: int) -> Column:
    """Return each set's prefix: the tokens that could be its first common token with a similar set.

    Each entry includes the `previous` token and the number of shingles `remaining` from this token onward.
    """

    def extract_prefix(
        sizes: pa.Array, tokens: pa.Array, weights: pa.Array
    ) -> pa.Array:
        counts = list_lengths(tokens)
        flat_tokens = tokens.flatten().to_numpy()
        offsets = counts_to_offsets(counts)
        row_ids = run_ids(counts)
        cumulative_weights = counts_to_offsets(weights.flatten().to_numpy())
        remaining = cumulative_weights[offsets[row_ids + 1]] - cumulative_weights[:-1]
        prefix_idx = np.flatnonzero(
            100 * remaining >= percent * sizes.to_numpy()[row_ids]
        )
        previous = pa.array(
            flat_tokens[prefix_idx - 1], mask=prefix_idx == offsets[row_ids[prefix_idx]]
        )
        entries = to_struct_array(
            token=flat_tokens[prefix_idx],
            previous=previous,
            remaining=remaining[prefix_idx],
        )
        return to_list_array(
            entries, np.bincount(row_ids[prefix_idx], minlength=len(sizes))
        )

    return_type = "array<struct<token bigint, previous bigint, remaining bigint>>"
    return F.arrow_udf(extract_prefix, return_type)("size", "tokens", "weights")


def _find_components(
    sets: DataFrame, percent: int, fragments: int, tile: int
) -> DataFrame:
    """Return the `doc_id` and connected `component` of each distinct set."""
    segments = _split_into_segments(sets, fragments)
    pivot_links = checkpoint_to_parquet(
        _similar(_pivot_pairs(sets, percent), segments, percent).drop("similarity"),
        "pivot-links",
    )
    pivot_components = checkpoint_to_parquet(
        with_component(sets.drop("tokens", "weights"), "doc_id", pivot_links),
        "pivot-components",
    )
    endpoints = ["one_component", "other_component"]
    component_links = checkpoint_to_parquet(
        _similar(
            _cross_component_pairs(pivot_components, percent, tile),
            segments,
            percent,
            endpoints,
        ).select(*endpoints),
        "bridges",
    )
    merged = with_component(
        pivot_components.select("doc_id", F.col("component").alias("part")),
        "part",
        component_links,
    )
    return merged.select("doc_id", "component")


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split each set into segments by `fragment`, using quantiles of all tokens as the range boundaries."""
    probabilities = [i / fragments for i in range(fragments)]
    all_tokens = sets.select(F.explode("tokens").alias("token"))
    (quantiles,) = all_tokens.agg(
        F.percentile_approx("token", probabilities, 100)
    ).first()

    def count_tokens_below(boundary: int) -> Column:
        return F.size(F.filter("tokens", lambda token: token < boundary))

    offsets = F.array(
        F.lit(0), *map(count_tokens_below, (quantiles or [])[1:]), F.size("tokens")
    )
    exploded = sets.withColumn("cuts", offsets).withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.size("cuts") - 2))
    )
    start = F.col("cuts")[F.col("fragment")]
    end = F.col("cuts")[F.col("fragment") + 1]
    slices = [
        F.slice(name, start + 1, end - start).alias(name)
        for name in ("tokens", "weights")
    ]
    return exploded.filter(start < end).select("doc_id", "fragment", "size", *slices)


def _similar(
    pairs: DataFrame, segments: DataFrame, percent: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Sum the partial overlaps of distinct pairs (`one`, `other`) and keep those whose `similarity` meets `percent`."""
    left_segments = segments.withColumnRenamed("doc_id", "one")
    right_segments = segments.drop("weights").toDF(
        "other", "fragment", "other_size", "other_tokens"
    )
    segment_pairs = skew_join(
        skew_join(pairs, left_segments, ["one"]), right_segments, ["other", "fragment"]
    )
    partial_overlap = F.arrow_udf(_partial_overlaps, "bigint")(
        "tokens", "weights", "other_tokens"
    )
    totals = (
        segment_pairs.withColumns(
            {"partial": partial_overlap, "sizes": F.col("size") + F.col("other_size")}
        )
        .groupBy("one", "other", "sizes", *carried)
        .agg(F.sum("partial").alias("overlap"))
    )
    overlap, sizes = F.col("overlap"), F.col("sizes")
    similarity = (overlap / (sizes - overlap)).alias("similarity")
    return totals.filter(_meets_threshold(overlap, sizes, percent)).select(
        "one", "other", similarity, *carried
    )


def _partial_overlaps(
    tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
) -> pa.Array:
    """Return the total weight of the tokens shared by each pair of segments."""
    left_keys, right_keys = (
        combine(side.flatten().to_numpy(), run_ids(list_lengths(side)))
        for side in (tokens, other_tokens)
    )
    is_shared, _ = lookup(np.sort(right_keys), left_keys)
    return pa.array(
        run_sums(
            weights.flatten().to_numpy() * is_shared,
            counts_to_offsets(list_lengths(tokens)),
        )
    )


def _meets_threshold(overlap: Column, sizes: Column, percent: int) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return 100 * overlap >= percent * (sizes - overlap)


def _pivot_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pair each set in a prefix token's posting list with two pivots from that list.

    One pivot has the highest fraction of its shingles remaining, and the other is sampled by hash.
    """
    postings = sets.select("doc_id", "size", F.inline("prefix"))
    posting = F.struct("doc_id", "size", "remaining")
    max_remaining_pivot = F.max_by(
        posting, F.struct(F.col("remaining") / F.col("size"), "doc_id")
    )
    pivots = postings.groupBy("token").agg(
        F.array(max_remaining_pivot, F.min_by(posting, F.xxhash64("doc_id"))).alias(
            "pivots"
        )
    )
    pairs = skew_join(postings, pivots, ["token"]).withColumn(
        "pivot", F.explode("pivots")
    )
    is_candidate = _meets_threshold(
        F.least("remaining", "pivot.remaining"),
        F.col("size") + F.col("pivot.size"),
        percent,
    )
    endpoints = F.greatest("doc_id", "pivot.doc_id").alias("one"), F.least(
        "doc_id", "pivot.doc_id"
    ).alias("other")
    return (
        pairs.filter(is_candidate).select(*endpoints).filter("one != other").distinct()
    )


def _meetings(postings: DataFrame, percent: int, tile: int) -> DataFrame:
    """Self-join each token's posting list in tiles to generate candidate pairs `a` and `b`.

    Two pruning rules avoid a quadratic join on large groups. First, only postings outside a token's `largest`
    component are on the probe side, so pairs within that component are never generated. Second, the smaller set
    of a link is always `tight`: it has enough shingles remaining to match a set of its own size. Postings that
    are not tight, such as pages with a shared template and enough unique text, are never paired with each other.
    """
    postings = postings.withColumn(
        "tight", _meets_threshold(F.col("remaining"), 2 * F.col("size"), percent)
    )
    largest = F.max(F.struct("all", "component", "tight"))
    token_stats = (
        postings.groupBy("token", "component")
        .agg(F.count("*").alias("all"), F.count_if("tight").alias("tight"))
        .groupBy("token")
        .agg(
            largest["component"].alias("largest"),
            F.sum("all").alias("holders"),
            F.sum("tight").alias("tight_holders"),
            (F.sum("all") - largest["all"]).alias("outsiders"),
            (F.sum("tight") - largest["tight"]).alias("tight_outsiders"),
        )
    )
    candidate_postings = skew_join(
        postings, token_stats.filter("outsiders > 0 AND tight_holders > 0"), ["token"]
    )

    # `lane` splits the join: tight probes join all postings, and the other probes join only tight postings.
    row_axis = "row", F.expr("if(lane, tight_outsiders, outsiders - tight_outsiders)")
    column_axis = "column", F.expr("if(lane, holders, tight_holders)")
    probe_side = candidate_postings.filter("component != largest").withColumn(
        "lane", F.col("tight")
    )
    index_side = (
        candidate_postings.withColumn("lane", F.explode(F.lit([True, False])))
        .filter("lane OR tight")
        .filter(row_axis[1] > 0)
    )
    join_keys = ["token", "lane", "row", "column"]
    posting = F.struct(*postings.drop("token", "tight").columns)
    tiled_probes = assign_tiles(
        probe_side, "doc_id", row_axis, column_axis, tile
    ).select(*join_keys, "largest", posting.alias("a"))
    return skew_join(
        tiled_probes,
        assign_tiles(index_side, "doc_id", column_axis, row_axis, tile).select(
            *join_keys, posting.alias("b")
        ),
        join_keys,
    )


def _cross_component_pairs(sets: DataFrame, percent: int, tile: int) -> DataFrame:
    """Return all candidate pairs that span two components. The filters are evaluated as join conditions."""
    postings = sets.select(
        "doc_id", "component", "size", "singles", "bitmap", F.inline("prefix")
    )
    a, b = F.col("a"), F.col("b")
    sizes = a["size"] + b["size"]
    hamming_distances = [
        F.bit_count(a["bitmap"][word].bitwiseXOR(b["bitmap"][word]))
        for word in range(BITMAP_WORDS)
    ]
    min_symmetric_difference = functools.reduce(
        operator.add, hamming_distances, a["singles"] + b["singles"]
    )
    shares_previous_token = F.coalesce(a["previous"] == b["previous"], F.lit(False))
    candidates = _meetings(postings, percent, tile).filter(
        ((b["component"] == F.col("largest")) | (b["component"] < a["component"]))
        & ~shares_previous_token
        & _meets_threshold(F.least(a["remaining"], b["remaining"]), sizes, percent)
        & _meets_threshold(
            F.shiftright(sizes - min_symmetric_difference, 1), sizes, percent
        )
    )
    endpoints = [
        F.struct(side["doc_id"].alias("id"), side["component"].alias("component"))
        for side in (a, b)
    ]
    pairs = candidates.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).select("high.*", "low.*")
    return pairs.toDF("one", "one_component", "other", "other_component").distinct()
