import math

import numpy as np
import pytest

from ledgervane.llm.embeddings import IndexSettings, find_embedding_duplicates
from ledgervane.llm.multi_index import MultiIndex
from ledgervane.llm.queries import near_duplicate_vectors
from tests.llm.corpus import (
    index_by_id,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, read_input_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, count - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, count in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def generate_clustered_embeddings(groups: int, size: int, noise: float) -> list[tuple]:
    rng = np.random.default_rng(size)
    vectors = np.repeat(rng.normal(size=(groups, 33)), size, axis=0)
    vectors += noise * rng.normal(size=vectors.shape)
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (ids[i], vector, i // size % 2) for i, vector in enumerate(vectors.tolist())
    ]


@pytest.mark.parametrize("margin", [0, 1.5, 1_000])
def test_traversal_returns_cells_within_margin_in_distance_order(margin):
    vectors = np.random.default_rng(1).normal(size=(200, 7))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [
            np.append(first, second)
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    row_indices, cell_ids = index.traverse(vectors, margin)
    for i, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected = [
            cell_id
            for cell_id in np.argsort(distances)
            if distances[cell_id] <= distances.min() + margin
        ]
        assert cell_ids[row_indices == i].tolist() == expected


def test_recall_against_brute_force_for_pairs_near_threshold(spark):
    rows = generate_clustered_embeddings(groups=1_000, size=3, noise=0.135)
    actual = index_by_id(
        find_embedding_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), settings=IndexSettings(cell_rows=8)
        ),
        "vec_id",
    )
    expected = cluster_by_brute_force(rows)
    assert all(actual[vec_id]["n_links"] <= n_links for vec_id, n_links, *_ in expected)
    assert (
        sum(row["n_links"] for row in actual.values())
        >= 0.97 * sum(n_links for _, n_links, *_ in expected)
        > 2_000
    )


def test_dense_cells_and_exact_duplicates_are_counted_once_across_tiles(
    spark, as_if_large
):
    rows = generate_clustered_embeddings(groups=3, size=80, noise=0.15)
    rows += [(1_000 + i, *rows[i % 2][1:]) for i in range(120)]
    settings = IndexSettings(target_recall=1.0, tile=9)
    assert_same_rows(
        find_embedding_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), settings=settings
        ),
        cluster_by_brute_force(rows),
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    similar_rows = [
        (100, [1.0, 1.0], 1),
        (101, [3e38, 3e38], 1),
        (102, [1e-40, 1e-40], 1),
        (200, [2.0], 1),
        (201, [5.0], 1),
    ]
    input_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*rows, *similar_rows, similar_rows[0], (None, [1.0, 1.0], 1)],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(100, 2, 100, True), (101, 2, 100, False), (102, 2, 100, False)]
    expected += [(200, 1, 200, True), (201, 1, 200, False)]
    assert_same_rows(
        find_embedding_duplicates(
            with_clashing_columns(input_df, "space", "kept", "cell")
        ),
        expected,
    )


def test_empty_table_and_single_vector(spark):
    assert find_embedding_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
    assert_same_rows(
        find_embedding_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [(7, [1.0], 0)])),
        [(7, 0, 7, True)],
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_input_rows(sample_dir, "embeddings")]
    assert_same_rows(
        near_duplicate_vectors(spark, sample_dir), cluster_by_brute_force(rows)
    )
