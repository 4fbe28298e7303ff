"""Tests for list decoding and embedding deduplication against brute-force references."""

import math
from itertools import product

import numpy as np
import pytest

from tabscore.cluster import create_local_df
from tabscore.llm import queries
from tabscore.llm.embedding_dedup import find_embedding_duplicates
from tabscore.llm.product_codes import ProductCode
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, read_records

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine_similarity(unit_vectors, cosine, rng):
    """Return random unit vectors whose cosine similarity to the inputs is exactly ``cosine``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return [
        (
            vec_id,
            int(matches.sum()) - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id, matches in zip(ids, adjacency)
    ]


def test_list_decoding_matches_brute_force():
    rng = np.random.default_rng(10)
    code = ProductCode(rng.normal(size=(3, 4, 7)), height=6.0)
    directions = [
        np.concatenate(codewords) for codewords in product(*code.words.swapaxes(1, 2))
    ]
    points = rng.normal(size=(600, 12))
    expected = np.nonzero(points @ np.array(directions).T >= code.height)
    assert len(expected[0]) and np.array_equal(code.list_decode(points), expected)


@pytest.mark.parametrize(
    ("dimension", "cap_share"), [(3, 1e-3), (64, 1e-5), (64, 1e-9)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimension, cap_share):
    rng = np.random.default_rng(11)
    code = ProductCode.design(dimension, cap_share, cosine=0.9, recall=0.999, seed=1)
    unit_vectors = normalize_vectors(rng.normal(size=(500, dimension)))
    left_filters, right_filters = (
        set(zip(*code.filters(vectors)))
        for vectors in (
            unit_vectors,
            rotate_to_cosine_similarity(unit_vectors, 0.9, rng),
        )
    )
    assert len({row for row, _ in left_filters & right_filters}) >= 495


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_dedup_matches_brute_force(spark, tile_rows):
    """Cover pairs around the threshold, chains, duplicates, and a cluster with a third of the rows."""
    rng = np.random.default_rng(12)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    near_duplicates = rotate_to_cosine_similarity(base[:40], 0.905, rng)
    dense_cluster = rotate_to_cosine_similarity(
        np.repeat(base[-1:], 120, axis=0), 0.95, rng
    )
    parts = [
        base,
        3 * near_duplicates,
        rotate_to_cosine_similarity(near_duplicates[:20], 0.92, rng),
        rotate_to_cosine_similarity(base[40:70], 0.895, rng),
    ]
    vectors = np.vstack([*parts, dense_cluster, dense_cluster[:10], base[:5], base[:5]])
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = create_local_df(spark, zip(ids, vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = find_embedding_duplicates(
        embeddings_df, recall=1 - 1e-7, tile_rows=tile_rows
    )
    assert_same_rows(result_df, brute_force_dedup(ids, vectors))


def test_deduplicates_vectors_of_mixed_dimensions(spark):
    rng = np.random.default_rng(13)
    rows = []
    expected = []
    for dimension, n_vectors in ((16, 30), (24, 8)):
        base = normalize_vectors(rng.normal(size=(n_vectors, dimension)))
        vectors = np.vstack(
            [base, rotate_to_cosine_similarity(base[:5], 0.95, rng), base[3:7]]
        )
        ids = list(range(len(rows), len(rows) + len(vectors)))
        rows += zip(ids, vectors.tolist())
        expected += brute_force_dedup(ids, vectors)
    assert_same_rows(
        find_embedding_duplicates(create_local_df(spark, rows, EMBEDDING_SCHEMA)),
        expected,
    )


def test_query_matches_brute_force(spark, tiny_dir):
    records = read_records(tiny_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in records],
        np.array([row["embedding"] for row in records]),
    )
    assert_same_rows(queries.embedding_dedup(spark, tiny_dir), expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = list(enumerate(edge_case_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(6), *range(7, 13), 23)]
    # The two three-dimensional vectors are duplicates of each other.
    expected += [(6, 1, 6, True), (13, 1, 6, False), (None, 0, None, False)]
    expected += [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDING_SCHEMA)
    )
    assert_same_rows(find_embedding_duplicates(embeddings_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(
        create_local_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()
