"""Tests for SimHash, Hamming ball hashing and connected components against brute force."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tabscore.cluster import checkpoint, create_local_df
from tabscore.llm import components, queries
from tabscore.llm.components import connected_components
from tabscore.llm.simhash import group_fingerprints, find_simhash_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    make_edge_case_documents,
    find_connected_components,
    split_words,
)
from tests.support import assert_same_rows, read_records


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_dedup_query_matches_brute_force(spark, tiny_dir):
    records = read_records(tiny_dir, "documents")
    fingerprints = {
        record["doc_id"]: reference_simhash(record["text"]) for record in records
    }
    component_ids = reference_components(fingerprints, 4)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_dedup(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    ("distance", "variants_per_shard"), [(4, 10**6), (4, 5000), (3, 10**6), (0, 10**6)]
)
def test_fingerprint_groups_match_brute_force(spark, distance, variants_per_shard):
    """Cover chains near the distance threshold and a dense cluster that overflows small shards."""
    rng, values = random.Random(8), []

    def flip_random_bits(value, n_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    for _ in range(80):
        values.append(rng.getrandbits(64))
        values += [flip_random_bits(values[-1], rng.randint(3, 5)) for _ in range(2)]
        values.append(flip_random_bits(values[-1], rng.randint(0, 5)))
    values += [flip_random_bits(2**64 - 1, rng.randint(2, 4)) for _ in range(160)]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = checkpoint(
        create_local_df(spark, rows, "doc_id long, fingerprint long")
    )
    components_df = group_fingerprints(
        fingerprints_df, distance, variants_per_shard
    ).select("doc_id", "component_id")
    assert_same_rows(
        components_df, list(reference_components(fingerprints, distance).items())
    )


def test_graph_contraction_finds_components_of_chains_and_stars(spark):
    rng = random.Random(9)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 499)],
        (700, 701),
        (701, 700),
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_df(spark, [*edges, (900, 900)], "one long, other long")
    assert_same_rows(
        connected_components(edges_df, links_per_task=100), list(expected.items())
    )


def test_connected_components_avoids_single_partition(spark, checkpointed_plans):
    edges_df = create_local_df(
        spark, [(node, node + 1) for node in range(30)], "one long, other long"
    )
    components_df = connected_components(edges_df)
    assert_same_rows(components_df, [(node, 0) for node in range(31)])
    assert "SinglePartition" not in checkpointed_plans(components_df)


def test_handles_edge_case_rows(spark):
    component_ids = [1, 1, 1, 4, 5, 5, 7, 7, None, -9]
    expected = [
        (
            doc_id,
            to_signed_int64(reference_simhash(text)),
            component_id,
            doc_id is not None and doc_id == component_id,
        )
        for (doc_id, text, *_), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert_same_rows(find_simhash_duplicates(make_edge_case_documents(spark)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(documents(spark, [])).isEmpty()


def test_size_estimates_do_not_compound_across_iterations(spark, monkeypatch, capsys):
    original_distinct_links = components._distinct_links

    def explain_distinct_links(edges_df):
        distinct_df = original_distinct_links(edges_df)
        distinct_df.explain("cost")
        return distinct_df

    monkeypatch.setattr(components, "_distinct_links", explain_distinct_links)
    chain_df = create_local_df(
        spark, [(node, node + 1) for node in range(12)], "one long, other long"
    )
    assert_same_rows(connected_components(chain_df), [(node, 0) for node in range(13)])
    sizes = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert len(sizes) > 1 and all(
        re.fullmatch(r"[\d.]+ (Ki)?B", size) for size in sizes
    )


def test_large_graph_is_not_broadcast(spark, monkeypatch, checkpointed_plans):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", 0, raising=False)
    edges_df = create_local_df(
        spark, [(node, node + 1) for node in range(12)], "one long, other long"
    )
    components_df = connected_components(edges_df)
    assert_same_rows(components_df, [(node, 0) for node in range(13)])
    assert "Broadcast" not in checkpointed_plans(components_df)
