"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant within ``ceil(r / 2)`` bits of each.
Every distinct fingerprint therefore emits all variants in its Hamming ball (2,081 for ``r`` = 4).
The variants are shuffled and colliding fingerprints are linked, with no false negatives.

Variants are sharded by their low bits. A fingerprint's variants in the same shard are shuffled as a
single row, holding the low bits and the number of remaining bit flips, which the receiving task
expands. This reduces shuffle size by up to 40x. In skewed shards, variants are instead expanded
before the shuffle and partitioned by their full value. The number of fingerprints per variant is
bounded by the size of a Hamming ball.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tabscore.cluster import checkpoint, get_shuffle_partitions, spread
from tabscore.functions.literals import array_literal
from tabscore.llm.components import connected_components
from tabscore.llm.expressions import null_to_empty
from tabscore.operators.batches import Batches, map_batches, column_to_numpy
from tabscore.operators.skew import broadcast_or_salted_join, salted_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
VARIANTS_PER_SHARD = 1_000_000
MIN_SHARD_BITS = 8
SHARD_SKEW_FACTOR = 4

_SHINGLE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bitwise strict majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, with the SimHash as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary")
    )
    return map_batches(
        spread(texts), fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and that document is marked ``kept``. Null and
    empty texts share fingerprint 0 and are grouped together. Texts are never truncated. Duplicate
    input rows each produce an output row. Rows with a null id are never linked, have a null
    component and are not kept. Extra columns are ignored, and empty input produces an empty result.
    """
    return group_fingerprints(
        checkpoint(compute_fingerprints(documents, shingle_words)), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    variants_per_shard: int = VARIANTS_PER_SHARD,
) -> DataFrame:
    """Group materialised ``(doc_id, fingerprint)`` rows as in ``find_simhash_duplicates``."""
    has_id = col("doc_id").isNotNull()
    nodes = checkpoint(
        fingerprints.filter(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, variants_per_shard)
    )
    node_components = nodes.join(components, "node", "left")
    component = when(has_id, coalesce("component", "node"))
    return salted_join(
        fingerprints, node_components, ["fingerprint"], "doc_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        component.alias("component_id"),
        (has_id & component.eqNullSafe(col("doc_id"))).alias("kept"),
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, variants_per_shard: int
) -> DataFrame:
    """Return verified ``(one, other)`` edges between distinct ``(node, fingerprint)`` rows.

    Every pair within ``max_distance`` bits is connected, either directly or transitively.
    """
    radius = math.ceil(max_distance / 2)
    n_shards = max(
        nodes.count()
        * len(_build_flip_masks(0, FINGERPRINT_BITS, radius))
        / variants_per_shard,
        4 * get_shuffle_partitions(nodes.sparkSession),
    )
    shard_bits = max(MIN_SHARD_BITS, math.ceil(math.log2(n_shards)))
    sharded = _split_skewed_shards(
        _assign_shards(nodes, radius, shard_bits),
        radius,
        shard_bits,
        variants_per_shard,
    )
    # Each row expands into many variants, so these partitions must not be coalesced by size.
    return (
        sharded.repartition(get_shuffle_partitions(nodes.sparkSession), "shard", "part")
        .groupBy("shard", "part")
        .applyInArrow(
            lambda group: _link_shared_variants(group, shard_bits, max_distance),
            "one long, other long",
        )
    )


@cache
def _build_flip_masks(first_bit: int, end_bit: int, most: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``most`` bits in ``[first_bit, end_bit)``."""
    masks = [
        sum(1 << bit for bit in positions)
        for count in range(most + 1)
        for positions in combinations(range(first_bit, end_bit), count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _assign_shards(nodes: DataFrame, radius: int, shard_bits: int) -> DataFrame:
    """Explode each fingerprint into one row per shard that its Hamming ball intersects.

    ``flipped`` is the mask applied to the low bits, and ``spare`` is the number of flips remaining.
    """
    masks = array_literal(_build_flip_masks(0, shard_bits, radius).tolist(), "bigint")
    variant = col("fingerprint").bitwiseXOR(col("flipped"))
    return nodes.withColumn("flipped", explode(masks)).withColumns(
        {
            "shard": variant.bitwiseAND(2**shard_bits - 1),
            "spare": radius - bit_count("flipped"),
        }
    )


def _split_skewed_shards(
    sharded: DataFrame, radius: int, shard_bits: int, variants_per_shard: int
) -> DataFrame:
    """Expand and hash-partition the variants of skewed shards by ``part``; other shards get 0."""
    masks = [
        _build_flip_masks(shard_bits, FINGERPRINT_BITS, flips).tolist()
        for flips in range(radius + 1)
    ]
    n_variants = F.sum(array_literal(map(len, masks), "bigint")[col("spare")])
    skewed_shards = checkpoint(
        sharded.groupBy("shard")
        .agg(ceil(n_variants / variants_per_shard).alias("n_parts"))
        .filter(col("n_parts") > SHARD_SKEW_FACTOR)
    )
    if skewed_shards.isEmpty():
        return sharded.withColumn("part", lit(0))
    is_skewed = col("n_parts").isNotNull()
    high_bit_masks = array_literal(masks, "array<bigint>")[
        when(is_skewed, col("spare")).otherwise(0)
    ]
    flip_mask = col("flipped").bitwiseXOR(col("more"))
    variant = col("fingerprint").bitwiseXOR(flip_mask)
    return (
        broadcast_or_salted_join(sharded, skewed_shards, ["shard"], "node", "left")
        .withColumn("more", explode(high_bit_masks))
        .select(
            "fingerprint",
            "node",
            "shard",
            flip_mask.alias("flipped"),
            when(is_skewed, 0).otherwise(col("spare")).alias("spare"),
            pmod(xxhash64(variant), coalesce("n_parts", lit(1))).alias("part"),
        )
    )


def _link_shared_variants(
    shard: pa.Table, shard_bits: int, max_distance: int
) -> pa.Table:
    """Link fingerprints sharing a variant to the one nearest that variant, and verify each edge.

    If two fingerprints are within ``max_distance``, one of their shared variants has a fingerprint
    within ``max_distance // 2`` bits, which is in turn within ``max_distance`` of both. These star
    graphs therefore give the same connected components as an all-pairs comparison.
    """
    fingerprints, nodes, remaining_flips = (
        column_to_numpy(shard, name) for name in ("fingerprint", "node", "spare")
    )
    centres = fingerprints ^ column_to_numpy(shard, "flipped")
    balls = [
        (
            np.flatnonzero(remaining_flips == flips),
            _build_flip_masks(shard_bits, FINGERPRINT_BITS, flips),
        )
        for flips in np.unique(remaining_flips).tolist()
    ]
    variants = np.concatenate(
        [(centres[rows, None] ^ masks).ravel() for rows, masks in balls]
    )
    source_rows = np.concatenate(
        [rows.astype(np.int32).repeat(len(masks)) for rows, masks in balls]
    )

    duplicate_indices = _find_duplicate_indices(variants)
    variants = variants[duplicate_indices]
    source_rows = source_rows[duplicate_indices]
    order = np.lexsort(
        (
            nodes[source_rows],
            _hamming_distance(variants, fingerprints[source_rows]),
            variants,
        )
    )
    variants = variants[order]
    source_rows = source_rows[order].astype(np.int64)
    hub_rows = source_rows[np.searchsorted(variants, variants)]
    src, dst = np.divmod(np.unique(hub_rows * len(nodes) + source_rows), len(nodes))
    is_edge = (src != dst) & (
        _hamming_distance(fingerprints[src], fingerprints[dst]) <= max_distance
    )
    return pa.table({"one": nodes[src[is_edge]], "other": nodes[dst[is_edge]]})


def _find_duplicate_indices(values: np.ndarray, prefix_bits: int = 22) -> np.ndarray:
    """Return the indices of values that occur more than once.

    Duplicates are rare, so values are prefiltered with a bitmap indexed by their high bits.
    """
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    bitmap = np.zeros(1 << prefix_bits, bool)
    bitmap[duplicates >> (FINGERPRINT_BITS - prefix_bits)] = True
    candidates = np.flatnonzero(bitmap[values >> (FINGERPRINT_BITS - prefix_bits)])
    found = duplicates.take(
        np.searchsorted(duplicates, values[candidates]), mode="clip"
    )
    return candidates[found == values[candidates]]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
