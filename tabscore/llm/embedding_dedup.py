"""Near-duplicate detection for embeddings using spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is list-decoded to the filters it
passes, and ids are joined on the filter. Caps shrink as the table grows, so most contain a single
vector and are pruned before any vectors are shuffled to them. The rest are verified with exact
cosine similarity in bounded-size tiles, which spreads a skewed cap across many tasks. A pair is
counted only in the largest cap containing both vectors, and each tile emits link counts and a
spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabscore.cluster import (
    broadcast,
    checkpoint,
    get_shuffle_partitions,
    create_local_df,
    spread,
)
from tabscore.functions.runs import sizes_to_offsets
from tabscore.llm.components import connected_components, find_component_roots
from tabscore.llm.product_codes import ProductCode
from tabscore.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    column_to_matrix,
    column_to_numpy,
)
from tabscore.operators.skew import salted_join

# Expected number of unrelated vectors per cap.
CAP_LOAD = 0.1
TILE_ROWS = 1024

_TILE_KEY = ("filter", "low", "high")
_MATCH_SCHEMA = "node long, n_links long, root long"


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    seed: int = 42,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two vectors are linked only if their cosine similarity, in double precision, is at least
    ``min_cosine``. A pair exactly at the threshold is found with probability about ``recall``,
    closer pairs with higher probability, and identical vectors always. ``component_id`` is the
    smallest id in the connected component, and only that vector is marked ``kept``.

    Each embedding dimension is searched separately. Vectors that are null, empty or zero, or that
    contain a null or non-finite value, are never linked. Rows with a null id are never linked
    either; they get a null component and are not kept. Rows with the same id count as one vector
    but each get an output row; if their vectors differ, the smallest is used. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must lie in (0, 1] and the recall in (0, 1).")
    input_df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = input_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )

    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    hashed_df = checkpoint(
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("digest", digest)
    )
    distinct_df = checkpoint(
        hashed_df.groupBy("digest").agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )

    def find_matches(dimension: int, n_vectors: int) -> DataFrame:
        subset_df = distinct_df.filter(F.size("embedding") == dimension)
        cap_fraction = CAP_LOAD / max(n_vectors, 100)
        code = ProductCode.design(dimension, cap_fraction, min_cosine, recall, seed)
        assignments = _assign_blocks(
            _build_cap_memberships(_assign_filters(subset_df, code)), tile_rows
        )
        return checkpoint(
            _verify_candidates(subset_df, assignments, dimension, min_cosine)
        )

    dimension_counts = (
        distinct_df.groupBy(F.size("embedding")).count().filter(col("count") > 1)
    )
    match_dfs = [find_matches(*row) for row in dimension_counts.collect()]
    matches = reduce(
        DataFrame.union,
        match_dfs or [create_local_df(vectors.sparkSession, [], _MATCH_SCHEMA)],
    )

    components = connected_components(
        matches.select(col("node").alias("one"), col("root").alias("other"))
    )
    digest_stats = (
        distinct_df.drop("embedding")
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    vector_stats = salted_join(
        hashed_df.drop("embedding"), digest_stats, ["digest"], "vec_id"
    )
    component = coalesce("component", "vec_id")
    return (
        input_df.select("vec_id")
        .join(vector_stats, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).eqNullSafe(True).alias("kept"),
        )
    )


def _normalize_vectors(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    """L2-normalize the embeddings, rescaling first to avoid overflow or underflow when squaring."""
    vectors = column_to_matrix(batch, "embedding", dimension).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_filters(distinct_df: DataFrame, code: ProductCode) -> DataFrame:
    """Compute the ``filters`` that each node passes and checkpoint the result."""
    dimension = len(code.rotations[0])

    def decode_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, rows=4096):
            row_indices, filters = broadcast_code.value.filters(
                _normalize_vectors(batch, dimension)
            )
            offsets = sizes_to_offsets(
                np.bincount(row_indices, minlength=batch.num_rows)
            ).astype(np.int32)
            filter_lists = pa.ListArray.from_arrays(offsets, filters)
            yield pa.record_batch({"node": batch["node"], "filters": filter_lists})

    with broadcast(distinct_df.sparkSession, code) as broadcast_code:
        vectors = spread(distinct_df.select("node", "embedding"))
        return checkpoint(
            map_batches(vectors, decode_batches, "node long, filters array<long>")
        )


def _build_cap_memberships(decoded_df: DataFrame) -> DataFrame:
    """Return one row per node and cap, excluding single-member caps.

    Each node's caps are ranked by descending size: ``home`` is the top-ranked cap and ``earlier``
    lists those ranked above the current one. Caps with identical members are deduplicated.
    """
    node_filters = decoded_df.select("node", explode("filters").alias("filter"))
    member_hashes = [
        bit_xor(xxhash64(lit(n), "node")).alias(f"members_{n}") for n in range(2)
    ]
    caps = (
        node_filters.groupBy("filter")
        .agg(count("*").alias("size"), *member_hashes)
        .filter(col("size") > 1)
        .groupBy("size", "members_0", "members_1")
        .agg(F.min("filter").alias("filter"))
    )
    ranked_caps = sort_array(collect_list(struct("size", "filter")), asc=False).alias(
        "caps"
    )
    node_caps = checkpoint(
        salted_join(node_filters, caps, ["filter"], "node")
        .groupBy("node")
        .agg(ranked_caps)
    )
    return node_caps.select(
        "node", "caps", posexplode("caps").alias("rank", "cap")
    ).select(
        "node",
        "cap.*",
        col("caps")[0].alias("home"),
        F.slice("caps.filter", 1, col("rank")).alias("earlier"),
    )


def _assign_blocks(memberships: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cap into blocks. Each ``block`` is compared with blocks 0 to ``n_partners - 1``.

    A dense cluster shares dozens of filters but should be compared only once. The largest group of
    members with the same higher-ranked ``home`` cap is therefore marked ``settled``: that cap
    already covers its internal pairs, so it is compared only with the remaining members.
    """
    largest_group = F.max(struct("home", "count"))
    is_secondary_cap = col("home.filter") != col("filter")
    covered_groups = (
        memberships.filter(is_secondary_cap)
        .groupBy("filter", "home")
        .count()
        .groupBy("filter")
        .agg(largest_group.alias("settled"))
    )
    is_covered = col("home").eqNullSafe(col("settled.home"))
    n_covered = coalesce("settled.count", lit(0))
    row_hash = xxhash64("filter", "node")
    n_pending_blocks = ceil((col("size") - n_covered) / tile_rows)
    n_covered_blocks = ceil(n_covered / tile_rows)
    block = when(is_covered, n_pending_blocks + pmod(row_hash, n_covered_blocks))
    return (
        salted_join(memberships, covered_groups, ["filter"], "node", "left")
        .filter(n_pending_blocks > 0)
        .select(
            "node",
            "filter",
            "earlier",
            block.otherwise(pmod(row_hash, n_pending_blocks)).alias("block"),
            (n_pending_blocks + when(is_covered, 0).otherwise(n_covered_blocks)).alias(
                "n_partners"
            ),
        )
    )


def _verify_candidates(
    distinct_df: DataFrame, assignments: DataFrame, dimension: int, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs, returning ``n_links`` and a component ``root`` per tile and linked node."""
    partner_blocks = explode(sequence(lit(0), col("n_partners") - 1))
    replicated_df = assignments.join(distinct_df.drop("digest"), "node").withColumn(
        "partner", partner_blocks
    )
    tiles = replicated_df.select(
        "filter",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        (col("block") > col("partner")).alias("is_high"),
        "node",
        "copies",
        "embedding",
        "earlier",
    )

    def verify_batches(batches: Batches) -> Batches:
        for batch, boundaries in _iter_complete_tiles(batches):
            matches = list(_verify_tiles(batch, boundaries, dimension, min_cosine))
            if matches:
                yield pa.record_batch(
                    list(np.hstack(matches)), ["node", "n_links", "root"]
                )

    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)
    return map_batches(partitioned_df, verify_batches, _MATCH_SCHEMA)


def _iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield each batch with the boundaries of its complete tiles, carrying the last tile over."""
    carryover = []
    for batch in coalesce_batches(batches, rows=4096):
        batch = pa.concat_batches([*carryover, batch])
        keys = np.array([column_to_numpy(batch, name) for name in _TILE_KEY])
        boundaries = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        yield batch, boundaries
        carryover = [batch.slice(boundaries[-1])]
    for batch in carryover:
        yield batch, [0, batch.num_rows]


def _verify_tiles(
    batch: pa.RecordBatch, boundaries: list[int], dimension: int, min_cosine: float
) -> Iterator[np.ndarray]:
    unit_vectors = _normalize_vectors(batch, dimension)
    is_high = column_to_numpy(batch, "is_high")
    is_diagonal = column_to_numpy(batch, "low") == column_to_numpy(batch, "high")
    nodes = column_to_numpy(batch, "node")
    copies = column_to_numpy(batch, "copies")
    earlier_filters = batch["earlier"].values.to_numpy()
    offsets = batch["earlier"].offsets.to_numpy()

    for start, end in pairwise(boundaries):
        low = np.flatnonzero(~is_high[start:end])
        high = low if is_diagonal[start] else np.flatnonzero(is_high[start:end])
        links = unit_vectors[start + low] @ unit_vectors[start + high].T >= min_cosine
        if is_diagonal[start]:
            links &= low[:, None] < high
        if not links.any():
            continue
        incidence = _build_incidence_matrix(
            earlier_filters[offsets[start] : offsets[end]],
            np.diff(offsets[start : end + 1]),
        )
        links &= incidence[low] @ incidence[high].T == 0
        src, dst = np.nonzero(links)
        src, dst, size = low[src], high[dst], end - start
        link_counts = np.bincount(src, copies[start + dst], size) + np.bincount(
            dst, copies[start + src], size
        )
        matches = [
            nodes[start:end],
            link_counts.astype(np.int64),
            nodes[start + find_component_roots(size, src, dst)],
        ]
        yield np.array(matches)[:, link_counts > 0]


def _build_incidence_matrix(filters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a binary row-by-filter matrix over the filters shared by at least two rows."""
    _, inverse, counts = np.unique(filters, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    incidence = np.zeros((len(sizes), np.count_nonzero(counts > 1)), np.float32)
    columns = np.cumsum(counts > 1) - 1
    incidence[
        np.repeat(np.arange(len(sizes)), sizes)[is_shared], columns[inverse[is_shared]]
    ] = 1
    return incidence
