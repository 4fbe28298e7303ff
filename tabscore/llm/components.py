"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tabscore.cluster import (
    MAX_BROADCAST_ROWS,
    checkpoint,
    checkpoint_with_stats,
    get_task_slots,
)
from tabscore.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    column_to_numpy,
)
from tabscore.operators.skew import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for all nodes in the edges ``(one, other)``, ignoring self-loops.

    A component's ID is its smallest node. Each task first contracts its own edges, about
    ``links_per_task`` at a time. In each later iteration, every node merges into the neighbour with
    the lowest hash, which shrinks even a long chain by a constant factor, until no edges remain.
    Every iteration is checkpointed, and every join is salted to handle skew when one node or
    component has most of the edges. Broadcasts go through the driver, so they are only allowed in
    iterations with few nodes.
    """
    links, iterations = _distinct_links(links), []
    while (n_links := links.count()) or not iterations:
        leaders = (
            _elect_leaders(links, seed=len(iterations))
            if iterations
            else _find_local_roots(links, links_per_task)
        )
        partly_relabelled = checkpoint(
            _relabel_and_reverse_edges(_apply_join_hint(links, n_links), leaders)
        )
        links = _distinct_links(
            _relabel_and_reverse_edges(
                _apply_join_hint(partly_relabelled, n_links), leaders
            )
        )
        iterations.append((leaders, n_links))

    leaders, n_links = iterations.pop()
    labels = leaders.withColumnRenamed("leader", "component")
    for leaders, n_links in reversed(iterations):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined_df = salted_join(
            _apply_join_hint(leaders, n_links),
            leader_labels,
            ["leader"],
            "node",
            "left",
        )
        labels = checkpoint(
            joined_df.select("node", coalesce("component", "leader").alias("component"))
        )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("name"))
    labelled_df = salted_join(
        _apply_join_hint(labels, n_links), component_ids, ["component"], "node"
    )
    return labelled_df.select("node", col("name").alias("component"))


def _apply_join_hint(rows: DataFrame, n_links: int) -> DataFrame:
    """Avoid broadcasts on large graphs: narrow rows look small but build a large hash table."""
    return rows if 2 * n_links <= MAX_BROADCAST_ROWS else rows.hint("merge")


def _distinct_links(links: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return checkpoint_with_stats(
        links.filter(col("one") != col("other")).select(*endpoints).distinct()
    )


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in ("one", "other")
    ]
    candidates = links.select(
        explode(array("one", "other")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return checkpoint(
        candidates.groupBy("node").agg(
            min_by("offer.leader", "offer.draw").alias("leader")
        )
    )


def _relabel_and_reverse_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace the first endpoint of each edge with its leader, then swap the endpoints."""
    joined_df = salted_join(
        links, leaders.withColumnRenamed("node", "one"), ["one"], "other"
    )
    return joined_df.select(col("other").alias("one"), col("leader").alias("other"))


def _find_local_roots(links: DataFrame, links_per_task: int) -> DataFrame:
    """Map each node to the smallest node reachable within any single batch of edges."""

    def find_batch_roots(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, rows=links_per_task):
            endpoints = np.stack(
                [column_to_numpy(batch, "one"), column_to_numpy(batch, "other")]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[find_component_roots(len(nodes), *node_indices)],
                }
            )

    repartitioned_df = links.repartition(get_task_slots(links.sparkSession))
    roots = map_batches(repartitioned_df, find_batch_roots, "node long, root long")
    return checkpoint(roots.groupBy("node").agg(F.min("root").alias("leader")))


def find_component_roots(
    n_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        one, other = roots[one], roots[other]
        is_unmerged = one != other
        one, other = one[is_unmerged], other[is_unmerged]
    return roots
