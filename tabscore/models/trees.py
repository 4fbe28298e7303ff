"""Node tables: the common format for storing, scoring and explaining trees.

Missing values go left if ``missing_left`` is set. Other values go left if they are at most
``threshold`` (``number`` nodes) or in ``left_levels`` (``category`` nodes). All others go right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tabscore.cluster import checkpoint, create_local_df
from tabscore.functions.numbers import finite_or_null
from tabscore.functions.scores import sigmoid
from tabscore.models.leaf_masks import build_exclusion_masks, find_exit_leaves
from tabscore.operators.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    column_to_numpy,
)
from tabscore.operators.skew import broadcast_or_salted_join

NODE_SCHEMA = (
    "node_id bigint, tree_no int, node_depth int, kind string, feature string, threshold double, "
    "left_levels array<string>, missing_left boolean, left_id bigint, right_id bigint, "
    "n_rows bigint, node_value double, gain double"
)

# Boosted model size depends on rounds and leaves, not data volume: 1,000 rounds of 500 leaves fit.
MAX_FOREST_NODES = 1_000_000
MAX_INLINE_NODES = 5_000
MAX_INLINE_DEPTH = 40
LEVELS_PER_CHECKPOINT = 8
TREES_PER_BATCH = 64
MAX_MASKED_LEAVES = 256

# Leaf values have this many decimals, so rounding their sum only removes floating-point error.
LOG_ODDS_DECIMALS = 9

# A leaf's kind, feature, threshold, left_levels and missing_left.
LEAF_SPLIT_DEFAULTS = ("leaf", "", 0.0, [], False)


class Node(NamedTuple):
    """One row of a node table. Both child ids of a leaf point to the leaf itself."""

    node_id: int
    tree_no: int
    node_depth: int
    kind: str
    feature: str
    threshold: float
    left_levels: list[str]
    missing_left: bool
    left_id: int
    right_id: int
    n_rows: int
    node_value: float
    gain: float

    @property
    def is_leaf(self) -> bool:
        """Whether this is a terminal node."""
        return self.kind == "leaf"


def with_leaf_predictions(
    df: DataFrame, nodes: DataFrame, inline_limit: int = MAX_INLINE_NODES
) -> DataFrame:
    """Score rows with a single tree, adding ``leaf_id`` and the leaf value as ``probability``.

    A small tree is inlined as one nested conditional. A tree without a depth limit grows with its
    training data, so a large tree is traversed with one join per level instead.
    """
    local_nodes = [
        Node(*row) for row in nodes.select(*Node._fields).take(inline_limit + 1)
    ]
    is_small = len(local_nodes) <= inline_limit and all(
        n.node_depth <= MAX_INLINE_DEPTH for n in local_nodes
    )
    routed_df = (
        _traverse_inline(df, Forest(local_nodes))
        if is_small
        else _traverse_with_joins(df, checkpoint(nodes))
    )
    leaf_cols = {
        "leaf_id": col("_node.node_id"),
        "probability": col("_node.node_value"),
    }
    return routed_df.withColumns(leaf_cols).drop("_node")


def _traverse_inline(df: DataFrame, tree: Forest) -> DataFrame:
    """Evaluate the tree as a single SQL expression.

    Uses SQL text because thousands of Column calls would take longer than the scoring itself.
    """

    def subtree_to_sql(node: Node) -> str:
        if node.is_leaf:
            return f"named_struct('node_id', {node.node_id}L, 'node_value', {node.node_value!r}D)"
        if node.kind == "number":
            predicate = f"`_at_{node.feature}` <= double('{node.threshold!r}')"
        else:
            levels = ", ".join(
                f"string(X'{level.encode().hex()}')" for level in node.left_levels
            )
            predicate = f"array_contains(array({levels}), `_at_{node.feature}`)"
        left, right = (
            subtree_to_sql(tree.nodes[child]) for child in (node.left_id, node.right_id)
        )
        return f"if(coalesce({predicate}, {node.missing_left}), {left}, {right})"

    feature_cols = {f"_at_{name}": col(name) for name in tree.features}
    for name in {node.feature for node in tree.nodes.values() if node.kind == "number"}:
        feature_cols[f"_at_{name}"] = finite_or_null(col(name).cast("double"))
    # The lambda forces interpreted evaluation; codegen would emit a method too large for the JIT.
    leaf = expr(f"transform(array(0), _ -> {subtree_to_sql(tree.roots[0])})[0]")
    return df.withColumns(feature_cols).withColumn("_node", leaf).drop(*feature_cols)


def _traverse_with_joins(df: DataFrame, nodes: DataFrame) -> DataFrame:
    split_kinds = dict(nodes.select("feature", "kind").distinct().collect())
    root_id, max_depth = nodes.agg(
        min_by("node_id", "node_depth"), F.max("node_depth")
    ).first()
    node_lookup = nodes.select(
        col("node_id").alias("_next"), struct("*").alias("_found")
    )
    routed_df = df.withColumn(
        "_node", lit(None).cast(node_lookup.schema["_found"].dataType)
    )
    for depth in range(max_depth + 1):
        next_id = _select_child(col("_node"), split_kinds) if depth else lit(root_id)
        level_df = node_lookup.filter(col("_found.node_depth") == depth)
        joined_df = broadcast_or_salted_join(
            routed_df.withColumn("_next", next_id),
            level_df,
            ["_next"],
            "id",
            how="left",
        )
        routed_df = joined_df.select(
            *df.columns, coalesce("_found", "_node").alias("_node")
        )
        if (depth + 1) % LEVELS_PER_CHECKPOINT == 0:
            routed_df = checkpoint(routed_df)
    return routed_df


def _select_child(node: Column, split_kinds: Mapping[str, str]) -> Column:
    """Return the child id that ``node`` routes each row to, given each feature's split kind."""

    def get_feature_value(kind: str, data_type: str) -> Column:
        value = when(lit(False), lit(None).cast(data_type))
        for name in (name for name in split_kinds if split_kinds[name] == kind):
            value = value.when(node["feature"] == name, col(name).cast(data_type))
        return value

    within_threshold = (
        finite_or_null(get_feature_value("number", "double")) <= node["threshold"]
    )
    in_left_levels = array_contains(
        node["left_levels"], get_feature_value("category", "string")
    )
    goes_left = when(node["kind"] == "number", within_threshold).when(
        node["kind"] == "category", in_left_levels
    )
    child_id = when(coalesce(goes_left, node["missing_left"]), node["left_id"])
    return child_id.otherwise(node["right_id"])


class SplitEvaluator:
    """Evaluates split conditions on the rows of one Arrow batch."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self._numbers: dict[str, np.ndarray] = {}
        self._levels: dict[str, tuple[np.ndarray, dict[str, int]]] = {}

    def goes_left(
        self, node: Node, row_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a boolean mask of the selected rows that take the left branch of ``node``."""
        if node.kind == "number":
            values = self._number_column(node.feature)[row_indices]
            return (
                ~(values > node.threshold)
                if node.missing_left
                else values <= node.threshold
            )
        codes, level_to_code = self._level_column(node.feature)
        is_left = np.zeros(len(level_to_code) + 1, bool)
        is_left[
            [
                level_to_code[level]
                for level in node.left_levels
                if level in level_to_code
            ]
        ] = True
        is_left[-1] = node.missing_left
        return is_left.take(codes[row_indices])

    def bins(self, splits: Sequence[Node]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bin and a representative row index for each bin.

        All ``splits`` must use the same feature. Rows in a bin take the same branch at each split.
        """
        if splits[0].kind == "number":
            edges = np.unique([np.inf, *(node.threshold for node in splits)])
            bins = edges.searchsorted(self._number_column(splits[0].feature))
        else:
            bins, _ = self._level_column(splits[0].feature)
        representatives = np.zeros(bins.max(initial=-1) + 1, np.intp)
        representatives[bins] = np.arange(len(bins))
        return bins, representatives

    def _number_column(self, name: str) -> np.ndarray:
        if name not in self._numbers:
            values = column_to_numpy(self._batch, name).astype(np.float64)
            self._numbers[name] = np.where(np.isfinite(values), values, np.nan)
        return self._numbers[name]

    def _level_column(self, name: str) -> tuple[np.ndarray, dict[str, int]]:
        if name not in self._levels:
            encoded = self._batch.column(name).dictionary_encode()
            level_to_code = {
                level: code for code, level in enumerate(encoded.dictionary.to_pylist())
            }
            codes = (
                encoded.indices.fill_null(len(level_to_code)).to_numpy().astype(np.intp)
            )
            self._levels[name] = codes, level_to_code
        return self._levels[name]


class Forest:
    """A tree ensemble whose leaf values sum to log-odds, small enough to broadcast."""

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = {node.node_id: node for node in nodes}
        roots = [node for node in self.nodes.values() if node.node_depth == 0]
        self.roots = sorted(roots, key=lambda root: root.tree_no)

    @classmethod
    def from_table(cls, nodes: DataFrame) -> Forest:
        """Load a forest from a node table, failing if it is too large to broadcast."""
        rows = nodes.select(*Node._fields).take(MAX_FOREST_NODES + 1)
        if len(rows) > MAX_FOREST_NODES:
            raise ValueError(
                f"A model of over {MAX_FOREST_NODES:,} nodes cannot be broadcast."
            )
        return cls(Node(*row) for row in rows)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with ``NODE_SCHEMA``."""
        return create_local_df(spark, self.nodes.values(), NODE_SCHEMA)

    @property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted(
            {node.feature for node in self.nodes.values() if not node.is_leaf}
        )

    def splits_below(self, node: Node) -> Iterator[Node]:
        """Yield the internal nodes of the subtree rooted at ``node``, in preorder."""
        if not node.is_leaf:
            yield node
            yield from self.splits_below(self.nodes[node.left_id])
            yield from self.splits_below(self.nodes[node.right_id])

    def staged_log_odds(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the round number and unrounded cumulative log-odds after each boosting round."""
        evaluator = SplitEvaluator(batch)
        log_odds = np.zeros(batch.num_rows)
        for roots in batched(self.roots, TREES_PER_BATCH):
            trees = [list(self.splits_below(root)) for root in roots]
            if all(0 < len(splits) < MAX_MASKED_LEAVES for splits in trees):
                contributions = self._masked_values(trees, evaluator, batch.num_rows)
            else:
                contributions = (
                    self._walked_values(root, evaluator, batch.num_rows)
                    for root in roots
                )
            for root, contribution in zip(roots, contributions):
                log_odds = log_odds + contribution
                yield root.tree_no, log_odds

    def _walked_values(
        self, root: Node, evaluator: SplitEvaluator, n_rows: int
    ) -> np.ndarray:
        """Return each row's leaf value by traversing one tree of any size."""
        leaf_values = np.empty(n_rows)
        stack = [(root, np.arange(n_rows))]
        while stack:
            node, row_indices = stack.pop()
            if node.is_leaf:
                leaf_values[row_indices] = node.node_value
            elif len(row_indices):
                is_left = evaluator.goes_left(node, row_indices)
                stack.append((self.nodes[node.left_id], row_indices.compress(is_left)))
                stack.append(
                    (self.nodes[node.right_id], row_indices.compress(~is_left))
                )
        return leaf_values

    def _masked_values(
        self, trees: Sequence[Sequence[Node]], evaluator: SplitEvaluator, n_rows: int
    ) -> Iterator[np.ndarray]:
        """Return each row's leaf value for several small trees, using leaf bitmasks.

        Each tree is given as its split nodes in top-down order.
        """
        leaf_values = []
        full_masks = []
        rules_by_feature = {}
        offset = 0
        for splits in trees:
            children = [
                child for node in splits for child in (node.left_id, node.right_id)
            ]
            leaves = [child for child in children if self.nodes[child].is_leaf]
            leaf_sets = {leaf: 1 << bit for bit, leaf in enumerate(leaves)}
            for node in reversed(splits):
                leaf_sets[node.node_id] = (
                    leaf_sets[node.left_id] | leaf_sets[node.right_id]
                )
            exclusion_masks = build_exclusion_masks(
                [0, *map(leaf_sets.get, children)], len(leaves)
            )
            word_slice = slice(offset, offset := offset + exclusion_masks.shape[1])
            for node, branch_masks in zip(
                splits, exclusion_masks[1:].reshape(len(splits), 2, -1)
            ):
                rules_by_feature.setdefault((node.feature, node.kind), []).append(
                    (node, word_slice, branch_masks)
                )
            leaf_values.append(
                np.array([self.nodes[leaf].node_value for leaf in leaves], np.float64)
            )
            full_masks.append(exclusion_masks[0])

        features = []
        for rules in rules_by_feature.values():
            bins, representatives = evaluator.bins([node for node, _, _ in rules])
            masks = np.tile(np.concatenate(full_masks), (len(representatives), 1))
            for node, word_slice, branch_masks in rules:
                masks[:, word_slice] &= branch_masks.take(
                    evaluator.goes_left(node, representatives), axis=0
                )
            features.append((masks, bins))
        exit_leaves = find_exit_leaves(features, list(map(len, full_masks)), n_rows)
        return map(np.take, leaf_values, exit_leaves)

    def score(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys``, ``log_odds`` and ``probability`` for each row. Supports streaming input.

        Spark cannot compile thousands of splits into one expression, so the trees are broadcast and
        evaluated on Arrow batches.
        """
        return score_by_assigned_forest([self], lit(0), df, *keys)


def score_by_assigned_forest(
    forests: Sequence[Forest], forest_index: Column, df: DataFrame, *keys: str
) -> DataFrame:
    """Score each row with the forest at ``forest_index`` in one pass. See ``Forest.score``."""
    forests_broadcast = df.sparkSession.sparkContext.broadcast(forests)

    def add_scores(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            log_odds = np.zeros(batch.num_rows)
            assignments = column_to_numpy(batch, "_forest")
            for forest_no, forest in enumerate(forests_broadcast.value):
                is_assigned, total = assignments == forest_no, 0.0
                assigned_batch = (
                    batch if is_assigned.all() else batch.filter(is_assigned)
                )
                for _, running_total in forest.staged_log_odds(assigned_batch):
                    total = running_total
                log_odds[is_assigned] = total
            rounded = pa.array(log_odds.round(LOG_ODDS_DECIMALS) + 0.0)
            yield batch.select(list(keys)).append_column("log_odds", rounded)

    features = [name for forest in forests for name in forest.features]
    input_df = df.select(
        *dict.fromkeys([*keys, *features]), forest_index.alias("_forest")
    )
    schema = StructType([df.schema[key] for key in keys]).add("log_odds", "double")
    scored_df = map_batches(input_df, add_scores, schema)
    return scored_df.withColumn("probability", sigmoid(col("log_odds")))


def gain_importances(nodes: DataFrame) -> DataFrame:
    """Return each feature's split count (``n_splits``) and total gain (``importance``)."""
    return (
        nodes.filter(col("kind") != "leaf")
        .groupBy("feature")
        .agg(count("*").alias("n_splits"), F.sum("gain").alias("importance"))
    )
