"""Tests for vectorized forest scoring against a row-by-row tree traversal."""

import math
import random

import pyarrow as pa
import pytest

from tabscore.models.trees import LEAF_SPLIT_DEFAULTS, Forest, Node, SplitEvaluator


def make_random_forest(rng, depths):
    nodes = []

    def build_subtree(tree_no, depth, max_depth):
        if depth == max_depth:
            split = LEAF_SPLIT_DEFAULTS
            children = [len(nodes)] * 2
        else:
            numeric_split = (
                "number",
                "size",
                rng.choice([-math.inf, *range(9), math.inf]),
                [],
            )
            categorical_split = (
                "category",
                "kind",
                0.0,
                rng.sample("abcx", rng.randrange(4)),
            )
            split = *rng.choice([numeric_split, categorical_split]), rng.random() < 0.5
            children = [build_subtree(tree_no, depth + 1, max_depth) for _ in "LR"]
        nodes.append(
            Node(len(nodes), tree_no, depth, *split, *children, 1, rng.random(), 0.0)
        )
        return len(nodes) - 1

    for tree_no, max_depth in enumerate(depths, 1):
        build_subtree(tree_no, 0, max_depth)
    return Forest(nodes)


def reference_tree_prediction(forest, node, row):
    if node.is_leaf:
        return node.node_value
    value = row[node.feature]
    if value is None or (node.kind == "number" and not math.isfinite(value)):
        goes_left = node.missing_left
    else:
        goes_left = (
            value <= node.threshold
            if node.kind == "number"
            else value in node.left_levels
        )
    return reference_tree_prediction(
        forest, forest.nodes[node.left_id if goes_left else node.right_id], row
    )


ROWS = [
    {"size": size, "kind": kind}
    for size in (None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5, 3.0, 8.0, 99.0)
    for kind in (None, *"abcd")
]


@pytest.mark.parametrize("depths", [[1, 3, 5, 6, 7, 8], [3] * 70, [0, 2, 9]])
def test_forest_scores_match_reference_traversal(depths):
    forest = make_random_forest(random.Random(1), depths)
    *_, (_, actual) = forest.staged_log_odds(pa.RecordBatch.from_pylist(ROWS))
    expected = [
        sum(reference_tree_prediction(forest, root, row) for root in forest.roots)
        for row in ROWS
    ]
    assert actual.tolist() == pytest.approx(expected, abs=1e-12)


def test_splits_are_evaluated_per_bin_not_per_row(monkeypatch):
    input_sizes = []
    original_goes_left = SplitEvaluator.goes_left

    def goes_left_spy(evaluator, node, rows):
        input_sizes.append(len(rows))
        return original_goes_left(evaluator, node, rows)

    monkeypatch.setattr(SplitEvaluator, "goes_left", goes_left_spy)
    forest = make_random_forest(random.Random(2), [4, 4])
    list(forest.staged_log_odds(pa.RecordBatch.from_pylist(ROWS * 20)))
    assert max(input_sizes) <= 12
