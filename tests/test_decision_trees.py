"""Tests for decision tree routing and pruning, with recursive reference implementations."""

import math
import random
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pytest

from tabscore.cluster import checkpoint, create_local_df
from tabscore.models.trees import (
    LEAF_SPLIT_DEFAULTS,
    Forest,
    Node,
    with_leaf_predictions,
)
from tabscore.operators.features import Features
from tabscore.operators.preparation import Preprocessor
from tabscore.operators.splits import with_ordered_folds
from tabscore.plans import stored_models
from tabscore.plans.census_sql import labelled, visited_nodes
from tests.support import assert_same_rows, read_records, collect_rows, run_sql

CATEGORY_LEVELS = ["", "B", "a", "b"]
N_FOLDS = 3


class Sample(NamedTuple):
    label: int
    fold: int
    values: tuple


@pytest.fixture(scope="module")
def table(spark):
    rng, rows = random.Random(3), []
    for row_id in range(400):
        size = rng.gauss(0, 1)
        steps = rng.randrange(6)
        kind = rng.choice([*CATEGORY_LEVELS, "a"])
        label = int(size + steps / 3 + (kind == "b") + rng.gauss(0, 0.8) > 1.5)
        rows.append(
            (
                row_id,
                label,
                math.nan if row_id % 17 == 0 else size,
                kind if row_id % 13 else None,
                steps,
            )
        )
    schema = "id bigint, label int, size double, kind string, steps int"
    return checkpoint(with_ordered_folds(create_local_df(spark, rows, schema), N_FOLDS))


@pytest.fixture(scope="module")
def preparation(table):
    return Preprocessor.fit(table, Features.of(table))


@pytest.fixture(scope="module")
def cases(table, preparation):
    imputed_rows = preparation.fill(table).collect()
    return [
        Sample(
            row.label, row.fold, (row.size, CATEGORY_LEVELS.index(row.kind), row.steps)
        )
        for row in imputed_rows
    ]


def weighted_impurity(criterion, samples):
    n_rows = len(samples)
    n_positive = sum(sample.label for sample in samples)
    if criterion == "gini":
        return 2.0 * n_positive * (n_rows - n_positive) / n_rows
    return sum(
        count * math.log2(n_rows / count)
        for count in (n_positive, n_rows - n_positive)
        if count
    )


def split_samples(samples, feature_index, split_value):
    subsets = ([], [])
    for sample in samples:
        value = sample.values[feature_index]
        subsets[
            value == split_value if feature_index == 1 else value > split_value
        ].append(sample)
    return subsets


def compute_best_split_impurity(samples, spec):
    """Return the weighted impurity after the best valid split, or infinity if there is none."""
    candidates = {(i, sample.values[i]) for sample in samples for i in range(3)} - {
        (1, 0)
    }
    splits = [split_samples(samples, *candidate) for candidate in candidates]
    valid_splits = [
        subsets for subsets in splits if min(map(len, subsets)) >= spec.min_leaf
    ]
    impurities = [
        sum(weighted_impurity(spec.criterion, subset) for subset in subsets)
        for subsets in valid_splits
    ]
    return min(impurities, default=math.inf)


def assert_greedy_splits(nodes, spec, samples, path=""):
    """Assert that each node has correct sample counts and, if splittable, an optimal split."""
    node = nodes.pop(path)
    train_samples = [sample for sample in samples if sample.fold != spec.held_out]
    n_positive = sum(sample.label for sample in train_samples)
    assert (node.n_rows, node.n_positive) == (len(train_samples), n_positive)
    assert node.held_rows == len(samples) - node.n_rows
    assert node.held_positive == sum(sample.label for sample in samples) - n_positive
    best_impurity = compute_best_split_impurity(train_samples, spec)
    if (
        best_impurity == math.inf
        or n_positive in (0, node.n_rows)
        or len(path) == spec.max_depth
    ):
        assert node.cut is None
        return
    subsets = split_samples(train_samples, node.feature_no, node.cut)
    assert min(map(len, subsets)) >= spec.min_leaf
    assert sum(
        weighted_impurity(spec.criterion, subset) for subset in subsets
    ) == pytest.approx(best_impurity)
    for branch, subset in zip("LR", split_samples(samples, node.feature_no, node.cut)):
        assert_greedy_splits(nodes, spec, subset, path + branch)


def find_optimal_subtree(nodes, params, path=""):
    """Return the cost and leaves of the minimal cost-complexity subtree within the depth limit."""
    node = nodes[path]
    samples = [Sample(int(i < node.n_positive), 0, ()) for i in range(node.n_rows)]
    leaf_cost = (
        weighted_impurity(params.criterion, samples) / nodes[""].n_rows + params.alpha
    )
    if node.cut is None or len(path) == params.max_depth:
        return leaf_cost, [node]
    (left_cost, left_leaves), (right_cost, right_leaves) = (
        find_optimal_subtree(nodes, params, path + branch) for branch in "LR"
    )
    return (
        (left_cost + right_cost, left_leaves + right_leaves)
        if left_cost + right_cost < leaf_cost or not params.alpha
        else (leaf_cost, [node])
    )


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_routes_nulls_infinities_and_categories_with_special_characters(
    spark, inline_limit
):
    def make_split_node(node_id, *rule):
        return Node(
            node_id, 1, node_id // 2, *rule, node_id + 1, node_id + 2, 1, 0.0, 0.0
        )

    split_nodes = [
        make_split_node(0, "category", "kind", 0.0, [], True),
        make_split_node(2, "category", "kind", 0.0, ["it's \\", "${x}"], False),
        make_split_node(4, "number", "size", -math.inf, [], True),
    ]
    leaves = [
        Node(
            leaf_id,
            1,
            (leaf_id + 1) // 2,
            *LEAF_SPLIT_DEFAULTS,
            leaf_id,
            leaf_id,
            1,
            1e-7,
            0.0,
        )
        for leaf_id in (1, 3, 5, 6)
    ]
    rows = [
        (1, None, 1.0),
        (3, "it's \\", 1.0),
        (3, "${x}", None),
        (5, "", math.inf),
        (6, "", 0.0),
    ]
    df = create_local_df(spark, rows, "id bigint, kind string, size double")
    scored_df = with_leaf_predictions(
        df, Forest(split_nodes + leaves).to_table(spark), inline_limit
    )
    assert [row.leaf_id == row.id for row in scored_df.collect()] == [True] * len(rows)


def test_pruning_stored_tree_minimises_cost_complexity(spark, tiny_dir):
    nodes = {node["node_id"]: node for node in read_records(tiny_dir, "tree_nodes")}
    counts_sql = f"""SELECT node_id, count(*), count(*) FILTER (label = 1)
                  FROM {visited_nodes(labelled(), "dt")} JOIN {labelled()} USING (id) GROUP BY ALL"""
    counts = {
        node_id: node_counts
        for node_id, *node_counts in collect_rows(run_sql(counts_sql, tiny_dir))
    }
    root_id = max(counts, key=counts.get)

    def prune_subtree(node_id, alpha):
        n_rows, n_positive = counts.get(node_id, (0, 0))
        leaf_cost = (
            Fraction(
                2 * n_positive * (n_rows - n_positive), n_rows * counts[root_id][0] or 1
            )
            + alpha
        )
        stats = (n_rows, n_positive / n_rows if n_rows else None)
        node = nodes[node_id]
        if node["kind"] != "leaf":
            (left_cost, left_rows), (right_cost, right_rows) = (
                prune_subtree(node[child_key], alpha)
                for child_key in ("left_id", "right_id")
            )
            if left_cost + right_cost < leaf_cost:
                return left_cost + right_cost, [
                    (node_id, False, *stats),
                    *left_rows,
                    *right_rows,
                ]
        return leaf_cost, [(node_id, True, *stats)]

    expected = [
        (k, *row)
        for k in (1, 5, 10)
        for row in prune_subtree(root_id, Fraction(k, 1000))[1]
    ]
    assert_same_rows(stored_models.prune_tree(spark, tiny_dir), expected)
