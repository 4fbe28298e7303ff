"""Tests for SHAP values against a brute-force enumeration of feature subsets."""

import math
import random
import statistics
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest
from tabscore.plans import stored_models
from tabscore.plans.census import (
    BOOSTING_FEATURES,
    load_boosting_template,
    load_stored_forest,
)
from tests.support import assert_same_rows


def goes_left(node, value):
    if value is None or (node.kind == "number" and not math.isfinite(value)):
        return node.missing_left
    return (
        value <= node.threshold if node.kind == "number" else value in node.left_levels
    )


def brute_force_shap_values(forest, row) -> dict[str, float]:
    @cache
    def expected_value(node_id, subset):
        node = forest.nodes[node_id]
        if node.is_leaf:
            return node.node_value
        if node.feature in subset:
            return expected_value(
                node.left_id if goes_left(node, row[node.feature]) else node.right_id,
                subset,
            )
        children = (node.left_id, node.right_id)
        return (
            sum(
                forest.nodes[child].n_rows * expected_value(child, subset)
                for child in children
            )
            / node.n_rows
        )

    shap_values = defaultdict(float)
    for root in forest.roots:
        tree_features = {
            node.feature
            for node in forest.nodes.values()
            if node.tree_no == root.tree_no
        } - {""}
        for name in tree_features:
            for size in range(len(tree_features)):
                for subset in map(
                    frozenset, combinations(tree_features - {name}, size)
                ):
                    marginal = expected_value(
                        root.node_id, subset | {name}
                    ) - expected_value(root.node_id, subset)
                    shap_values[name] += (
                        marginal
                        / len(tree_features)
                        / math.comb(len(tree_features) - 1, size)
                    )
    return shap_values


@pytest.fixture(scope="module")
def explained(spark, tiny_dir):
    return stored_models.shap_values(spark, tiny_dir).toPandas()


def test_stored_model_shap_values_match_brute_force(spark, tiny_dir, explained):
    forest = load_stored_forest(spark, tiny_dir)
    template_df = load_boosting_template(spark, tiny_dir)
    for condition in ("age IS NULL", "occupation IS NULL", "capital_gain > 0"):
        row = template_df.where(condition).first()
        expected = brute_force_shap_values(forest, row)
        actual = explained[explained.id == row.id].set_index("feature").shap.to_dict()
        assert actual == pytest.approx(
            {name: expected[name] for name in BOOSTING_FEATURES.names}, abs=1e-10
        )


def test_shap_values_and_base_value_sum_to_log_odds(spark, tiny_dir, explained):
    totals = explained.groupby("id").shap.sum() + explained.base_value[0]
    log_odds_df = stored_models.score_boosted(spark, tiny_dir).select("id", "log_odds")
    assert_same_rows(log_odds_df, list(totals.items()))


def test_summary_aggregates_shap_values_per_feature(spark, tiny_dir, explained):
    feature_stats = [
        (name, values.abs().mean(), values.min(), values.median(), values.max())
        for name, values in explained.groupby("feature").shap
    ]
    ranked = sorted(feature_stats, key=lambda stats: (-stats[1], stats[0]))
    expected = [(*stats, rank) for rank, stats in enumerate(ranked, 1)]
    assert_same_rows(stored_models.shap_summary(spark, tiny_dir), expected)


def test_dependence_groups_by_age_including_missing(spark, tiny_dir, explained):
    age_by_id = dict(
        load_boosting_template(spark, tiny_dir).select("id", "age").collect()
    )
    shap_by_age = defaultdict(list)
    for row in explained[explained.feature == "age"].itertuples():
        shap_by_age[age_by_id[row.id]].append(row.shap)
    expected = [
        (age, len(values), sum(values) / len(values), min(values), max(values))
        for age, values in shap_by_age.items()
    ]
    assert None in shap_by_age
    assert_same_rows(stored_models.shap_dependence(spark, tiny_dir), expected)
