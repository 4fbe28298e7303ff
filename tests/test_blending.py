"""Tests for joining model predictions, blend weight search and feature importance blending."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tabscore.cluster import create_local_df
from tabscore.operators import blending, deliveries, importance
from tabscore.operators.features import Features
from tabscore.plans import blending as queries
from tabscore.plans import blending_sql
from tabscore.plans.census import load_joined_validation_scores
from tests.support import assert_same_rows, collect_rows, run_sql, write_table

WIDE_SCHEMA = "id bigint, actual int, prob_dt double, prob_lr double, prob_gbm double"


def test_pivot_keeps_only_ids_scored_by_all_models(spark):
    ids_by_model = {"dt": [1, 2, 3, 3], "lr": [2, 3], "gbm": [3, 4], "other": [1, 2, 3]}
    rows = [
        (row_id, model, 0.5) for model in ids_by_model for row_id in ids_by_model[model]
    ]
    pivoted_df = deliveries.pivot_scores(
        create_local_df(spark, rows, "id int, model string, probability double")
    )
    assert_same_rows(pivoted_df, [(3, 0.5, 0.5, 0.5)])


def test_correlation_is_null_for_constant_score(spark):
    scores_df = create_local_df(
        spark, [(1, 0, 0.1, 0.2, 0.9), (2, 1, 0.1, 0.4, 0.3)], WIDE_SCHEMA
    )
    correlations = {
        row[:2]: row.correlation
        for row in deliveries.score_correlation(scores_df).collect()
    }
    assert correlations["dt", "dt"] is None and correlations["lr", "dt"] is None
    assert correlations["lr", "gbm"] == correlations["gbm", "lr"] == pytest.approx(-1)


def test_weight_search_prefers_last_model_on_ties(spark):
    rows = [(row_id, row_id % 2, *[row_id / 7] * 3) for row_id in range(7)]
    search = blending.WeightSearch(create_local_df(spark, rows, WIDE_SCHEMA))
    assert len(search.weightings) == 231
    assert search.best() == {"dt": 0.0, "lr": 0.0, "gbm": 1.0}


def test_candidate_pruning_preserves_best_weights(spark, small_dir):
    reference_rows = collect_rows(run_sql(blending_sql.BLEND_WEIGHT_SEARCH, small_dir))
    exact_aucs = {row[:3]: row[3] for row in reference_rows}
    (best_steps,) = [row[:3] for row in reference_rows if row[4]]
    search = blending.WeightSearch(
        load_joined_validation_scores(spark, small_dir), rows_per_cell=500
    )
    assert tuple(search.best().values()) == tuple(k / 20 for k in best_steps)
    assert search.nearly_best(tolerance=0) == (
        best_steps,
        pytest.approx(exact_aucs[best_steps], abs=1e-12),
    )

    n_rows, *approx_steps, auc = queries.approx_blend_weights(spark, small_dir).first()
    assert n_rows == search.n_rows
    assert exact_aucs[best_steps] - exact_aucs[tuple(approx_steps)] <= 0.001
    assert auc == pytest.approx(exact_aucs[tuple(approx_steps)], abs=0.001)


@pytest.mark.parametrize("n_ids", [0, 3])
def test_blend_queries_handle_empty_and_single_class_input(spark, tmp_path, n_ids):
    rows = [
        {"id": row_id, "model": model, "actual": 0, "probability": 0.3}
        for row_id in range(n_ids)
        for model in ("dt", "lr", "gbm")
    ]
    data_dir = write_table(tmp_path, "valid_predictions", rows)
    search_rows = queries.blend_weight_search(spark, data_dir).collect()
    assert len(search_rows) == 231 and [
        row[:4] for row in search_rows if row.is_best
    ] == [(0, 0, 20, None)]
    assert_same_rows(
        queries.approx_blend_weights(spark, data_dir), [(n_ids, 0, 0, 20, None)]
    )
    assert_same_rows(queries.curve_area(spark, data_dir), [(n_ids, None)])
    n_eval = n_ids - n_ids // 2
    expected_report = (
        n_ids // 2,
        n_eval,
        0.0,
        0.0,
        1.0,
        0.5,
        None,
        0.0,
        None,
        0.0,
        0,
        0,
        0,
        n_eval,
    )
    assert_same_rows(queries.blend_holdout_report(spark, data_dir), [expected_report])
    expected_comparison = [
        (model, 0.5, None, 0.0, 0.0, 0.0) for model in ("dt", "lr", "gbm", "blend")
    ]
    assert_same_rows(queries.model_comparison(spark, data_dir), expected_comparison)
    assert queries.score_correlation(spark, data_dir).count() == 9


def test_grouped_tuning_matches_tuning_each_group_separately(spark, tiny_dir):
    scores_df = load_joined_validation_scores(spark, tiny_dir).withColumn(
        "team", col("id") % 2
    )
    tuned_df = blending.tune_blends(
        blending.split_tune_eval(scores_df, ["team"]), ["team"]
    )
    team_blends = [
        blending.tune_blend(
            blending.split_tune_eval(scores_df.filter(col("team") == team))
        )
        for team in range(2)
    ]
    expected = [
        (team, *blend.weights.values(), blend.threshold)
        for team, blend in enumerate(team_blends)
    ]
    assert_same_rows(tuned_df, expected)


def test_distributed_tuning_of_skewed_group_matches_single_task_tuning(
    spark, tiny_dir, monkeypatch
):
    team = when(col("id") % 3 > 0, col("id") % 11).otherwise(-1)
    scores_df = load_joined_validation_scores(spark, tiny_dir).withColumn("team", team)
    split_df = blending.split_tune_eval(scores_df, ["team"])
    search_row_counts = []
    original_best = blending.WeightSearch.best
    monkeypatch.setattr(
        blending.WeightSearch,
        "best",
        lambda search: search_row_counts.append(search.n_rows) or original_best(search),
    )
    n_skewed_rows = split_df.filter("team = -1 AND subset = 'tune'").count()
    tuned_df = blending.tune_blends(split_df, ["team"], task_rows=n_skewed_rows - 1)
    assert_same_rows(tuned_df, blending.tune_blends(split_df, ["team"]))
    assert search_row_counts == [n_skewed_rows]


def test_importance_blend_falls_back_to_equal_weights_when_all_are_zero(spark):
    rows = [("dt", "a", 1.0), ("dt", "b", 3.0), ("lr", "a", 2.0)]
    importances_df = create_local_df(
        spark, rows, "origin string, feature string, importance double"
    )
    blended_df = importance.blend_with_weights(
        importances_df, {"dt": 0.0, "lr": 0.0, "gbm": 1.0}
    )
    assert_same_rows(blended_df, [("a", 0.625), ("b", 0.375)])


def test_source_column_uses_longest_prefix_match(spark):
    features = Features(("a", "a_b", "a_n"), numeric=("a_n",))
    source_by_term = {
        "a_b_x": "a_b",
        "a_x": "a",
        "a_n": "a_n",
        "a_n_x": "a",
        "A_x": "A_x",
        "a": "a",
    }
    terms_df = create_local_df(
        spark, [(term,) for term in source_by_term], "term string"
    )
    result_df = terms_df.select("term", importance.source_column(col("term"), features))
    assert_same_rows(result_df, list(source_by_term.items()))


def test_medium_table_skips_exact_ranking_for_most_candidates(spark, monkeypatch):
    ranked_candidates = []
    original_exact_winner = blending.WeightSearch._exact_winner

    def record_candidates(search, candidate_indices):
        ranked_candidates.extend(candidate_indices)
        return original_exact_winner(search, candidate_indices)

    monkeypatch.setattr(blending.WeightSearch, "_exact_winner", record_candidates)
    label = col("id") % 2
    score_columns = {
        f"prob_{model}": pmod(xxhash64("id", lit(model)), lit(800)) / 1000
        + signal * label
        for model, signal in {"dt": 0.0, "lr": 0.0, "gbm": 0.2}.items()
    }
    scores_df = spark.range(120_000).withColumns({"actual": label, **score_columns})
    assert (
        blending.WeightSearch(scores_df).best()["gbm"] >= 0.9
        and len(ranked_candidates) < 20
    )


def test_vectorised_pair_counts_match_brute_force():
    rng = np.random.default_rng(6)
    scores = rng.integers(12, size=(231, 40)).astype(float)
    for positive_rate in (0.0, 0.3, 1.0):
        is_positive = rng.random(40) < positive_rate
        expected = [
            (np.sign(row[is_positive, None] - row[~is_positive]) + 1).sum()
            for row in scores
        ]
        assert blending.half_pairs_per_scoring(scores, is_positive).tolist() == expected
