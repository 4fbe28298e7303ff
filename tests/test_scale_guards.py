"""Tests for cluster safety: physical plans, shared directory config and session-free imports."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabscore import cluster
from tabscore.plans import (
    blending,
    evaluation,
    importances,
    preparation,
    records,
    stored_models,
)
from tabscore.sources.tables import read_table


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        records.stratified_split,
        preparation.prepare_boosted,
        preparation.standard_scale,
        stored_models.score_logistic,
        stored_models.score_tree,
    ],
)
def test_fitted_state_is_applied_without_shuffle_join_or_python_udf(plan_of, query):
    assert not re.search("Exchange|Join|Python|InArrow", plan_of(query))


def test_score_join_uses_one_shuffle_with_pushdown_and_column_pruning(plan_of):
    plan = plan_of(blending.join_valid_scores)
    assert count_shuffles(plan) == 1
    assert "PushedFilters: [In(model, [dt,gbm,lr])]" in plan
    assert (
        "ReadSchema: struct<id:bigint,model:string,actual:int,probability:double>"
        in plan
    )


def test_top_features_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(importances.top_features))


def test_row_number_windows_are_partitioned_by_range(plan_of):
    window_keys = re.findall(
        r"windowspecdefinition\((.*?)id#\d+L ASC", plan_of(records.row_id)
    )
    assert window_keys and all(keys.startswith("_range") for keys in window_keys)


@pytest.mark.parametrize(
    "query", [evaluation.threshold_sweep, blending.blend_weight_search]
)
def test_parameter_sweeps_avoid_cross_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query))


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_every_module_imports_without_spark_session():
    script = (
        "import importlib, pkgutil, tabscore\n"
        "for module in pkgutil.walk_packages(tabscore.__path__, 'tabscore.'):\n"
        "    importlib.import_module(module.name)"
    )
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1]
    )
