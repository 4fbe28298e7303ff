"""Fixture for capturing the query plans that an operator executes."""

import pytest


@pytest.fixture
def checkpointed_plans(spark, monkeypatch, capsys):
    """Provide a function that returns the plans of a result and of all checkpoints in the test."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def get_plans(result_df) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return get_plans
