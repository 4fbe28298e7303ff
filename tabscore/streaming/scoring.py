"""Streaming scoring and blending jobs. Each returns its output table when the query terminates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from tabscore.functions.labels import decode_label
from tabscore.functions.scores import decide, score_column
from tabscore.models.trees import Forest
from tabscore.operators.blending import Blend
from tabscore.operators.deliveries import all_scores_valid
from tabscore.operators.features import with_boosting_features
from tabscore.sources.keyed_table import KeyedTable
from tabscore.streaming.sinks import StreamOutput


def score_stream(
    stream_df: DataFrame, forest: Forest, output: StreamOutput
) -> DataFrame:
    """Append each row's ``probability`` and yes/no ``prediction`` with exactly-once semantics."""
    scored_df = forest.score(with_boosting_features(stream_df), "id")
    prediction_col = decode_label(decide(col("log_odds"), 0.0)).alias("prediction")
    decisions_df = scored_df.select("id", "probability", prediction_col)
    output.run(
        decisions_df.writeStream.format("parquet").option("path", output.table_path)
    )
    return output.spark.read.schema(decisions_df.schema).parquet(output.table_path)


def _get_decision_table(output: StreamOutput) -> KeyedTable:
    schema = (
        "id bigint, score double, prediction string, stands boolean, batch_id bigint"
    )
    return KeyedTable(output.versions, schema, ["id"], "batch_id")


def read_current_decisions(output: StreamOutput) -> DataFrame:
    """Read the active decisions written by ``blend_score_stream``, as of its last complete batch."""
    return (
        _get_decision_table(output)
        .read()
        .filter("stands")
        .select("id", "score", "prediction")
    )


def blend_score_stream(
    predictions_df: DataFrame, blend: Blend, output: StreamOutput
) -> DataFrame:
    """Maintain one blended decision for each id whose latest scores are all valid.

    A newer score updates the decision, or retracts it if the score is invalid. Scores may arrive
    arbitrarily late, so there is no watermark: the state store holds one small row per id.
    """
    models = list(blend.weights)
    decision_table = _get_decision_table(output)

    def get_latest_score(model: str) -> Column:
        scored_at = when(col("model") == model, col("scored_at"))
        return max_by("probability", scored_at).alias(score_column(model))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_cols = {
            "stands": all_scores_valid(models),
            "batch_id": lit(batch_id).cast("bigint"),
        }
        decision_table.merge(
            blend.apply(batch_df).withColumns(status_cols), str(batch_id)
        )

    latest_scores_df = (
        predictions_df.filter(col("model").isin(models))
        .groupBy("id")
        .agg(*map(get_latest_score, models))
    )
    output.run(
        latest_scores_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return read_current_decisions(output)
