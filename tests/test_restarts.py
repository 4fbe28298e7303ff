"""Tests for failure recovery, idempotency and late data in outputs, tables and streams."""

from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tabscore import storage
from tabscore.cluster import create_local_df
from tabscore.plans import streams
from tabscore.plans.census import DEFAULT_BLEND, load_stored_forest
from tabscore.sources.keyed_table import KeyedTable
from tabscore.sources.tables import SCHEMAS
from tabscore.sources.versions import VersionedFolder, resolve_output_folder
from tabscore.streaming.inbox import read_file_stream
from tabscore.streaming.monitoring import track_best_threshold, track_daily_confusion
from tabscore.streaming.scoring import (
    blend_score_stream,
    read_current_decisions,
    score_stream,
)
from tabscore.streaming.sinks import StreamOutput
from tests.support import assert_same_rows, collect_rows


def make_timestamp(hours: int) -> datetime:
    return datetime(2025, 3, 1, 23, tzinfo=UTC) + timedelta(hours=hours)


@pytest.fixture
def stop_before_completion(monkeypatch):
    """Return a callable that makes the next ``_COMPLETE`` marker write fail."""
    original_write_bytes = storage.write_bytes

    def fail_once(spark, path, content):
        if path.endswith("_COMPLETE"):
            monkeypatch.setattr(storage, "write_bytes", original_write_bytes)
            raise InterruptedError("stopped by the test")
        original_write_bytes(spark, path, content)

    return lambda: monkeypatch.setattr(storage, "write_bytes", fail_once)


def test_readers_see_only_latest_complete_version(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.current()
    with folder.publish(run="first") as first_path:
        assert folder.newest() is None
    with pytest.raises(InterruptedError), folder.publish():
        raise InterruptedError
    assert folder.newest() == (1, first_path, {"run": "first"})
    with folder.publish() as third_path:
        pass
    assert [version.path for version in folder.history()] == [third_path, first_path]


def test_upserts_are_unaffected_by_order_duplicates_and_compaction(spark, tmp_path):
    schema = "id int, value string, version int"
    table = KeyedTable(
        VersionedFolder(spark, tmp_path), schema, ["id"], "version", compact_every=2
    )
    assert table.read().isEmpty()
    newer_rows = [(1, None, 2), (1, None, 2), (2, "b", 1)]
    older_rows = [(1, "old", 1), (3, "c", 0)]
    for batch_id, batch in enumerate(
        [newer_rows, older_rows, [], older_rows, [(2, "new", 5)]]
    ):
        table.merge(create_local_df(spark, batch, schema), str(batch_id))
    assert_same_rows(table.read(), [(1, None, 2), (2, "new", 5), (3, "c", 0)])


def test_interrupted_merge_resumes_from_failed_batch(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    table = KeyedTable(
        folder, "id bigint, value bigint, version bigint", ["id"], "version"
    )
    df = spark.range(9).select(
        "id", col("id").alias("value"), col("id").alias("version")
    )
    failing_df = df.withColumn(
        "value", when(col("id") == 7, raise_error("stop")).otherwise(col("id"))
    )
    with pytest.raises(PySparkException):
        table.merge_in_batches(failing_df, "input", 3)
    assert_same_rows(table.read(), df.filter("id < 6"))
    table.merge_in_batches(df, "input", 3)
    assert_same_rows(table.read(), df)
    assert len(list(folder.history())) == 3


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows and returns a new stream and the job's output."""

    def append_and_open_stream(table_name, rows):
        input_dir = str(tmp_path / "inbox")
        create_local_df(spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        return read_file_stream(spark, input_dir, table_name), StreamOutput(
            spark, str(tmp_path / "out")
        )

    return append_and_open_stream


def test_scored_rows_are_appended_exactly_once_across_restarts(
    spark, tiny_dir, deliver
):
    forest = load_stored_forest(spark, tiny_dir)
    for ids in ([1, 2], [], [3]):
        stream, output = deliver("census_submit", [(key, *[None] * 17) for key in ids])
        scored_df = score_stream(stream, forest, output)
    assert_same_rows(scored_df.dropna().select("id"), [(1,), (2,), (3,)])


def test_decisions_are_inserted_updated_and_deleted(deliver, stop_before_completion):
    def run_blend_stream(*rows):
        stream, output = deliver(
            "test_predictions",
            [(*row[:3], None, make_timestamp(row[3])) for row in rows],
        )
        return blend_score_stream(stream, DEFAULT_BLEND, output), output

    complete_scores = [
        (key, model, 0.5, 5) for key in (1, 2) for model in ("dt", "lr", "gbm")
    ]
    decisions_df, output = run_blend_stream(
        *complete_scores, (3, "dt", 1.0, 5), (3, "lr", 1.0, 5)
    )
    assert_same_rows(decisions_df, [(1, 0.5, "yes"), (2, 0.5, "yes")])
    stop_before_completion()
    with pytest.raises(PySparkException):
        run_blend_stream(
            (1, "gbm", 0.0, 6),
            (1, "lr", 1.0, 4),
            (2, "dt", None, 6),
            (3, "gbm", 0.0, -9000),
        )
    assert_same_rows(read_current_decisions(output), [(1, 0.5, "yes"), (2, 0.5, "yes")])
    assert_same_rows(
        run_blend_stream(*complete_scores)[0], [(1, 0.25, "no"), (3, 0.5, "yes")]
    )


def test_late_rows_are_deduplicated_and_counted_by_utc_event_date(spark, deliver):
    first_row = (1, "m", 1, None, 1, make_timestamp(0))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        track_daily_confusion(
            *deliver(
                "valid_predictions",
                [first_row, (2, "m", 0, None, 0, make_timestamp(481))],
            )
        )
        late_rows = [first_row, (3, "m", 1, None, 0, make_timestamp(-23))]
        confusion_df = track_daily_confusion(*deliver("valid_predictions", late_rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    daily_metrics = [
        (date(2025, 3, 1), 1, 0, 1, 0, 0.5, 2 / 3),
        (date(2025, 3, 22), 0, 0, 0, 1, 1.0, 0.0),
    ]
    assert_same_rows(confusion_df, [("m", *metrics) for metrics in daily_metrics])


def test_best_threshold_updates_as_scores_arrive(deliver, stop_before_completion):
    def run_threshold_stream(*rows):
        return track_best_threshold(
            *deliver(
                "valid_predictions", [(*row, None, make_timestamp(0)) for row in rows]
            )
        )

    assert_same_rows(run_threshold_stream((1, "m", 1, 0.8)), [("m", 1, 0.1, 1.0)])
    stop_before_completion()
    with pytest.raises(PySparkException):
        run_threshold_stream((2, "m", 0, 0.29))
    assert_same_rows(run_threshold_stream((1, "m", 1, 0.8)), [("m", 2, 0.3, 1.0)])


@pytest.mark.parametrize(
    "query", [streams.stream_score_rows, streams.stream_best_threshold]
)
def test_restarted_stream_skips_committed_batches(
    spark, tiny_dir, small_dir, tmp_path, query
):
    def list_written_files():
        return {path for path in tmp_path.rglob("*.parquet")} | set(
            tmp_path.glob("progress/commits/*")
        )

    initial_rows = collect_rows(query(spark, tiny_dir, tmp_path))
    initial_files = list_written_files()
    assert_same_rows(query(spark, tiny_dir, tmp_path), initial_rows)
    assert initial_rows and list_written_files() == initial_files
    with pytest.raises(ValueError, match="has changed"):
        query(spark, small_dir, tmp_path)


def test_rerun_supersedes_previous_version_in_default_output_dir(spark):
    for run in range(2):
        with resolve_output_folder(spark, None, "rerun").publish(run=run) as path:
            assert path.startswith(spark.conf.get("spark.tabscore.output.dir"))
    assert resolve_output_folder(spark, None, "rerun").newest() == (2, path, {"run": 1})
