"""Tests for pipeline stages on synthetic data and edge cases, and for resuming interrupted runs."""

import pytest

import corpus_pipeline
from tabscore.cluster import create_local_df
from tabscore.llm import selection
from tabscore.llm.pipeline import run_stages
from tabscore.llm.stages import remove_near_duplicates
from tabscore.llm.tables import DOCUMENT_COLUMNS
from tabscore.sources.tables import table_path
from tests.llm.support import documents, junk, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

CLEAN = range(200)
JUNK = range(200, 230)
FOREIGN = range(230, 280)
COPIES = range(280, 290)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus that exercises the quality rules, classifier, and exact and fuzzy dedup."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(doc_id, 60) for doc_id in CLEAN] + [
        junk(doc_id) for doc_id in JUNK
    ]
    texts += [generate_text(doc_id, 30, "es") for doc_id in FOREIGN]
    texts += [texts[doc_id % 3] + " End." * (doc_id % 2) for doc_id in COPIES]
    rows = [
        (doc_id, text, "en", "web" if doc_id % 4 else "books")
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK and doc_id not in FOREIGN), 0)
        for doc_id in range(0, 290, 2)
    ]
    documents(spark, rows).write.parquet(table_path(corpus_dir, "documents"))
    schema = "doc_id long, quality int, toxic int"
    create_local_df(spark, labels, schema).write.parquet(
        table_path(corpus_dir, "labels")
    )
    return str(corpus_dir)


def test_interrupted_run_resumes_and_applies_all_stages(spark, data_dir, tmp_path):
    def failing_stage(*_):
        raise InterruptedError("stopped by the test")

    def read_doc_ids(stage):
        return {
            row.doc_id
            for row in spark.read.parquet(f"{tmp_path}/{stage}-*/v*/rows").collect()
        }

    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            [*corpus_pipeline.STAGES[:2], ("next", failing_stage)],
            data_dir,
            str(tmp_path),
        )
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*/v*/_COMPLETE"))) == len(corpus_pipeline.STAGES)
    assert read_doc_ids("quality_rules") == {*CLEAN, *FOREIGN, *COPIES}
    assert read_doc_ids("quality_classifier") == {*CLEAN, *COPIES}
    assert read_doc_ids("simhash_dedup") == {*CLEAN}
    mixed_ids = read_doc_ids("source_mixing")
    assert sum(doc_id % 4 == 0 for doc_id in mixed_ids) / len(
        mixed_ids
    ) == pytest.approx(0.5, abs=0.1)
    assert {row.doc_id for row in pieces_df.collect()} == mixed_ids < {*CLEAN}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    edge_case_df = make_edge_case_documents(spark)
    result_df = stage(spark, edge_case_df, data_dir)
    if name == "packing":
        assert result_df.filter("start = 0").count() == edge_case_df.count()
    else:
        assert result_df.columns == list(DOCUMENT_COLUMNS)
        assert (
            set()
            < set(result_df.collect())
            <= set(edge_case_df.select(*DOCUMENT_COLUMNS).collect())
        )
    assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_dedup_keeps_one_row_per_group_without_broadcast(spark, data_dir, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    deduplicated_df = remove_near_duplicates(
        spark, make_edge_case_documents(spark), data_dir
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (7,), (-9,)])
