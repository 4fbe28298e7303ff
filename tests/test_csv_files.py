"""Round-trip tests for CSV inputs and outputs, including special characters and encodings."""

import csv
import io
import math
import random

import pytest

from tabscore.cluster import create_local_df
from tabscore.plans import exports, importances
from tabscore.plans.census_sql import LATEST_SCORES, cleaned
from tabscore.sources import csv_records
from tabscore.sources.csv_io import read_csv_in_order, write_csv
from tabscore.sources.results import read_predictions
from tabscore.sources.tables import CENSUS_FEATURES
from tests.support import (
    assert_same_rows,
    get_latest_version_path,
    read_csv_folder,
    read_records,
    collect_rows,
    run_sql,
    write_table,
)

# Synthetic strings that exercise quoting, escaping, whitespace and encoding edge cases.
EDGE_CASE_STRINGS = [
    " a ",
    '"',
    '""',
    ",",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\\",
    '\\"',
    "#",
    "NA",
    "\t",
    "表ｿ〜―",
]
NON_SHIFT_JIS_CHARS = ["①", "～", "é", "¥", "😀"]


def test_round_trip_preserves_strings_doubles_and_row_order(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *NON_SHIFT_JIS_CHARS, "", None]
    rows = [(i, text, 0.1 ** (15 * i) / 3) for i, text in enumerate(texts)]
    df = create_local_df(spark, rows, "no bigint, text string, value double")
    ordered_df = df.repartitionByRange(4, "no").sortWithinPartitions("no").drop("no")
    write_csv(ordered_df, str(tmp_path / "out"))
    _, *csv_rows = read_csv_folder(tmp_path / "out")
    assert [text for text, _ in csv_rows] == [text or "" for text in texts]
    reloaded_df = read_csv_in_order(spark, str(tmp_path / "out"), ordered_df.schema)
    assert_same_rows(reloaded_df, rows, tolerance=0)


def test_filled_template_writes_or_quarantines_every_row(spark, tiny_dir, tmp_path):
    records = read_records(tiny_dir, "census_submit")
    for record, text in zip(records, [*EDGE_CASE_STRINGS, *NON_SHIFT_JIS_CHARS, ""]):
        record.update(race=text, hours_per_week=math.inf, y="junk", probability=7.0)
    data_dir = write_table(tmp_path / "data", "census_submit", records[::-1])
    write_table(
        data_dir, "test_predictions", read_records(tiny_dir, "test_predictions")
    )
    reference_sql = f"""
        SELECT id, district_id, {cleaned(CENSUS_FEATURES.names)},
               CASE WHEN score >= 0.5 THEN 'yes' WHEN score < 0.5 THEN 'no' END, score
        FROM census_submit LEFT JOIN (
            SELECT id, probability AS score FROM {LATEST_SCORES}
            WHERE model = 'gbm' AND probability BETWEEN 0 AND 1
        ) USING (id) ORDER BY id"""
    rows = collect_rows(run_sql(reference_sql, data_dir))
    unencodable_rows = [
        row for row in rows if any(char in str(row) for char in NON_SHIFT_JIS_CHARS)
    ]
    encodable_rows = [
        [None if value == "" else value for value in row[1:]]
        for row in rows
        if row not in unencodable_rows
    ]

    result_df = exports.write_filled_template(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        result_df, [(i, *row) for i, row in enumerate(encodable_rows)], tolerance=0
    )
    version_dir = get_latest_version_path(tmp_path / "out")
    header, *csv_rows = read_csv_folder(version_dir / "filled_template", "shift_jis")
    assert header == [
        "district_id",
        *CENSUS_FEATURES.names,
        "ｙ",
        "probability of yes (or score)",
    ]
    assert [csv_row[header.index("race")] for csv_row in csv_rows] == [
        row[header.index("race")] or "" for row in encodable_rows
    ]
    expected_quarantine = [
        (row[0], row not in unencodable_rows)
        for row in rows
        if row in unencodable_rows or row[-1] is None
    ]
    quarantine_df = spark.read.parquet(str(version_dir / "quarantine/template"))
    assert_same_rows(quarantine_df.select("id", "is_written"), expected_quarantine)


def test_rerun_replaces_prediction_files(spark, tiny_dir, small_dir, tmp_path):
    exports.write_valid_predictions(spark, small_dir, tmp_path)
    result_df = exports.write_valid_predictions(spark, tiny_dir, tmp_path)
    header, *csv_rows = read_csv_folder(
        get_latest_version_path(tmp_path) / "valid_prediction_gbm"
    )
    assert header == ["id", "Actual", "GBM_Probability", "GBM_Prediction"]
    assert len(csv_rows) == result_df.filter("model = 'gbm'").count()


def test_importances_are_written_in_descending_order(spark, tiny_dir, tmp_path):
    importances.write_importances(spark, tiny_dir, tmp_path)
    _, *csv_rows = read_csv_folder(get_latest_version_path(tmp_path) / "importances")
    assert csv_rows == sorted(
        csv_rows, key=lambda row: (int(row[0]), row[1], -float(row[3]), row[2])
    )


def test_read_predictions_validates_required_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("id,ACTUAL,my_score,prob2\n12.0,1,0.25,0.75\n")
    (tmp_path / "bad.csv").write_text("id,truth,my_score\n12,1,0.25\n")
    valid_df = read_predictions(
        spark, {"lr": str(tmp_path / "good.csv")}, labelled=True
    )
    assert_same_rows(valid_df, [("lr", 12, 1, 0.25)])
    with pytest.raises(ValueError, match="no actual column"):
        read_predictions(spark, {"lr": str(tmp_path / "bad.csv")}, labelled=True)


def test_read_predictions_allows_duplicate_columns_and_drops_rows_with_extra_fields(
    spark, tmp_path
):
    (tmp_path / "lr.csv").write_text("id,Actual,score\n1,1,0.5\n2,0,0,7\n")
    (tmp_path / "dt.csv").write_text("\ufeffid,Actual,actual,score\n3,1,0,0.25\n")
    predictions_df = read_predictions(
        spark, {model: f"{tmp_path}/{model}.csv" for model in ("lr", "dt")}, True
    )
    assert_same_rows(predictions_df, [("lr", 1, 1, 0.5), ("dt", 3, 1, 0.25)])


def test_parallel_read_handles_quoted_fields_across_partition_boundaries(
    spark, tmp_path
):
    rng = random.Random(1)
    long_field = '"' + "line\n" * 300 + '"'
    fields = [
        "a",
        "",
        '5" disk',
        '"a"b"c',
        *['"' + text.replace('"', '""') + '"' for text in EDGE_CASE_STRINGS],
    ]
    lines = [",".join(rng.choices(fields, k=rng.randrange(4))) for _ in range(1500)]
    text = "\r\n".join(["", '"one\ntwo",three', *lines[:700], long_field, *lines[700:]])
    (tmp_path / "large.csv").write_bytes(text.encode("shift_jis"))
    expected = list(filter(None, csv.reader(io.StringIO(text, newline=""))))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        header, records_df = csv_records.read_records(
            spark, f"{tmp_path}/large.csv", ["shift_jis"]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert records_df.rdd.getNumPartitions() > 20
    assert (list(header), sorted(collect_rows(records_df))) == (
        expected[0],
        list(enumerate(expected[1:])),
    )
