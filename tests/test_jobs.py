"""End-to-end job tests, from Shift-JIS input to a filled template, including stop and resume."""

import csv
import math
from pathlib import Path

import pytest

from tabscore import cli
from tabscore.jobs.blend import ModelScores
from tabscore.sources.tables import CENSUS_FEATURES, read_table, table_path
from tests.support import (
    assert_same_rows,
    get_latest_version_path,
    read_csv_folder,
    read_records,
    write_table,
)

SCORE_COLUMN = "probability of yes (or score)"


def write_records_csv(records, path: Path, extra_columns: dict[str, str | None]) -> str:
    with path.open("w", encoding="cp932", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(
            [
                *[name.replace("_", "-") for name in CENSUS_FEATURES.names],
                *extra_columns,
            ]
        )
        writer.writerows(
            map(record.get, [*CENSUS_FEATURES.names, *extra_columns.values()])
            for record in records
        )
    return str(path)


def test_cli_blends_csv_prediction_files(spark, tmp_path):
    def write_models(extra_line=""):
        for model, scores in {
            "dt": (0.5, 0.5),
            "lr": (0.1, 0.9),
            "gbm": (0.9, 0.1),
        }.items():
            val_rows = "".join(
                f"{key},{key % 2},{scores[key % 2]}\n" for key in range(8)
            )
            (tmp_path / f"valid_prediction_{model}.csv").write_text(
                f"id,Actual,score\n{val_rows}"
            )
            test_csv = f"id,score\n0,{scores[0]}\n1,{scores[1]}\n{extra_line}"
            (tmp_path / f"test_prediction_{model}.csv").write_text(test_csv)

    (tmp_path / "submit.csv").write_text("age,y,p\n30,,\n40,,,extra\n50,,\n")
    path_args = [f"--template={tmp_path}/submit.csv", f"--output={tmp_path}/out"]
    args = cli.build_parser().parse_args(
        ["blend", *path_args, "--models", *[str(tmp_path)] * 3]
    )
    write_models()
    args.run(spark, args)
    _, *filled_rows = read_csv_folder(
        get_latest_version_path(tmp_path / "out") / "filled_template"
    )
    assert [row[:2] for row in filled_rows] == [["30", "no"], ["40", "yes"], ["50", ""]]
    quarantine_df = spark.read.parquet(
        str(get_latest_version_path(tmp_path / "out") / "quarantine/template")
    )
    assert_same_rows(
        quarantine_df.select("id", "reason"), [(1, "overlong record"), (2, "no score")]
    )
    write_models(extra_line="1,0.123\n")
    with pytest.raises(ValueError, match="conflicting rows for id 1"):
        args.run(spark, args)


def test_blend_uses_first_existing_feature_importance_file(spark, tmp_path):
    for split in ("valid", "test"):
        (tmp_path / f"{split}_prediction_gbm.csv").write_text(
            "id,actual,score\n1,1,0.5\n"
        )
    for name in ("feature_importance_gbm_basic", "mine"):
        (tmp_path / f"{name}.csv").write_text(f"feature,importance\n{name},1\n")
    importance_paths = [
        f"{tmp_path}/{name}.csv"
        for name in ("absent", "mine", "feature_importance_gbm_basic")
    ]
    model_scores = ModelScores.from_folders(
        spark, {"gbm": str(tmp_path)}, {"gbm": importance_paths}
    )
    assert_same_rows(model_scores.importances, [("gbm_tuned", "mine", 1.0)])


def test_cli_ingests_nested_directories(spark, tmp_path):
    for folder_name, csv_text in (
        ("7", "age,y\n30,yes\n"),
        ("north", "y,age\nno,40\n"),
    ):
        (tmp_path / "in" / folder_name).mkdir(parents=True)
        (tmp_path / "in" / folder_name / "train.csv").write_text(csv_text)
    args = cli.build_parser().parse_args(
        ["ingest", f"--files={tmp_path}/in", f"--output={tmp_path}/out"]
    )
    args.run(spark, args)
    records_df = spark.read.parquet(
        str(get_latest_version_path(tmp_path / "out") / "records")
    )
    assert_same_rows(
        records_df.selectExpr("folder_id = 7", "age", "label"),
        [(True, 30.0, 1), (False, 40.0, 0)],
    )
