"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.labels import parse_label_lenient
from tabscore.functions.scores import MODELS
from tabscore.jobs.blend import ModelScores, run_blend
from tabscore.jobs.blend_folders import blend_folders
from tabscore.jobs.boosted import run_boosted
from tabscore.jobs.holdout import Holdout
from tabscore.jobs.ingest import LabelledStore
from tabscore.jobs.logistic import run_logistic
from tabscore.jobs.train_and_blend import run_train_and_blend
from tabscore.jobs.train_folders import train_folders
from tabscore.jobs.tree import run_tree
from tabscore.models.boosting.search import Budget
from tabscore.models.trees import Forest
from tabscore.operators.blending import Blend
from tabscore.plans.census import DEFAULT_BLEND
from tabscore.session import build_session
from tabscore.sources.inputs import read_template
from tabscore.sources.raw_files import files_under
from tabscore.sources.tables import CENSUS_FEATURES, SCHEMAS
from tabscore.sources.versions import VersionedFolder
from tabscore.streaming.inbox import read_file_stream
from tabscore.streaming.monitoring import track_best_threshold, track_daily_confusion
from tabscore.streaming.scoring import blend_score_stream, score_stream
from tabscore.streaming.sinks import StreamOutput

Options = argparse.Namespace

PATH_OPTION_HELP = {
    "labelled": "labelled records: a Parquet table with an id column, or headed CSV",
    "template": "the rows to score, as a table or CSV",
    "files": "a folder of folders of CSV files, or a .parquet table of such files",
    "inbox": "the folder into which Parquet files arrive",
    "model": "the output folder of a boosted job",
    "output": "where the results go",
}
BUDGET_OPTION_HELP = {
    "number_bins": "the most bins that boosting gives a numeric feature",
    "max_rows": "the most labelled rows that a boosted model learns from",
    "max_trial_rows": "the same for each trial model of the parameter search",
}


def _build_budget(options: Options) -> Budget:
    return Budget(**{name: getattr(options, name) for name in BUDGET_OPTION_HELP})


def _run_logistic(spark: SparkSession, options: Options) -> None:
    """Train logistic regression and score the template."""
    holdout = Holdout.read(
        spark, options.labelled, options.template, parse_label_lenient
    )
    run_logistic(holdout, VersionedFolder(spark, options.output))


def _run_decision_tree(spark: SparkSession, options: Options) -> None:
    """Search for the best decision tree and score the template."""
    holdout = Holdout.read(spark, options.labelled, options.template)
    run_tree(holdout, VersionedFolder(spark, options.output))


def _run_boosted_trees(spark: SparkSession, options: Options) -> None:
    """Train and tune boosted trees and score the template."""
    holdout = Holdout.read(spark, options.labelled, options.template)
    output = VersionedFolder(spark, options.output)
    run_boosted(
        holdout, output, options.search, options.explain, _build_budget(options)
    )


def _run_blend(spark: SparkSession, options: Options) -> None:
    """Blend three models' scores into a submission."""
    if options.tables:
        model_scores = ModelScores.from_tables(spark, options.tables)
    else:
        folders = [VersionedFolder(spark, path) for path in options.models]
        paths = [
            folder.current() if folder.newest() else folder.root for folder in folders
        ]
        importance_paths = {model: files for model, *files in options.importances}
        model_scores = ModelScores.from_folders(
            spark, dict(zip(MODELS, paths)), importance_paths
        )
    template = read_template(spark, options.template)
    run_blend(model_scores, template, VersionedFolder(spark, options.output))


def _run_train_and_blend(spark: SparkSession, options: Options) -> None:
    """Train all three models and blend them; start it again to resume."""
    paths = options.labelled, options.template, options.output
    run_train_and_blend(spark, *paths, options.run_name, budget=_build_budget(options))


def _read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["csv_files"]).parquet(path)
    return files_under(spark, path)


def _run_ingest(spark: SparkSession, options: Options) -> None:
    """Load new and changed labelled files into one typed table."""
    store = LabelledStore(VersionedFolder(spark, options.output), CENSUS_FEATURES)
    store.load(_read_raw_files(spark, options.files))


def _run_train_folders(spark: SparkSession, options: Options) -> None:
    """Train a logistic model and fill the template in every folder of raw files."""
    train_folders(
        _read_raw_files(spark, options.files), VersionedFolder(spark, options.output)
    )


def _run_blend_folders(spark: SparkSession, options: Options) -> None:
    """Run the blend in every folder of raw files."""
    blend_folders(
        _read_raw_files(spark, options.files), VersionedFolder(spark, options.output)
    )


def _build_stream_output(spark: SparkSession, options: Options) -> StreamOutput:
    return StreamOutput(spark, options.output, options.every)


def _run_stream_scores(spark: SparkSession, options: Options) -> None:
    """Score template rows with a boosted model as they arrive."""
    nodes_df = spark.read.parquet(
        f"{VersionedFolder(spark, options.model).current()}/model"
    )
    stream_df = read_file_stream(spark, options.inbox, "census_submit")
    score_stream(
        stream_df, Forest.from_table(nodes_df), _build_stream_output(spark, options)
    )


def _run_stream_blend(spark: SparkSession, options: Options) -> None:
    """Blend template scores as they arrive."""
    blend = Blend(dict(zip(MODELS, options.weights)), options.threshold)
    stream_df = read_file_stream(spark, options.inbox, "test_predictions")
    blend_score_stream(stream_df, blend, _build_stream_output(spark, options))


def _run_stream_confusion(spark: SparkSession, options: Options) -> None:
    """Keep daily confusion counts current as validation decisions arrive."""
    stream_df = read_file_stream(spark, options.inbox, "valid_predictions")
    track_daily_confusion(stream_df, _build_stream_output(spark, options))


def _run_stream_threshold(spark: SparkSession, options: Options) -> None:
    """Keep each model's best cut-off current as validation scores arrive."""
    stream_df = read_file_stream(spark, options.inbox, "valid_predictions")
    track_best_threshold(stream_df, _build_stream_output(spark, options))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tabscore", description="Binary classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in (*inputs, "output"):
            command.add_argument(
                f"--{option}", required=True, help=PATH_OPTION_HELP[option]
            )
        if "inbox" in inputs:
            command.add_argument(
                "--every", help="keep running at this interval, e.g. '1 minute'"
            )
        return command

    add_command("logistic", _run_logistic, "labelled", "template")
    add_command("tree", _run_decision_tree, "labelled", "template")
    boosted = add_command("boosted", _run_boosted_trees, "labelled", "template")
    boosted.add_argument(
        "--no-search", dest="search", action="store_false", help="skip tuning"
    )
    boosted.add_argument(
        "--explain", action="store_true", help="add Shapley contributions"
    )
    blend = add_command("blend", _run_blend, "template")
    blend.add_argument(
        "--importances",
        nargs="+",
        action="append",
        default=[],
        metavar=("MODEL", "FILE"),
        help="a model's importance files, most preferred first; may be given for each model",
    )
    source = blend.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="a folder with the delivery tables")
    source.add_argument(
        "--models", nargs=3, metavar=("DT", "LR", "GBM"), help="output folders"
    )
    train_and_blend = add_command(
        "train-and-blend", _run_train_and_blend, "labelled", "template"
    )
    train_and_blend.add_argument(
        "--run-name", default="", help="a new name trains everything afresh"
    )
    for command, (name, help_text) in product(
        (boosted, train_and_blend), BUDGET_OPTION_HELP.items()
    ):
        flag = "--" + name.replace("_", "-")
        command.add_argument(
            flag, type=int, default=getattr(Budget, name), help=help_text
        )
    add_command("ingest", _run_ingest, "files")
    add_command("train-folders", _run_train_folders, "files")
    add_command("blend-folders", _run_blend_folders, "files")
    add_command("stream-scores", _run_stream_scores, "inbox", "model")
    blend = add_command("stream-blend", _run_stream_blend, "inbox")
    blend.add_argument(
        "--weights", nargs=3, type=float, default=[*DEFAULT_BLEND.weights.values()]
    )
    blend.add_argument("--threshold", type=float, default=DEFAULT_BLEND.threshold)
    add_command("stream-confusion", _run_stream_confusion, "inbox")
    add_command("stream-threshold", _run_stream_threshold, "inbox")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job with report logging enabled."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabscore").setLevel(logging.INFO)
    options.run(build_session(), options)
