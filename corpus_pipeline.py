"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py --tables FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabscore.llm import stages
from tabscore.llm.pipeline import run_stages
from tabscore.session import build_session

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("quality_classifier", stages.apply_quality_classifier),
    ("simhash_dedup", stages.remove_near_duplicates),
    ("source_mixing", stages.mix_to_targets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Resumable if ``output_dir`` is set."""
    return run_stages(spark, STAGES, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents and labels, as Parquet"
    )
    parser.add_argument("--output", required=True, help="gets a table for each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
