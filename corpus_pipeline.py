"""Pipeline that turns raw documents into packed training sequences.

It filters by toxicity and language, removes exact and near duplicates, and packs what remains.
Each stage takes ``(spark, docs, sf_dir)``. Models are fitted on the tables in the ``sf_dir``
directory and applied to ``docs``, the previous stage's output. Every stage but the last preserves
the input columns, regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm import queries
from spokeflow.llm.exact_duplicates import drop_exact_duplicates
from spokeflow.llm.near_duplicates import drop_near_duplicates
from spokeflow.llm.stages import read_folder, run_stages
from spokeflow.session import build_session, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return docs.filter(
        queries.build_toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def with_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, or whose text is null or has no letters."""
    return docs.filter(
        ~queries.build_language_model(spark, sf_dir).identify()["rejected"]
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Texts without words are kept, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 1,024-token sequences. Null text yields only the end token."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", with_clear_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing data between stages as Parquet."""
    *_, final_path = run_stages(
        spark, STAGES, sf_dir, scratch_path(spark, "corpus")
    ).values()
    return read_folder(spark, final_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline in a persistent directory and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="gets a folder for each stage")
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_stages(spark, STAGES, args.data, args.output).items():
        print(f"{name:<12} {read_folder(spark, path).count():>15,} rows in {path}")


if __name__ == "__main__":
    main()
