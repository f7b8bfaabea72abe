"""Queries that apply the corpus operators to a directory of Parquet tables.

==============  ==================================================
``documents``   ``doc_id``, ``text`` and ``lang``
``labels``      ``doc_id``, ``quality`` and ``toxic`` (0 or 1 each)
``pages``       ``page_id``, ``url`` and ``html``
``embeddings``  ``vec_id`` and ``embedding``
==============  ==================================================

A fifth of the documents is *held out*: no model is trained on their labels or languages, so their
predictions measure performance on unseen text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe, warc
from spokeflow.llm.exact_duplicates import find_exact_duplicates
from spokeflow.llm.html_text import extract_main_text
from spokeflow.llm.language import LanguageModel, fit_language_model
from spokeflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from spokeflow.llm.neighbours import ProjectionIndex
from spokeflow.llm.packing import pack
from spokeflow.llm.quality import fit_quality_model
from spokeflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from spokeflow.llm.vocabulary import Vocabulary
from spokeflow.session import scratch_path
from spokeflow.sources.storage import escape_glob

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def held_out() -> Column:
    """Flag rows where the CRC-32 of ``doc_id`` as a string is divisible by 5; null for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit a language identification model on the documents that are not held out."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences; return pieces with ``ids`` and ``ids_crc32``."""
    vocabulary = Vocabulary.from_tokenizer_file(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and the CRC-32 of its token ids."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality; ``predicted`` is 1 at 0.3 or above."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return _predict_labels(docs, model.score(), QUALITY_THRESHOLD)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks_file(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic; ``predicted`` is 1 at 0.5 or above."""
    score = build_toxicity_model(spark, data_dir).score()
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin as ``score``, and a low-margin flag."""
    prediction = build_language_model(spark, data_dir).identify().alias("found")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(), prediction
    )
    flattened = docs.select("doc_id", "held_out", "found.*")
    return flattened.withColumnsRenamed({"language": "lang_pred", "margin": "score"})


def nearest_embeddings(
    spark: SparkSession, data_dir: str, stride: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ProjectionIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % stride == 0), k
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group, identified by the retained document's id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC (in scratch space by default), then read back and index them."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = archive_dir or scratch_path(spark, "warc")
    warc.write_archives(pages, output_dir)
    page_index = warc.index_pages(warc.read_archives(spark, output_dir))
    id_type = pages.schema["page_id"].dataType
    typed_index = page_index.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
    return typed_index.drop("url", "file", "offset")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), with_digests=True
    )
