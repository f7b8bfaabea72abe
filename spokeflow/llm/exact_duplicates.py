"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they are identical after ASCII lowercasing. The first scan stores only each
text's length and prefix hash, and both aggregations run on that narrow table. The second scan
lowercases and hashes the full text of the remaining candidates only. Text is never shuffled, and
groups are pre-aggregated before each shuffle, so even billions of copies of a text cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import Lookup
from spokeflow.llm.documents import (
    KeyFilter,
    select_id_and_text,
    filter_by_decisions,
    lower_ascii,
    text_version_hash,
)
from spokeflow.session import checkpoint_to_parquet

PREFIX_CHARS = 256


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text."""
    return F.sha2(lower_ascii(text), 256)


def _build_duplicate_key_filter(df: DataFrame, *keys: str) -> KeyFilter:
    """Build a filter for the keys that occur in more than one row."""
    return KeyFilter(df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count"))


def _resolve_duplicates(
    texts: DataFrame, prefix_chars: int, with_digests: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return ids (and optionally digests) of known-unique rows, and keep decisions for the rest."""
    prefix_hash = F.xxhash64(lower_ascii(F.substring("text", 1, prefix_chars)))
    keyed_texts = texts.withColumns(
        {"length": F.octet_length("text"), "prefix": prefix_hash}
    )
    keys_df = checkpoint_to_parquet(keyed_texts.drop("text"))
    length_candidates = _build_duplicate_key_filter(keys_df, "length").possible(keys_df)
    prefix_filter = _build_duplicate_key_filter(length_candidates, "length", "prefix")

    digest = F.unhex(text_digest(F.col("text"))).alias("digest")
    hashed_df = checkpoint_to_parquet(
        prefix_filter.possible(keyed_texts).select("id", text_version_hash(), digest)
    )
    max_row_key = F.max(F.struct("id", "version"))
    digest_groups = hashed_df.groupBy("digest").agg(
        max_row_key["id"].alias("id"),
        max_row_key["version"].alias("version"),
        F.count("*").alias("size"),
    )
    candidates_df = Lookup(digest_groups, "digest").attach(
        hashed_df, "digest", keep_id="id", keep_version="version", group_size="size"
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")) & (
        F.col("version") == F.col("keep_version")
    )
    if with_digests:
        unique_df = prefix_filter.impossible(keyed_texts).select("id", digest)
    else:
        unique_df = prefix_filter.impossible(keys_df).select("id")
    return unique_df, candidates_df.withColumn("kept", is_kept)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    with_digests: bool = False,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size`` and ``kept`` flag.

    The largest id in each duplicate group is kept. Null text is treated as empty, and null ids sort
    first. Rows with the same id and text all count towards the group size and get the same
    decision. Other columns are ignored, and empty input returns an empty result.
    ``prefix_chars`` only affects how many texts are hashed in full. ``with_digests`` adds each
    row's :func:`text_digest` as ``text_sha256``, which takes a third scan to hash the other texts.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    unique_df, decisions = _resolve_duplicates(texts, prefix_chars, with_digests)
    singleton_columns = {
        "keep_id": F.col("id"),
        "group_size": F.lit(1),
        "kept": F.lit(True),
    }
    singletons_df = unique_df.withColumns(singleton_columns)
    digest_columns = (
        [F.lower(F.hex("digest")).alias("text_sha256")] if with_digests else []
    )
    result_df = decisions.select(*singletons_df.columns).union(singletons_df)
    return result_df.select(
        F.col("id").alias(id_column), *singleton_columns, *digest_columns
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return one unchanged copy of each row kept by :func:`find_exact_duplicates`."""
    _, decisions = _resolve_duplicates(
        select_id_and_text(docs, id_column, text_column), prefix_chars
    )
    return filter_by_decisions(docs, decisions, id_column, text_column)
