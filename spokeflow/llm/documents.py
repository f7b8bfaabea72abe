"""DataFrame helpers shared by the operators: key filtering, sampling and row removal."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import Lookup
from spokeflow.functions.ranking import top_rows_per_group
from spokeflow.llm.texts import text_or_empty
from spokeflow.session import checkpoint

FILTER_WORDS = 2**21
MAX_LABELS = 256
_DRAWS = 2**48


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only (id, text), so input columns cannot collide with an operator's own columns."""
    return docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )


def text_version_hash(text: Column | str = "text") -> Column:
    """Return a content hash that distinguishes rows with the same id but different text."""
    return F.xxhash64(text).alias("version")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # translate() is much slower than lower(), so use it only for non-ASCII text.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def deterministic_rand(key: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) for each key value."""
    return F.pmod(F.xxhash64(key), F.lit(_DRAWS)) / _DRAWS


class KeyFilter:
    """A single-hash Bloom filter that excludes non-matching keys without a shuffle.

    The bitmap has at most ``FILTER_WORDS`` 64-bit words regardless of the number of keys, so it can
    always be broadcast. Adding keys only increases the false positive rate.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.columns
        word, bit = self._slot(keys, self._keys)
        self._words = checkpoint(
            keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
        )

    def possible(self, df: DataFrame, *on: str) -> DataFrame:
        """Return all rows whose key is in the filter, possibly with some false positives.

        ``on`` names the key columns of ``df`` and defaults to the filter's own key columns.
        """
        return self._join(df, on, "left_semi")

    def impossible(self, df: DataFrame, *on: str) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of :meth:`possible`."""
        return self._join(df, on, "left_anti")

    def _join(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        word, bit = self._slot(df, on or self._keys)
        words = F.broadcast(self._words)
        return df.join(
            words, (word == words["word"]) & (bit.bitwiseAND(words["bits"]) != 0), how
        )

    @staticmethod
    def _slot(df: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*(df[key] for key in keys))
        bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        return F.pmod(key_hash, F.lit(FILTER_WORDS)), bit


def split_for_lookup(
    df: DataFrame, on: str, lookup: Lookup, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the lookup's ``key`` and rows that definitely do not.

    Joining to a table too large to broadcast would shuffle every text. A second scan is cheaper
    and avoids shuffling nearly all unmatched rows.
    """
    if lookup.is_broadcast:
        return df, df.filter(F.lit(False))
    key_filter = KeyFilter(lookup.table.select(key))
    return key_filter.possible(df, on), key_filter.impossible(df, on)


def sample_by_label(
    texts: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    excerpt_chars: int | None = None,
) -> tuple[DataFrame, dict]:
    """Return a deterministic stratified training sample and the row count per label in ``labels``.

    ``texts`` has (id, text), and ``labels`` has an id and a label column; its rows with nulls are
    ignored. The sample has (label, place, text) for at most ``rows_per_label`` documents per label.
    Raises ``ValueError`` if there are more than ``MAX_LABELS`` labels. Ids are sampled first and
    broadcast to avoid shuffling the corpus. If ``excerpt_chars`` is set, each text is replaced by
    an excerpt starting at a pseudo-random offset.
    """
    labels = labels.toDF("id", "label").dropna()
    counts = dict(labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    if counts:
        totals = F.create_map(*map(F.lit, chain.from_iterable(counts.items())))
        labels = labels.filter(
            deterministic_rand("id") * totals[F.col("label")] < rows_per_label
        )
    order_by = [deterministic_rand("id"), F.col("id")]
    sampled_ids = top_rows_per_group(
        labels.distinct(), "label", order_by, rows_per_label, "place"
    )
    text = F.col("text")
    if excerpt_chars:
        max_offset = F.greatest(F.length(text) - excerpt_chars, F.lit(0))
        text = F.substr(
            text,
            (deterministic_rand(text) * max_offset).cast("int") + 1,
            F.lit(excerpt_chars),
        )
    sample = texts.join(F.broadcast(sampled_ids), "id")
    return sample.groupBy("label", "place").agg(F.min(text).alias("text")), counts


def collect_by_label(sample: DataFrame) -> dict[object, list[str]]:
    """Collect the distinct texts per label from :func:`sample_by_label`, in sample order."""
    texts = {}
    for label, _, text in sorted(sample.collect()):
        texts.setdefault(label, {})[text] = None
    return {label: list(distinct_texts) for label, distinct_texts in texts.items()}


def filter_by_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Remove the rows of ``docs`` that ``decisions`` (id, version, kept) marks as not kept.

    Rows without a decision are retained. A kept row with multiple decisions is deduplicated.
    """
    counts = decisions.groupBy("id", "version", "kept").count()
    changes = Lookup(
        counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count"), "id"
    )
    candidates, unmatched = split_for_lookup(docs, id_column, changes, "id")
    version = text_version_hash(text_or_empty(text_column))

    def join_candidates(df: DataFrame, how: str) -> DataFrame:
        keys = df.select("id", "version").hint(
            "broadcast" if changes.is_broadcast else "merge"
        )
        condition = candidates[id_column].eqNullSafe(keys["id"]) & (
            version == keys["version"]
        )
        return candidates.join(keys, condition, how)

    unchanged = join_candidates(changes.table, "left_anti").union(unmatched)
    duplicates = changes.table.filter("kept")
    if duplicates.isEmpty():
        return unchanged
    return unchanged.union(
        join_candidates(duplicates, "left_semi").dropDuplicates(
            [id_column, text_column]
        )
    )
