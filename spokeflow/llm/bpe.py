"""Byte-level BPE tokenization as a tree reduction.

Encodings form a monoid: :meth:`TreeTokenizer.join` merges the token ids of two adjacent texts into
those of their concatenation. Each text is recursively halved into short leaves, whose ids are then
merged bottom-up. A typical text is processed within a single task. A very long text is split into
segments that are encoded across the cluster, and only the final merges run in one task. The result
is always identical to encoding the whole text at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.documents import select_id_and_text
from spokeflow.llm.texts import map_texts
from spokeflow.llm.vocabulary import Encoder, Vocabulary
from spokeflow.session import checkpoint_with_metrics, checkpoint_to_parquet

LEAF_CHARS = 4096
SEGMENT_CHARS = 1024 * 1024

_INITIAL_REACH = 4
_RUN_CHARS = 3
_DECODED_LEAF_IDS = 4096
_DECODED_ROWS = 256


def _classify_char(character: str) -> str:
    """Classify a character for pre-tokenization: letter, number, space, other or unassigned."""
    category = unicodedata.category(character)
    if category[0] in "LN":
        return category[0]
    if character.isspace() and not "\x1c" <= character <= "\x1f":
        return " "
    return "?" if category == "Cn" else "."


def _to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, parts)]), np.concatenate(parts)
    )


class TreeTokenizer:
    """BPE encoder and decoder used within a single task."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS):
        self._leaves = Encoder(vocabulary)
        self._leaf_chars = leaf_chars

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding all of their leaves in one batch."""
        trees = [list(self._halve(text)) for text in texts.to_pylist()]
        leaves = iter(
            self._leaves.encode_all(pa.array(chain(*trees), pa.large_string()))
        )
        return _to_list_array(
            [self.join_all(list(islice(leaves, len(tree)))) for tree in trees]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, recursively splitting long inputs in half."""
        if len(ids) <= _DECODED_LEAF_IDS:
            return self._leaves.decode(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def join_all(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of one or more consecutive texts with a balanced tree reduction."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation.

        A window of tokens around the boundary is re-encoded, doubling in size until its outermost
        tokens are unchanged. The tokens outside it are then also correct. The window ends at safe
        split points, so pre-tokenization beyond it is unaffected. Within a pre-token, a sequence
        is the correct encoding if and only if each adjacent token pair is the encoding of its own
        bytes, and every adjacent pair in the result comes from one of three correct encodings:
        ``left``, ``right`` or the window.
        """
        radius = _INITIAL_REACH
        while True:
            start = self._first_firm_edge(left, range(len(left) - radius, 0, -1), 0)
            stop = self._first_firm_edge(right, range(radius, len(right)), len(right))
            old = np.concatenate([left[start:], right[:stop]])
            new = self._leaves.encode(self._leaves.decode(old).decode())
            if (start == 0 or new[0] == old[0]) and (
                stop == len(right) or new[-1] == old[-1]
            ):
                return np.concatenate([left[:start], new, right[stop:]])
            radius *= 2

    def _halve(self, text: str) -> Iterator[str]:
        if len(text) <= self._leaf_chars:
            yield text
        else:
            yield from self._halve(text[: len(text) // 2])
            yield from self._halve(text[len(text) // 2 :])

    def _first_firm_edge(self, ids: np.ndarray, indices: range, default: int) -> int:
        return next((index for index in indices if self._is_firm(ids, index)), default)

    def _is_firm(self, ids: np.ndarray, index: int) -> bool:
        """Return whether splitting before the token at ``index`` preserves pre-token boundaries.

        A split is safe where a pre-token ends regardless of context: after a run of letters or
        numbers, and before whitespace. It is also safe well inside a run of one character class,
        where the pre-token continues and contractions such as ``'ll`` cannot affect it.
        """
        span = 4 * _RUN_CHARS
        following = self._leaves.decode(ids[index : index + span])
        if following[0] & 0xC0 == 0x80:
            return False
        preceding = self._leaves.decode(ids[max(index - span, 0) : index])
        before = "".join(
            map(_classify_char, preceding.decode(errors="ignore")[-_RUN_CHARS:])
        )
        after = "".join(
            map(_classify_char, following.decode(errors="ignore")[:_RUN_CHARS])
        )
        if "?" in before + after:
            return False
        if before[-1] != after[0]:
            return before[-1] in "LN" or after[0] == " "
        return before == after == after[0] * _RUN_CHARS


def _encode_in_segments(
    texts: DataFrame, vocabulary: Vocabulary, leaf_chars: int, segment_chars: int
) -> DataFrame:
    """Encode (key, text) to one (key, ids) row per key, distributing segments across tasks."""

    def merge_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = TreeTokenizer(vocabulary)
        for parts in chain.from_iterable(batches):
            yield _to_list_array(
                [tokenizer.join_all([part.values.to_numpy() for part in parts.values])]
            )

    starts = F.sequence(F.lit(1), F.length("text"), F.lit(segment_chars))
    substrings = F.transform(
        starts, lambda start: F.substr("text", start, F.lit(segment_chars))
    )
    segments = texts.select(
        "key", F.posexplode(substrings).alias("place", "text")
    ).distinct()
    ids = map_texts(
        F.col("text"),
        lambda: TreeTokenizer(vocabulary, leaf_chars).encode,
        "array<int>",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    grouped = (
        segments.withColumn("ids", ids).groupBy("key").agg(ordered_ids.alias("parts"))
    )
    return grouped.select(
        "key", F.arrow_udf(merge_segments, "array<int>")("parts").alias("ids")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_chars: int = LEAF_CHARS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Return each document's id and the token ``ids`` of its full text, without special tokens.

    Null or empty text produces an empty array. Each input row yields one output row, including
    duplicates and rows with a null id. Other columns are ignored. ``leaf_chars`` and
    ``segment_chars`` affect only the shape of the tree, not the result. Only texts that exceed
    ``segment_chars`` are shuffled.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    is_long = F.octet_length("text") > segment_chars
    ids = map_texts(
        F.col("text"),
        lambda: TreeTokenizer(vocabulary, leaf_chars).encode,
        "array<int>",
    )
    encoded = texts.filter(~is_long).select("id", ids.alias("ids"))
    keyed = texts.filter(is_long).withColumn("key", F.sha2("text", 256))
    long_texts, metrics = checkpoint_with_metrics(keyed, texts=F.count("*"))
    if metrics["texts"]:
        ids_by_key = checkpoint_to_parquet(
            _encode_in_segments(long_texts, vocabulary, leaf_chars, segment_chars)
        )
        long_encoded = long_texts.select("id", "key").join(
            ids_by_key.hint("merge"), "key"
        )
        encoded = encoded.union(long_encoded.select("id", "ids"))
    return encoded.toDF(id_column, "ids")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or has a null or unknown id."""

    def decode_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = TreeTokenizer(vocabulary)

        def decode_row(row: pa.ListScalar) -> bytes | None:
            try:
                return tokenizer.decode(row.values.to_numpy()) if row.is_valid else None
            except (KeyError, pa.ArrowInvalid):
                return None

        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                yield pa.array(
                    map(decode_row, batch[start : start + _DECODED_ROWS]), pa.binary()
                )

    token_ids = (F.col(ids) if isinstance(ids, str) else ids).cast("array<int>")
    return F.arrow_udf(decode_lists, "binary")(token_ids)
