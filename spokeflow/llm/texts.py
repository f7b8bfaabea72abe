"""Helpers for processing Arrow text batches in tasks: chunking, byte access and tokenisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 1024
# Maps every ASCII byte except lowercase letters to a space.
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).islower() else 32 for code in range(256)
)


def text_or_empty(column: str) -> Column:
    """Sanitise a text column for all operators: null becomes empty, invalid UTF-8 U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at two chunks, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch. The setting
    must remain in place because Spark reads it only when the caller executes the query.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 2 * CHUNK_BYTES)


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``CHUNK_BYTES`` to bound task memory. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_texts(
    text: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Transform a non-null text column chunk by chunk, calling ``make_transform`` once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from (transform(batch[chunk]) for chunk in chunks(batch))
        # Release memory, since the idle Python worker stays alive alongside other stages' workers.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` text boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters and combining marks with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    data, offsets = to_bytes(lowercased)
    return from_bytes(data.tobytes().translate(_LETTERS_ONLY_TABLE), offsets)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` into a ``vocabulary``, and word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise texts on ASCII whitespace."""
        word_lists = split_words(texts)
        words = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(words.dictionary, words.indices.to_numpy(), counts)


def counts_to_text_indices(counts: np.ndarray) -> np.ndarray:
    """Expand per-text item counts into the text index of each item in the flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, code) pairs. Both values must fit in 31 bits."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
