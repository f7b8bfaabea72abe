"""Executor-side word shingling, fast similarity sketching and exact Jaccard comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spokeflow.llm.texts import TokenizedTexts, distinct_pairs, counts_to_text_indices

SKETCH_TYPE = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
MAX_SKETCH_SIZE = 192

# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 44


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(_FIRST_FACTOR)
    values = (values ^ values >> 27) * np.uint64(_SECOND_FACTOR)
    return values ^ values >> 31


def _hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Combine the values along axis 0 into one hash per column."""
    hashes = np.zeros(matrix.shape[1:], np.uint64)
    for row in matrix:
        hashes = _mix(hashes + row)
    return hashes


def _build_shingles(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word codes with one column per shingle, and the shingle count per text.

    A non-empty text with fewer than ``size`` words is padded with code -1 to form one shingle.
    """
    padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    codes = np.insert(words.codes, np.repeat(np.cumsum(words.counts), padding), -1)
    counts = np.maximum(words.counts + padding - size + 1, 0)
    offsets = (size - 1) * (np.cumsum(counts > 0) - 1)
    starts = np.arange(counts.sum()) + np.repeat(offsets, counts)
    return np.stack([codes[starts + position] for position in range(size)]), counts


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the hash count per text."""
    words = TokenizedTexts.of(texts)
    word_bytes = [
        *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    shingles, counts = _build_shingles(words, size)
    hashes = _hash_columns(word_hashes[shingles])
    text_indices = counts_to_text_indices(counts)
    for start, stop in pairwise([0, *np.cumsum(counts).tolist()]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(counts))


def compute_similarity_sketches(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` bins for each set, one row per set.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

    Implements fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes
    every element to one bin, which keeps the minimum value from the earliest round. A sketch is
    complete once all its bins are filled, which takes one round for a large set. From round
    ``size`` onwards, bins are assigned sequentially, so even a singleton set fills them all. The
    estimate concentrates at least as well as with ``size`` independent MinHashes, at a fraction of
    the hashing cost.
    """
    sketches = np.full((len(counts), size), _EMPTY, np.uint64)
    text_indices = counts_to_text_indices(counts)
    incomplete = counts > 0
    for round_index in range(2 * size):
        if not len(hashes):
            break
        mixed = _mix(hashes + np.uint64((round_index + 1) * _STEP % 2**64))
        bins = (
            ((mixed >> 32) * size >> 32).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = mixed & (2**_VALUE_BITS - 1) | round_index << _VALUE_BITS
        np.minimum.at(sketches.reshape(-1), text_indices * size + bins, values)
        incomplete[incomplete] = sketches[incomplete].max(axis=1) == _EMPTY
        is_active = incomplete[text_indices]
        hashes = hashes[is_active]
        text_indices = text_indices[is_active]
    return sketches


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and false-negative bound for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each is represented by its set of
    ``shingle_words``-word shingles, or by a single shingle if it has fewer words. Two texts are
    near duplicates if their sets have a Jaccard similarity of at least ``threshold``. A pair
    exactly at the threshold is missed with probability at most ``miss_chance``; more similar pairs
    are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    def reached(self, intersection, union):
        """Test ``intersection / union >= threshold`` in exact arithmetic, on arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator

    def banding(self) -> tuple[int, int]:
        """Return the LSH banding as (number of bands, bins per band).

        Chooses the longest bands that satisfy ``miss_chance`` within ``MAX_SKETCH_SIZE`` bins.
        """

        def required_bands(band_size: int) -> int:
            if self.threshold == 1:
                return 1
            return math.ceil(
                math.log(self.miss_chance) / math.log1p(-(self.threshold**band_size))
            )

        band_size = 1
        while required_bands(band_size + 1) * (band_size + 1) <= MAX_SKETCH_SIZE:
            band_size += 1
        return required_bands(band_size), band_size

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply :func:`hash_shingles` to the ASCII-lowercased texts."""
        return hash_shingles(pc.ascii_lower(texts), self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, 128-bit set fingerprint and LSH bucket per band."""
        n_bands, band_size = self.banding()
        hashes, counts = self.hashes(texts)
        sketches = compute_similarity_sketches(hashes, counts, n_bands * band_size)
        buckets = _hash_columns(sketches.reshape(-1, band_size).T).view(np.int64)
        fingerprints = map(
            xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(counts)[:-1])
        )
        columns = {
            "n_shingles": pa.array(counts),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * n_bands, buckets
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def link(self, block: pa.Table) -> pa.Table:
        """Return (a, b) edges spanning the near-duplicate components of a block of (id, text) rows.

        There are fewer edges than rows, but they give the same connected components as the full
        set of near-duplicate pairs.

        Shingles are compared directly, not by hash. Each set is stored as its symmetric difference
        from the block's majority shingles, which is small for near duplicates. Differences unique
        to one set are only counted.
        """
        text_indices, shingles = self._numbered_shingles(block["text"].combine_chunks())
        n_rows = block.num_rows
        doc_freq = np.bincount(shingles)
        set_sizes = np.bincount(text_indices, minlength=n_rows)
        majority = np.flatnonzero(2 * doc_freq > n_rows)
        is_majority = 2 * doc_freq[shingles] > n_rows
        is_missing = np.ones((n_rows, len(majority)), bool)
        is_missing[
            text_indices[is_majority], np.searchsorted(majority, shingles[is_majority])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        text_indices = np.concatenate([text_indices[~is_majority], missing_rows])
        shingles = np.concatenate([shingles[~is_majority], majority[missing_cols]])
        diff_sizes = np.bincount(text_indices, minlength=n_rows)
        is_shared = np.bincount(shingles)[shingles] > 1
        text_indices = text_indices[is_shared]
        shingles = shingles[is_shared]

        labels = np.arange(n_rows)
        marked_by = np.full(len(doc_freq), -1)
        for row in range(n_rows - 1):
            marked_by[shingles[text_indices == row]] = row
            shared_diffs = np.bincount(
                text_indices[marked_by[shingles] == row], minlength=n_rows
            )
            symmetric_diff = diff_sizes + diff_sizes[row] - 2 * shared_diffs
            intersection = (set_sizes + set_sizes[row] - symmetric_diff) // 2
            to_merge = np.arange(n_rows) == labels[row]
            to_merge[
                labels[self.reached(intersection, intersection + symmetric_diff)]
            ] = True
            labels[to_merge[labels]] = to_merge.argmax()
        non_roots = np.flatnonzero(labels != np.arange(n_rows))
        return pa.table(
            {"a": block["id"].take(labels[non_roots]), "b": block["id"].take(non_roots)}
        )

    def _numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs. Shingle ids are collision-free."""
        shingles, counts = _build_shingles(
            TokenizedTexts.of(pc.ascii_lower(texts)), self.shingle_words
        )
        packed = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(shingles.itemsize * self.shingle_words),
            shingles.shape[1],
            [None, pa.py_buffer(shingles.T.tobytes())],
        )
        return distinct_pairs(
            counts_to_text_indices(counts),
            packed.dictionary_encode().indices.to_numpy(),
        )
