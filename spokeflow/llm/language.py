"""Compression-based language identification.

Each language has a compression dictionary of raw text in that language. A text is assigned the
language whose dictionary compresses it best, and is rejected if the runner-up is too close. Texts
are normalized to lowercase words so that markup, numbers and casing do not bias the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.compression import BlockCompressor
from spokeflow.llm.documents import (
    collect_by_label,
    select_id_and_text,
    sample_by_label,
)
from spokeflow.llm.texts import normalize_letters, map_texts, text_or_empty, split_words

UNDETERMINED = "und"
MIN_MARGIN = 0.01
ROWS_PER_LANGUAGE = 250
EXCERPT_CHARS = 1024
DICTIONARY_BYTES = 64 * 1024

_COMPRESSION_LEVEL = 5
_BLOCK_BYTES = 2048
_MIN_DICTIONARY_BYTES = 4096


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text's normalized words as bytes, separated and surrounded by single spaces."""
    words = split_words(normalize_letters(texts))
    joined = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(
        pa.large_binary()
    )
    return [b" %b " % text if text else b"" for text in joined.to_pylist()]


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content compression dictionary per language, ordered from most to least common."""

    dictionaries: dict[str, bytes]

    def identify(
        self, text_column: str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Classify each full text, returning a struct of ``language``, ``margin`` and ``rejected``.

        The margin (0 to 1) is the reduction in compressed size relative to the runner-up; texts
        below ``min_margin`` are rejected. Ties go to the more common language, and single-language
        models report a margin of 1. If the text is null or has no letters, or the model has no
        languages, the result is ``und`` with a margin of 0, and the text is rejected.
        """
        return map_texts(
            text_or_empty(text_column),
            lambda: self._identifier(min_margin),
            "language string, margin double, rejected boolean",
        )

    def _identifier(self, min_margin: float) -> Callable[[pa.Array], pa.Array]:
        compressor = BlockCompressor(
            list(self.dictionaries.values()), _COMPRESSION_LEVEL, _BLOCK_BYTES
        )
        languages = np.array([*self.dictionaries, UNDETERMINED], object)

        def identify_batch(texts: pa.Array) -> pa.Array:
            is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            is_identifiable &= bool(self.dictionaries)
            best_indices, margins = 0, 1.0
            if len(self.dictionaries) > 1:
                sizes = compressor.sizes(_normalize_texts(texts))
                best, second_best = np.sort(sizes).T[:2]
                best_indices = sizes.argmin(axis=1)
                margins = (second_best - best) / np.maximum(second_best, 1)
            columns = {
                "language": pa.array(
                    languages[np.where(is_identifiable, best_indices, -1)], pa.string()
                ),
                "margin": np.where(is_identifiable, margins, 0.0),
                "rejected": ~is_identifiable | (margins < min_margin),
            }
            return pa.record_batch(columns).to_struct_array()

        return identify_batch


def fit_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> LanguageModel:
    """Build compression dictionaries from the documents with a non-null id and language.

    Samples ``excerpt_chars`` characters from at most ``rows_per_language`` documents per language,
    counting duplicates once. Languages with no letters in their sample are skipped. A larger
    dictionary would bias the result, so all are truncated to the smallest, but not below 4 kB.
    """
    labels = docs.select(id_column, F.col(language_column).cast("string"))
    texts = select_id_and_text(docs, id_column, text_column)
    sample, doc_counts = sample_by_label(
        texts, labels, rows_per_language, excerpt_chars
    )
    corpora = {
        language: b"".join(_normalize_texts(pa.array(excerpts)))
        for language, excerpts in collect_by_label(sample).items()
    }
    languages = sorted(filter(corpora.get, corpora), key=doc_counts.get, reverse=True)
    min_corpus_size = min((len(corpora[language]) for language in languages), default=0)
    size_limit = min(dictionary_bytes, max(min_corpus_size, _MIN_DICTIONARY_BYTES))
    return LanguageModel(
        {language: corpora[language][:size_limit] for language in languages}
    )
