"""A compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad text. The main feature is the
*compression gain*: the compressed size with the bad dictionary minus the size with the good one,
per byte of text. Logistic calibration converts it to the probability of good quality. Highly
repetitive text compresses to almost nothing with either dictionary, so the compression ratio is
included as a second feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.compression import BlockCompressor
from spokeflow.llm.documents import (
    collect_by_label,
    select_id_and_text,
    sample_by_label,
)
from spokeflow.llm.texts import map_texts, text_or_empty

ROWS_PER_LABEL = 3000
EXCERPT_CHARS = 2048
DICTIONARY_BYTES = 64 * 1024

_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 256
_FOLDS = 3
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 20
# Added to the text length so that a one-byte difference has little effect on short texts.
_SMOOTHING_BYTES = 64


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, list(samples), k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on: fall back to using them as a raw-content dictionary.
        return b"".join(samples)


def _train_dictionary_pair(
    good: Sequence[bytes], bad: Sequence[bytes], size: int
) -> tuple[bytes, bytes]:
    """Train both dictionaries with the same target size to avoid bias towards the larger one."""
    min_class_bytes = min(sum(map(len, good)), sum(map(len, bad)))
    size = min(size, max(min_class_bytes // _SAMPLE_BYTES_PER_DICTIONARY_BYTE, 1024))
    return _train_dictionary(good, size), _train_dictionary(bad, size)


def _compute_features(
    compressor: BlockCompressor, texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's compression gain, good-dictionary compression ratio and intercept term."""
    good_sizes, bad_sizes = compressor.sizes(texts).T
    lengths = np.array([len(text) for text in texts], float)
    gain = (bad_sizes - good_sizes) / (lengths + _SMOOTHING_BYTES)
    return np.column_stack(
        [gain, good_sizes / np.maximum(lengths, 1), np.ones(len(texts))]
    )


def _predict_probability(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * weights).sum(axis=1) / 2)


def _calibrate(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, using Platt's smoothed targets."""
    features = np.vstack([good, bad])
    counts = [len(good), len(bad)]
    targets = np.repeat([1 - 1 / (len(good) + 2), 1 / (len(bad) + 2)], counts)
    weights = np.zeros(features.shape[1])
    ridge = 1e-4 * np.eye(features.shape[1])
    for _ in range(50):
        probs = _predict_probability(features, weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge @ weights
        )
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: the (good, bad) compression dictionaries and calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, text_column: str = "text") -> Column:
        """Return the probability of good quality, computed over the full text.

        Null is treated as empty text, which scores like highly repetitive text.
        """
        return map_texts(text_or_empty(text_column), self._scorer, "double")

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        compressor = BlockCompressor(
            self.dictionaries, _COMPRESSION_LEVEL, _BLOCK_BYTES
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _compute_features(
                compressor, texts.cast(pa.large_binary()).to_pylist()
            )
            return pa.array(_predict_probability(features, self.weights))

        return score_batch


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rows_per_label: int = ROWS_PER_LABEL,
    excerpt_chars: int = EXCERPT_CHARS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit a quality model using only the documents that ``labels`` marks 1 (good) or 0 (bad).

    Training uses ``excerpt_chars`` characters from each of at most ``rows_per_label`` documents per
    class, counting duplicates once. Calibration uses out-of-fold features and estimates the class
    prior from all labels. If either class has no examples, the model scores every text with the
    smoothed prior, which is 0.5 when there are no labels.
    """
    label = F.col(label_column).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(id_column, label)
    texts = select_id_and_text(docs, id_column, text_column)
    sample, counts = sample_by_label(texts, valid_labels, rows_per_label, excerpt_chars)
    excerpts = collect_by_label(sample)
    good, bad = (
        [text.encode() for text in excerpts.get(class_id, [])] for class_id in (1, 0)
    )
    prior_logit = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if not good or not bad:
        return QualityModel((b"", b""), (0.0, 0.0, prior_logit))
    return _fit(good, bad, prior_logit, dictionary_bytes)


def _fit(
    good: list[bytes], bad: list[bytes], prior_logit: float, dictionary_bytes: int
) -> QualityModel:
    fold_features = []
    for fold in range(_FOLDS):
        train = (
            [t for i, t in enumerate(texts) if i % _FOLDS != fold]
            for texts in (good, bad)
        )
        compressor = BlockCompressor(
            _train_dictionary_pair(*train, dictionary_bytes),
            _COMPRESSION_LEVEL,
            _BLOCK_BYTES,
        )
        fold_features.append(
            [
                _compute_features(compressor, texts[fold::_FOLDS])
                for texts in (good, bad)
            ]
        )
    weights = _calibrate(*map(np.vstack, zip(*fold_features)))
    weights[-1] += prior_logit - np.log((len(good) + 1) / (len(bad) + 1))
    return QualityModel(
        _train_dictionary_pair(good, bad, dictionary_bytes), tuple(weights)
    )
