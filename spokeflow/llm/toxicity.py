"""A toxicity classifier trained by weak supervision.

1. Labeling functions (lexicons and regex patterns) vote on every document. If manual labels are
   provided, extra lexicons are mined from the toxic documents, extending coverage to any language.
2. A generative label model estimates the accuracies and dependencies of the labeling functions
   from vote pattern counts, and assigns each pattern a probability of being toxic.
3. Logistic regression on word features is trained on those probabilities. Unlike the votes, it
   weights individual terms and their density, and learns terms that no labeling function covers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.documents import select_id_and_text, sample_by_label
from spokeflow.llm.label_model import LabelModel, unpack_votes
from spokeflow.llm.texts import map_texts, text_or_empty
from spokeflow.llm.voters import (
    TERMS_TYPE,
    LabelingFunctions,
    list_terms,
    get_broader_stems,
)
from spokeflow.session import checkpoint, checkpoint_with_metrics, checkpoint_to_parquet

ROWS_PER_LABEL = 2000
MAX_TERMS = 400

_CANDIDATES_PER_TERM = 10
# Minimum ratio of a term's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 5
# About one term in 100,000 reaches this log-likelihood ratio by chance.
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_REDUNDANT_STEM_FRACTION = 0.8
_REGULARISATION = 1e-4
_MAX_ITERATIONS = 30
_TRAINING_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    def score(self, text_column: str = "text") -> Column:
        """Return each full text's toxicity probability. Null and empty score like clean text."""
        return map_texts(text_or_empty(text_column), lambda: self._score, "double")

    def voter_report(self) -> list[dict]:
        """Return each labeling function's estimated accuracy and its parent in the label model."""
        names = self.voters.names()
        model = self.label_model
        parents = [None, *(names[parent] for parent in model.parents[1:])]
        return [
            {"voter": name, "accuracy": accuracy, "depends_on": parent}
            for name, accuracy, parent in zip(names, model.accuracies.tolist(), parents)
        ]

    def _score(self, texts: pa.Array) -> pa.Array:
        logits = (self.voters.features(self.terms, texts) * self.weights).sum(
            axis=1
        ) + self.intercept
        return pa.array(0.5 + 0.5 * np.tanh(logits / 2))


def _log_likelihood_ratio(
    toxic_count, clean_count, toxic_total: float, clean_total: float, log
):
    """Compute the log-likelihood ratio of a term's association with either class."""
    pooled_rate = (toxic_count + clean_count) / (toxic_total + clean_total)
    return sum(
        observed * log((observed + 1e-9) / (pooled_rate * total + 1e-9))
        for observed, total in ((toxic_count, toxic_total), (clean_count, clean_total))
    )


def _is_toxic_indicator(
    toxic_count, clean_count, toxic_total: float, clean_total: float
):
    """Check whether a term's lift in toxic over clean texts is at least ``_MIN_LIFT``."""
    return toxic_count * clean_total >= _MIN_LIFT * clean_count * toxic_total


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems whose ``matches`` in toxic texts nearly all come from one more specific term.

    If ``pathetic`` is its only match in the sample, ``path*`` looks equally discriminative, but
    would cause false positives on "path" elsewhere. A stem that matches many abusive words is
    kept, even if one of them appears in every text it matches.
    """
    match_counts = dict(
        zip(candidates["term"].to_pylist(), candidates["matches"].to_pylist())
    )
    redundant = {
        stem
        for term in match_counts
        for stem in get_broader_stems(term) & match_counts.keys()
        if match_counts[term] >= _REDUNDANT_STEM_FRACTION * match_counts[stem]
    }
    return candidates.filter(
        pa.array([term not in redundant for term in match_counts], pa.bool_())
    )


def _find_discriminative_terms(
    sample: DataFrame, limit: int
) -> tuple[pa.Table, int, int]:
    """Return the terms most associated with toxicity, and the toxic and clean text counts.

    Each term has ``evidence`` (log-likelihood ratio), ``places`` (indices of its toxic texts),
    ``matches`` (distinct matching words, summed over those texts) and ``clean`` (clean text count).
    Near-duplicates count once; otherwise every rare word in a heavily duplicated text would look
    discriminative.
    """
    with_terms = sample.withColumn(
        "found", map_texts(F.col("text"), lambda: list_terms, TERMS_TYPE)
    )
    first = F.min(F.struct("place", "found.terms")).alias("first")
    deduped = (
        with_terms.groupBy("label", "found.family")
        .agg(first)
        .select("label", "first.*")
    )
    deduped, totals = checkpoint_with_metrics(
        deduped, toxic=F.count_if("label"), all=F.count("*")
    )
    toxic_total = totals["toxic"]
    clean_total = max(totals["all"] - totals["toxic"], 1)
    term_counts = (
        deduped.select("label", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    top_terms = (
        term_counts.filter(
            (toxic > 1) & _is_toxic_indicator(toxic, clean, toxic_total, clean_total)
        )
        .withColumn(
            "evidence",
            _log_likelihood_ratio(toxic, clean, toxic_total, clean_total, F.log),
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
    )
    toxic_postings = deduped.filter("label").select(
        "place", F.explode("terms").alias("term")
    )
    inverted_index = (
        toxic_postings.join(F.broadcast(top_terms), "term")
        .groupBy("term", "clean", "evidence")
        .agg(
            F.sort_array(F.collect_set("place")).alias("places"),
            F.count("*").alias("matches"),
        )
    )
    # Break ties in favour of the most specific term.
    sort_keys = [
        F.desc("evidence"),
        F.col("term").endswith("*"),
        -F.length("term"),
        "term",
    ]
    candidates = inverted_index.orderBy(*sort_keys).limit(limit).toArrow()
    return _drop_redundant_stems(candidates), toxic_total, clean_total


def _mine_lexicon(labelled_df: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Greedily select terms that cover the texts labelled toxic.

    A text containing n selected terms has weight 1 / (n + 1). This lowers the score of terms that
    merely co-occur with abusive ones, and favours abusive terms from underrepresented languages.
    """
    candidates, toxic_total, clean_total = _find_discriminative_terms(
        labelled_df, max_terms * _CANDIDATES_PER_TERM
    )
    terms = candidates["term"].to_pylist()
    clean_counts = candidates["clean"].to_numpy()
    postings = candidates["places"].combine_chunks()
    text_indices = postings.flatten().to_numpy()
    term_indices = postings.value_parent_indices().to_numpy()
    weights = np.ones(text_indices.max(initial=0) + 1)
    is_eligible = np.ones(len(terms), bool)
    selected = []
    while is_eligible.any() and len(selected) < max_terms:
        toxic_counts = np.bincount(term_indices, weights[text_indices], len(terms))
        remaining_weight = toxic_total - (1 - weights).sum()
        scores = _log_likelihood_ratio(
            toxic_counts, clean_counts, remaining_weight, clean_total, np.log
        )
        scores *= is_eligible & _is_toxic_indicator(
            toxic_counts, clean_counts, remaining_weight, clean_total
        )
        best_index = scores.argmax()
        if scores[best_index] < _MIN_LOG_LIKELIHOOD_RATIO:
            break
        selected.append(terms[best_index])
        covered_indices = text_indices[term_indices == best_index]
        weights[covered_indices] /= 1 + weights[covered_indices]
        is_eligible[best_index] = False
        if terms[best_index].endswith("*"):
            is_eligible &= [
                not term.startswith(terms[best_index][:-1]) for term in terms
            ]
    return tuple(selected)


def _fit_label_model(
    votes_df: DataFrame, labelled_df: DataFrame, label_counts: dict, voters: int
) -> tuple[LabelModel, pa.Table]:
    """Fit the label model and return it with a lookup table of at most 2**voters rows.

    The table maps each ``votes`` pattern to its posterior toxicity probability (``chance``).
    """
    pattern_counts = dict(votes_df.groupBy("votes").count().collect())
    patterns = np.array(sorted(pattern_counts), np.int32)
    labelled = np.zeros((len(patterns), 2))
    for pattern, label, count in (
        labelled_df.groupBy("votes", "label").count().collect()
    ):
        labelled[np.searchsorted(patterns, pattern), int(label)] = count
    # The sample is class-balanced, so rescale its counts to each label's full total.
    labelled *= [label_counts.get(label, 0) for label in (False, True)] / labelled.sum(
        0
    ).clip(1)
    unlabelled = np.array(
        [pattern_counts[pattern] for pattern in patterns]
    ) - labelled.sum(axis=1)
    votes = unpack_votes(patterns, voters)
    model = LabelModel.fit(votes, unlabelled.clip(0), labelled)
    return model, pa.table({"votes": patterns, "chance": model.posterior(votes)})


def _build_feature_lists(
    voters: LabelingFunctions, terms: tuple[str, ...], texts: pa.Array
) -> pa.Array:
    features = voters.features(terms, texts)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * features.shape[1], features.ravel()
    )


def _fit_classifier(
    examples: DataFrame, label_counts: dict
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels, using ``chance`` as the toxicity probability."""
    examples, sample_counts = checkpoint_with_metrics(
        examples, toxic=F.count_if("label"), all=F.count("*")
    )
    toxic_total = label_counts.get(True, 0)
    clean_total = label_counts.get(False, 0)
    if not 0 < sample_counts["toxic"] < sample_counts["all"]:
        return np.zeros(1), math.log((toxic_total + 0.5) / (clean_total + 1))
    class_weight = F.when(
        F.col("label"), toxic_total / sample_counts["toxic"]
    ).otherwise(clean_total / (sample_counts["all"] - sample_counts["toxic"]))
    p_toxic = F.col("chance")
    weighted_labels = F.stack(
        F.lit(2),
        F.lit(1.0),
        class_weight * p_toxic,
        F.lit(0.0),
        class_weight * (1 - p_toxic),
    )
    training_df = examples.coalesce(
        math.ceil(sample_counts["all"] / _TRAINING_ROWS_PER_TASK)
    ).select(
        array_to_vector(F.col("features")).alias("features"),
        weighted_labels.alias("label", "weight"),
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARISATION,
        maxIter=_MAX_ITERATIONS,
        standardization=False,
    ).fit(training_df)
    return model.coefficients.toArray(), model.intercept


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rows_per_label: int = ROWS_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model from the votes on all ``docs`` and optional ``labels`` (1 toxic, 0 clean).

    The label model is fitted on every document. Lexicon mining samples at most ``rows_per_label``
    full documents per manual label, and the regression as many per predicted label; each keeps at
    most ``max_terms`` terms. Null labels and labels with null ids are ignored. If the votes put all
    documents in one class, or there are no documents, every text scores the smoothed class prior.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    if labels is None:
        labels = docs.select(id_column, F.lit(0).alias(label_column)).limit(0)
    label = F.col(label_column).cast("int")
    manual_labels = labels.filter(label.isin(0, 1)).select(id_column, label == 1)
    labelled_df, manual_counts = sample_by_label(texts, manual_labels, rows_per_label)
    labelled_df = checkpoint(labelled_df)

    voters = LabelingFunctions(_mine_lexicon(labelled_df, max_terms))
    votes = map_texts(F.col("text"), lambda: voters.vote, "int").alias("votes")
    votes_df = checkpoint_to_parquet(texts.select("id", votes))
    label_model, posteriors = _fit_label_model(
        votes_df, labelled_df.select("label", votes), manual_counts, len(voters.names())
    )

    posteriors = F.broadcast(docs.sparkSession.createDataFrame(posteriors))
    predicted_labels = votes_df.join(posteriors, "votes").select(
        "id", F.col("chance") >= 0.5
    )
    sample, predicted_counts = sample_by_label(texts, predicted_labels, rows_per_label)
    sample = checkpoint(sample.select("*", votes).join(posteriors, "votes"))
    candidates = _find_discriminative_terms(sample, max_terms)[0].to_pylist()
    terms = tuple(
        row["term"]
        for row in candidates
        if row["evidence"] >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    featurise = partial(_build_feature_lists, voters, terms)
    features = map_texts(F.col("text"), lambda: featurise, "array<double>").alias(
        "features"
    )
    weights, intercept = _fit_classifier(
        sample.select("label", "chance", features), predicted_counts
    )
    return ToxicityModel(voters, label_model, terms, weights, intercept)
