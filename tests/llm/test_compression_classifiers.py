import random
import zlib

import numpy as np
import pytest

from spokeflow.llm import queries
from spokeflow.llm.documents import MAX_LABELS, sample_by_label
from spokeflow.llm.language import fit_language_model
from spokeflow.llm.quality import fit_quality_model
from tests.helpers import bag, make_df, records
from tests.llm.corpus import SYLLABLES, documents, generate_text, read_rows


def generate_corrupted_text(rng, num_words):
    """Generate synthetic low-quality text with uppercase words and punctuation noise."""
    uppercase_words = generate_text(rng, num_words).upper().split()
    return " ".join(word + rng.choice(["$$", "!!!", " |"]) for word in uppercase_words)


def apply(spark, column, texts):
    df = documents(spark, enumerate(texts)).select("doc_id", column.alias("result"))
    return [row["result"] for row in sorted(records(df), key=lambda row: row["doc_id"])]


def quality_labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def test_sample_by_label_respects_limits_with_duplicate_ids(spark):
    texts = make_df(
        spark,
        [(n % 500, f"text {n} " * 9) for n in range(3000)],
        "id long, text string",
    )
    labels = make_df(
        spark, [(n % 500, n % 500 < 5) for n in range(1000)], "id long, label boolean"
    )
    sample, counts = sample_by_label(texts, labels, rows_per_label=20, excerpt_chars=7)
    sizes = bag(sample.selectExpr("label", "length(text)"))
    assert counts == {True: 10, False: 990}
    assert sizes.pop((True, 7)) == 5 and 0 < sizes.pop((False, 7)) <= 20 and not sizes


def test_language_model_rejects_too_many_labels(spark):
    rows = [(n, "text", str(n)) for n in range(MAX_LABELS + 1)]
    with pytest.raises(ValueError, match="different labels"):
        fit_language_model(documents(spark, rows, ", lang string"))


def test_quality_model_scores_full_text_of_unseen_documents(spark):
    rng = random.Random(0)
    bad = [generate_corrupted_text(rng, 150) for _ in range(40)] + [
        f"{generate_text(rng, 1)} " * 150 for _ in range(20)
    ]
    rows = list(enumerate(bad + [generate_text(rng, 150) for _ in range(140)] + [None]))
    labels = [(n, int(n >= len(bad))) for n, _ in rows[:-1]] + [
        (200, 0),
        (7, None),
        (None, 1),
    ]
    model = fit_quality_model(
        documents(spark, rows + rows[:9]), quality_labels(spark, labels)
    )
    high_quality = [generate_text(rng, num_words) for num_words in (40, 400, 200_000)]
    low_quality = [
        generate_corrupted_text(rng, 40),
        "kalo " * 500,
        f"{generate_text(rng, 1000)} {generate_corrupted_text(rng, 20_000)}",
        None,
        "",
    ]
    scores = apply(spark, model.score(), high_quality + low_quality)
    assert (
        1 >= min(scores[:3]) > 0.7
        and 0 <= max(scores[3:]) < 0.3
        and scores[-1] == scores[-2]
    )


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_model_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = documents(spark, [(doc_id, "some text") for doc_id, _ in labels])
    model = fit_quality_model(docs, quality_labels(spark, labels))
    assert apply(spark, model.score(), ["any text", None]) == pytest.approx(
        [share, share]
    )


def test_quality_model_fits_with_one_example_per_class(spark):
    docs = documents(spark, [(0, None), (1, "a")])
    labels = quality_labels(spark, [(0, 0), (1, 1)])
    scores = apply(spark, fit_quality_model(docs, labels).score(), ["", "b"])
    assert all(0 <= score <= 1 for score in scores)


def test_quality_query_is_accurate_and_calibrated_on_held_out_rows(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = records(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
    assert (
        np.mean([(row["score"] - labels[row["doc_id"]]) ** 2 for row in eval_rows])
        < 0.03
    )


def test_language_model_identifies_languages_and_rejects_low_margins(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        rows[0],
        (200, None, "aa"),
        (201, "unlabelled", None),
        (202, "123", "digits"),
    ]
    model = fit_language_model(documents(spark, rows, ", lang string"))
    assert list(model.dictionaries) == ["aa", "bb", "cc"]
    texts = [
        generate_text(rng, 4, "bb"),
        generate_corrupted_text(rng, 50),
        f"{generate_text(rng, 2000)} {generate_text(rng, 100_000, 'cc')}",
        "совсем другой алфавит",
        "12 + 3 = 15",
        "",
        None,
    ]
    predictions = apply(spark, model.identify(), texts)
    assert [result["language"] for result in predictions] == [
        "bb",
        "aa",
        "cc",
        "aa",
    ] + ["und"] * 3
    assert [result["rejected"] for result in predictions] == [False] * 3 + [True] * 4
    assert all(0 <= result["margin"] <= 1 for result in predictions)


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0, True)), ([(1, "some words", "aa")], ("aa", 1, False))],
)
def test_language_model_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, ", lang string"))
    predictions = apply(spark, model.identify(), ["a text", None])
    assert [tuple(result.values()) for result in predictions] == [
        expected,
        ("und", 0, True),
    ]


def test_language_query_is_accurate_on_held_out_rows(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = records(queries.predicted_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )
