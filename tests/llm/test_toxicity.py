"""Toxicity classifier tests. The abusive sentences and invented slurs are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import queries
from spokeflow.llm.label_model import LabelModel
from spokeflow.llm.toxicity import fit_toxicity_model
from spokeflow.llm.voters import LabelingFunctions, list_terms
from tests.helpers import bag, make_df, records
from tests.llm.corpus import documents, generate_text, read_rows

INSULTS = "idiot moron loser pathetic worthless scum vermin".split()
INVENTED_SLURS = "zorglu blivvet snarkle grotz fneep dribvo".split()


def generate_toxic_text(rng, num_words, toxic_terms):
    words = generate_text(rng, num_words).split()
    for term in rng.sample(toxic_terms, 3) + rng.choices(
        toxic_terms, k=num_words // 40
    ):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def predict_toxicity(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score() >= 0.5
    )
    return [is_toxic for _, is_toxic in sorted(bag(predictions_df))]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.9, 0.8, 0.7, 0.8, 0.6], [0.02, 0.03, 0.01, 0.02, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((len(patterns), 2)))
    assert model.accuracies == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.02
    )
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.02)
    assert set(model.parents[5:]) <= {4, 5, 6}
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0]])
    )
    assert correlated < 0.2 and independent > 0.9


@pytest.mark.parametrize(
    "text, voters",
    [
        ("A harmless trashcan, in Scunthorpe.", set()),
        ("You are an “IDIOT”", {"insults", "name_calling"}),
        (
            "vile,scum",
            {"contempt", "dehumanising", "built_in_varied", "built_in_dense"},
        ),
        ("I will hurt you. Shut up, sh*t", {"threat", "dismissal", "masked_swearing"}),
        ("Zorglu zorgle " + "calm " * 500, {"mined_0", "mined_varied"}),
    ],
)
def test_text_triggers_expected_labeling_functions(text, voters):
    labeling_fns = LabelingFunctions(mined=("zorg*",))
    vote_mask = labeling_fns.vote(pa.array([text]))[0].as_py()
    assert {
        name for bit, name in enumerate(labeling_fns.names()) if vote_mask >> bit & 1
    } == voters


def test_list_terms_emits_stem_once_per_distinct_word():
    texts = pa.array(["Moron, moron!", "zorga zorge so", ""])
    assert [sorted(row["terms"]) for row in list_terms(texts).to_pylist()] == [
        ["moro*", "moron"],
        ["so", "zorg*", "zorg*", "zorga", "zorge"],
        [],
    ]


def test_trains_classifier_from_labeling_functions_only(spark):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng, 100, INSULTS + INVENTED_SLURS[:1]) for _ in range(80)
    ]
    texts += [generate_text(rng, 100) for _ in range(320)]
    model = fit_toxicity_model(
        documents(spark, [*enumerate(texts), (None, None), (0, texts[0])])
    )
    toxic = [
        generate_toxic_text(rng, 10, INSULTS),
        f"{generate_text(rng, 200_000)} {generate_toxic_text(rng, 100, INSULTS)}",
    ]
    clean = [generate_text(rng, 100), f"{generate_text(rng, 2000)} clown", "", None]
    assert predict_toxicity(spark, model, toxic + clean) == [True] * 2 + [False] * 4
    assert not {"path*", "wort*", "lose*"} & set(model.terms)
    assert INVENTED_SLURS[0] in model.terms
    accuracies = {row["voter"]: row["accuracy"] for row in model.voter_report()}
    assert (
        accuracies["built_in_dense"] > accuracies["dehumanising"] > accuracies["threat"]
    )


def test_learns_out_of_lexicon_terms_from_labels_without_overfitting_to_near_duplicates(
    spark,
):
    rng = random.Random(2)
    clean_text = generate_text(rng, 100, "bb")
    toxic = [generate_toxic_text(rng, 100, INVENTED_SLURS) for _ in range(60)]
    toxic += [f"{clean_text} grotz fneep zorglu dribvo {n}" for n in range(150)]
    rows = list(enumerate(toxic + [generate_text(rng, 100) for _ in range(300)]))
    labels = [(n, int(n < len(toxic))) for n, _ in rows if n % 4] + [
        (0, None),
        (None, 1),
    ]
    labels = make_df(spark, labels, "doc_id bigint, toxic int")
    model = fit_toxicity_model(documents(spark, rows), labels)
    texts = [
        generate_toxic_text(rng, 200, INVENTED_SLURS),
        clean_text,
        generate_text(rng, 200),
    ]
    assert predict_toxicity(spark, model, texts) == [True, False, False]


def test_learns_stem_only_when_multiple_word_forms_are_toxic(spark):
    rng = random.Random(3)
    word_forms = [
        f"zorg{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrst"
    ]
    toxic = [
        generate_toxic_text(rng, 100, terms)
        for terms in (INSULTS, word_forms)
        for _ in range(60)
    ]
    rows = list(enumerate(toxic + [generate_text(rng, 100) for _ in range(400)]))
    labels = make_df(
        spark, [(n, int(n < len(toxic))) for n, _ in rows], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    clean_text = (
        "The path to Morocco is worth it, though you lose the idiom of Vermicelli."
    )
    unseen_forms = generate_toxic_text(rng, 50, ["zorgab", "zorgek", "zorgipp"])
    assert predict_toxicity(spark, model, [clean_text, unseen_forms]) == [False, True]


def test_learns_stem_even_when_one_word_form_appears_in_every_toxic_text(spark):
    rng = random.Random(4)
    word_forms = [
        f"zorg{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrst"
    ]
    toxic = [f"{generate_toxic_text(rng, 100, word_forms)} zorgal" for _ in range(12)]
    rows = list(enumerate(toxic + [generate_text(rng, 100) for _ in range(200)]))
    labels = make_df(
        spark, [(n, int(n < len(toxic))) for n, _ in rows], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    unseen_forms = generate_toxic_text(rng, 50, ["zorgab", "zorgek", "zorgipp"])
    assert predict_toxicity(spark, model, [generate_text(rng, 50), unseen_forms]) == [
        False,
        True,
    ]


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity_model(documents(spark, []))
    assert predict_toxicity(spark, model, ["any text", None]) == [False, False]


def test_toxicity_scores_are_accurate_on_held_out_rows(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = records(queries.toxicity_scores(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert all(row["predicted"] == (1 >= row["score"] >= 0.5) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
