import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import near_duplicates, queries, queries_sql
from spokeflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from spokeflow.llm.sketches import compute_similarity_sketches
from tests.helpers import assert_same_rows, bag, run_sql
from tests.llm.corpus import documents, generate_text


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def connected_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def compare_all_pairs(rows, threshold_percent):
    shingles = {doc: shingle_set(text) for doc, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    labels = connected_components(shingles, edges)
    return {
        (doc, len(shingles[doc]), labels[doc], doc == labels[doc]): 1
        for doc in shingles
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


def make_skewed_corpus():
    """Build a corpus dominated by one large cluster of near duplicates.

    It also has outliers, similar pairs at the edge of the cluster, a chain of successive edits
    and documents that share only a template.
    """
    rng = random.Random(1)
    base = generate_text(rng, 150)
    template = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(200)]
    for _ in range(30):
        texts += [
            outlier := apply_random_edits(rng, base, 4),
            apply_random_edits(rng, outlier, 2),
        ]
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += chain + [f"{template} {generate_text(rng, 25, 'cc')}" for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("elements", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(elements):
    hashes = np.random.default_rng(0).integers(0, 2**63, (200, elements), np.uint64)
    first = hashes[:, : 2 * elements // 3]
    second = hashes[:, elements // 3 :]
    counts = np.full(len(hashes), first.shape[1])
    sketches = [
        compute_similarity_sketches(sets.ravel(), counts, 128)
        for sets in (first, second)
    ]
    assert np.max(sketches) < np.iinfo(np.uint64).max
    jaccard_estimates = np.equal(*sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.std() < 1.1 * np.sqrt(2 / 9 / 128)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    bands, bins = SimilarityConfig(threshold).banding()
    assert (1 - threshold**bins) ** bands <= 1e-6


def test_block_components_match_all_pairs_comparison():
    rows = make_skewed_corpus()
    edges = SimilarityConfig(0.85).link(pa.table(list(zip(*rows)), ["id", "text"]))
    expected = {doc_id: label for doc_id, _, label, _ in compare_all_pairs(rows, 85)}
    assert connected_components(expected, zip(*edges.to_pydict().values())) == expected
    assert edges.num_rows < len(rows)


def test_links_small_blocks_of_varying_length_texts_in_any_order():
    rng = random.Random(3)
    for _ in range(200):
        base = generate_text(rng, 60)
        rows = [
            (n, f"{base} {generate_text(rng, rng.randint(0, 18), 'bb')}")
            for n in range(4)
        ]
        edges = SimilarityConfig(0.8).link(pa.table(list(zip(*rows)), ["id", "text"]))
        expected = {
            doc_id: label for doc_id, _, label, _ in compare_all_pairs(rows, 80)
        }
        assert (
            connected_components(expected, zip(*edges.to_pydict().values())) == expected
        )


def test_oversized_buckets_match_all_pairs_comparison(spark):
    rows = make_skewed_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_rows=16
    )
    assert bag(result_df) == compare_all_pairs(rows, 85)


def test_single_bucket_finds_all_duplicates_and_prunes_template_only_matches(
    spark, monkeypatch
):
    build_stars = near_duplicates._stars
    build_tiles = near_duplicates._tiles_across_components
    compared = set()

    def build_single_bucket_stars(sketches):
        return build_stars(
            sketches.drop("buckets").selectExpr("*", "array(0L) AS buckets")
        )

    def spy_on_tiles(candidates_df):
        compared.update(doc for (doc,) in bag(candidates_df, "id"))
        return build_tiles(candidates_df)

    monkeypatch.setattr(near_duplicates, "_stars", build_single_bucket_stars)
    monkeypatch.setattr(near_duplicates, "_tiles_across_components", spy_on_tiles)
    rows = make_skewed_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_rows=16
    )
    assert bag(result_df) == compare_all_pairs(rows, 85)
    assert compared and not compared & {
        doc for doc, text in rows if len(text.split()) == 145
    }


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = generate_text(random.Random(2), 150_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
        (4, "Two Words"),
        (5, "\ttwo\x0b\r\nwords "),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, long_text),
        (13, long_text + " more"),
    ]
    docs = documents(spark, [*rows, (4, "Two Words"), (None, "two words")])
    expected = compare_all_pairs(rows, 80) | {
        (4, 1, 4, True): 2,
        (None, 1, None, True): 1,
    }
    assert {(2, 16, 1, False), (3, 15, 3, True), (5, 1, 4, False)} < set(expected)
    assert bag(find_near_duplicates(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df, "doc_id") == {
        (doc,): 1 for doc, _, _, keep in expected if keep
    }


def test_empty_input_returns_no_rows(spark):
    assert not bag(drop_near_duplicates(documents(spark, [])))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )
