from functools import partial

import pytest
from pyspark.sql import functions as F

from spokeflow.functions.lookup import BROADCAST_LIMIT_BYTES, Lookup
from spokeflow.llm import documents as shared
from spokeflow.llm import exact_duplicates, queries, queries_sql
from spokeflow.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows, bag, run_sql
from tests.llm.corpus import documents

LONG = "word " * 200_000
ROWS = [
    (1, "Hello É"),
    (2, "hELLO É"),
    (3, "hello é"),
    (4, None),
    (5, ""),
    (None, ""),
    (6, LONG + "a"),
    (7, LONG + "b"),
    (8, LONG.upper() + "A"),
    (9, "twice"),
    (9, "twice"),
    (1, "another text under a used id"),
]


@pytest.mark.parametrize("filter_words", [shared.FILTER_WORDS, 1])
def test_keeps_largest_id_per_duplicate_group(spark, monkeypatch, filter_words):
    monkeypatch.setattr(shared, "FILTER_WORDS", filter_words)
    unique_rows = [(n, "x" * n) for n in range(100, 200)]
    assert bag(find_exact_duplicates(documents(spark, ROWS + unique_rows))) == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (3, 3, 1, True): 1,
        (4, 5, 3, False): 1,
        (5, 5, 3, True): 1,
        (None, 5, 3, False): 1,
        (6, 8, 2, False): 1,
        (7, 7, 1, True): 1,
        (8, 8, 2, True): 1,
        (9, 9, 2, True): 2,
        (1, 1, 1, True): 1,
    } | {(n, n, 1, True): 1 for n, _ in unique_rows}


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT_BYTES, 0])
def test_deduplication_keeps_one_unchanged_row_per_text(spark, monkeypatch, limit):
    monkeypatch.setattr(shared, "Lookup", partial(Lookup, broadcast_limit=limit))
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df, "doc_id", "text", "kept") == {
        (*ROWS[index], "other"): 1 for index in (1, 2, 4, 7, 8, 9, 11)
    }


@pytest.mark.parametrize(
    "filter_words, most_suspects", [(shared.FILTER_WORDS, 10), (1, 250)]
)
def test_prefilter_limits_shuffled_rows_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, filter_words, most_suspects
):
    monkeypatch.setattr(shared, "FILTER_WORDS", filter_words)
    docs = documents(spark, [(n, "text") for n in range(1000)])
    lookup = Lookup(spark.range(10), "id", broadcast_limit=0)
    splits = shared.split_for_lookup(docs, "doc_id", lookup, "id")
    candidates, non_candidates = (bag(df, "doc_id") for df in splits)
    assert candidates + non_candidates == bag(docs, "doc_id")
    assert candidates >= bag(lookup.table) and len(candidates) <= most_suspects


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    def digest_or_raise(text):
        return F.when(text.startswith("same"), F.sha2(text, 256)).otherwise(
            F.raise_error(text)
        )

    monkeypatch.setattr(exact_duplicates, "text_digest", digest_or_raise)
    rows = [
        (1, "same 1"),
        (2, "same 2"),
        (3, "same 1"),
        (4, "else 1"),
        (5, "another length"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows), prefix_chars=4)
    assert dict(bag(result_df, "doc_id", "keep_id").keys()) == {
        1: 3,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert not bag(find_exact_duplicates(empty_df)) and not bag(
        drop_exact_duplicates(empty_df)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sample_dir).toArrow(), expected
    )
