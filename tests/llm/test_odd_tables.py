"""Test the queries on synthetic tables with nulls, duplicate rows and conflicting column names."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from spokeflow.llm import queries, queries_sql
from tests.helpers import assert_same_rows, bag, make_df, records, run_sql
from tests.llm.corpus import generate_text, with_conflicting_columns, write_table

RNG = random.Random(0)
TEXT = generate_text(RNG, 60)
DOCUMENTS = [
    *((n, generate_text(RNG, 60, "bb"), "bb") for n in range(100, 110)),
    *((n, generate_text(RNG, 60), "aa") for n in range(110, 120)),
    (1, TEXT, "aa"),
    (1, TEXT, "aa"),
    (1, generate_text(RNG, 70), "aa"),
    (2, TEXT.upper(), None),
    (3, None, "aa"),
    (4, "", ""),
    (5, generate_text(RNG, 30_000), "aa"),
    (None, generate_text(RNG, 80), "aa"),
    (None, None, None),
]
LABELS = [
    *((n, n % 2, 0) for n in range(100, 120)),
    (1, 1, 1),
    (1, 1, 1),
    (3, None, None),
]
HTML = f"<article><p>{TEXT}</p></article>"
PAGES = [
    (1, "a", HTML),
    (1, "a", HTML),
    (2, None, HTML),
    (3, "b", None),
    (None, "c", ""),
]
EMBEDDINGS = [
    (0, [1, 0]),
    (0, [1, 0]),
    (1, [2, 0]),
    (2, [3, 0]),
    (50, None),
    (None, [1, 0]),
]
TABLES = {
    "documents": (DOCUMENTS, "doc_id bigint, text string, lang string"),
    "labels": ([*LABELS, (None, 1, 1)], "doc_id bigint, quality int, toxic int"),
    "pages": (PAGES, "page_id bigint, url string, html string"),
    "embeddings": (EMBEDDINGS, "vec_id bigint, embedding array<float>"),
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_corpus")
    for table, (rows, schema) in TABLES.items():
        write_table(
            folder, table, with_conflicting_columns(make_df(spark, rows, schema))
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.token_round_trip,
        queries.toxicity_scores,
        queries.predicted_languages,
        queries.near_duplicate_groups,
    ],
)
def test_returns_one_complete_result_per_input_row(spark, odd_dir, query):
    rows = records(query(spark, odd_dir))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in DOCUMENTS
    )
    assert all(None not in row.values() for row in rows if row["doc_id"] is not None)
    assert all(0 <= row["score"] <= 1 for row in rows if "score" in row)


def test_exact_duplicate_groups_preserves_row_count_with_duplicate_and_null_ids(
    spark, odd_dir
):
    expected = run_sql(odd_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert expected.num_rows == len(DOCUMENTS)
    assert_same_rows(queries.exact_duplicate_groups(spark, odd_dir).toArrow(), expected)


def test_every_row_is_packed_once(spark, odd_dir):
    first_pieces_df = queries.packed_pieces(spark, odd_dir).filter("start = 0")
    assert bag(first_pieces_df, "doc_id") == Counter(row[:1] for row in DOCUMENTS)


def test_every_page_yields_main_text_and_warc_record(spark, odd_dir):
    texts = bag(queries.page_main_texts(spark, odd_dir), "page_id", "text")
    assert texts == {(1, TEXT): 2, (2, TEXT): 1, (3, ""): 1, (None, ""): 1}
    assert bag(
        queries.archived_pages(spark, odd_dir), "page_id", "payload_bytes", "refers_to"
    ) == {
        (1, len(HTML), None): 2,
        (2, len(HTML), 1): 1,
        (3, 0, None): 1,
        (None, 0, 3): 1,
    }


def test_nearest_embeddings_deduplicates_query_vectors(spark, odd_dir):
    assert bag(queries.nearest_embeddings(spark, odd_dir)) == {
        (0, 1, 1, 1): 1,
        (0, 2, 2, 1): 1,
    }


def test_pipeline_packs_each_valid_text_once(spark, odd_dir):
    first_pieces_df = corpus_pipeline.run(spark, odd_dir).filter("start = 0")
    assert bag(first_pieces_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (*range(100, 120), 1, 2, 5, None)
    }
