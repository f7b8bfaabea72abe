import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import bpe, queries
from spokeflow.llm.vocabulary import Vocabulary
from tests.helpers import bag, make_df, records
from tests.llm.corpus import documents, generate_text, read_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = [*"'''sltrev  \n\t\x1c\x85\xa0.!12é한😀\u0301"]
EDGE_CASE_CHARS += ["\n\n\n", "aaaa", "000", "----", " the", "ing"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=80
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks_file(
        queries.resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=[1, 7])
def coder(request, vocabulary):
    return bpe.TreeTokenizer(vocabulary, leaf_chars=request.param)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_tree_tokenizer_matches_tiktoken(coder, encode_whole, texts):
    assert coder.encode(pa.array(texts)).to_pylist() == list(map(encode_whole, texts))


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0", "019", "\n", "-=", "한글", "'l "]
)
def test_join_matches_unsplit_encoding_at_every_split_point(
    coder, encode_whole, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=300)) + "x"
    for split in range(len(text) + 1):
        halves = (
            np.array(encode_whole(half), np.int32)
            for half in (text[:split], text[split:])
        )
        assert coder.join(*halves).tolist() == encode_whole(text)


def test_edge_case_rows_and_multi_segment_texts_round_trip(
    spark, vocabulary, encode_whole
):
    long_text = generate_text(random.Random(0), 20_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (None, "it's <|endoftext|>"),
        (3, "a" * 30_001),
        (4, "😀" * 3000),
    ]
    rows += [(5, long_text), (5, long_text), (5, long_text + "!")]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, leaf_chars=64, segment_chars=1001
    )
    actual = records(encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)))
    expected = [
        {
            "doc_id": doc_id,
            "ids": encode_whole(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_millions_of_newlines_do_not_overflow_regex_engine(vocabulary):
    ids = (
        bpe.TreeTokenizer(vocabulary, 10**7)
        .encode(pa.array(["\n" * 2_000_001 + "x"]))
        .values
    )
    tokens = [b"\n\n"] * 10**6 + [b"\n", b"x"]
    assert ids.to_pylist() == [vocabulary.ranks[token] for token in tokens]


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    ids_df = make_df(
        spark, [(None,), ([None],), ([-1],), ([10**6],), ([],)], "ids array<int>"
    )
    assert bag(ids_df.select(bpe.decode("ids", vocabulary))) == {(None,): 4, (b"",): 1}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not records(bpe.encode(documents(spark, []), vocabulary))


def test_round_trip_query_hashes_token_ids_and_decoded_text(
    spark, sample_dir, encode_whole
):
    def build_expected_row(doc):
        ids = encode_whole(doc["text"])
        contents = " ".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(c.encode()).hexdigest() for c in contents),
        )

    expected = dict.fromkeys(
        map(build_expected_row, read_rows(sample_dir, "documents")), 1
    )
    assert bag(queries.token_round_trip(spark, sample_dir)) == expected
