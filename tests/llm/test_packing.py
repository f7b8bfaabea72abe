import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.packing import (
    ID_BYTES,
    MAX_PADDING,
    Packer,
    Piece,
    assemble_sequences,
    pack,
)
from spokeflow.llm.vocabulary import Encoder, Vocabulary
from tests.helpers import records
from tests.llm.corpus import documents, generate_text, read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_file(
        queries.resolve_tokenizer_file("byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_file("byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def packed_lengths(packer, lengths):
    pieces = [
        Piece(n, 0, length, bytes(ID_BYTES * length))
        for n, length in enumerate(lengths)
    ]
    emitted = [[piece.length for piece in sequence] for sequence in packer.pack(pieces)]
    return emitted, [
        [piece.length for piece in window] for window in packer.leftovers()
    ]


def gapless_totals(pieces, key_col, position_col):
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == totals[piece[key_col]] and piece["length"] > 0
        totals[piece[key_col]] += piece["length"]
    return totals


def test_packer_uses_best_fit_and_evicts_fullest_window():
    emitted, remaining = packed_lengths(Packer(10, 2, max_padding=10), [5, 7, 2, 6, 24])
    assert emitted == [[7, 2], [10], [10], [6, 4]] and remaining == [[5]]


def test_packer_splits_piece_to_avoid_exceeding_max_padding():
    assert packed_lengths(Packer(10, 2, max_padding=1), [6, 7, 8]) == (
        [[7, 3]],
        [[6], [5]],
    )


def test_token_ids_match_tokenizers_library(vocabulary, ids_of):
    rng = random.Random(0)
    fragments = [
        *"ab  \n\t\x1c\x85\xa0\u3000'1.é한😀\u0301",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    encoded = Encoder(vocabulary).encode_all(pa.array(texts))
    assert [[*token_ids.tolist(), 0] for token_ids in encoded] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_file(
            queries.resolve_tokenizer_file("word_bpe_49k.json")
        )


def test_assembled_sequences_contain_every_document(spark, vocabulary, ids_of):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(1, 60))) for n in range(300)]
    rows += [(-1, None), (-2, ""), (None, "no id"), (-3, generate_text(rng, 20_000))]
    packed_df = pack(
        documents(spark, rows).repartition(5), vocabulary, sequence_tokens=96
    )
    pieces = records(packed_df)
    assembled = records(assemble_sequences(packed_df, 96, pad_id=7))
    sequences = {row["sequence_id"]: row for row in assembled}
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        reconstructed[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert reconstructed == {doc_id: ids_of(text) for doc_id, text in rows}
    for sequence_id, num_tokens in gapless_totals(
        pieces, "sequence_id", "offset"
    ).items():
        padding = np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            num_tokens:
        ].tolist()
        assert padding == [7] * (0 if num_tokens.bit_count() == 1 else 96 - num_tokens)
    assert sum(row["tokens"] < 96 - MAX_PADDING for row in sequences.values()) <= 1


def test_duplicate_rows_are_packed_and_power_of_two_length_is_not_padded(
    spark, vocabulary
):
    (sequence,) = records(
        assemble_sequences(pack(documents(spark, [(1, "a")] * 2), vocabulary))
    )
    assert (sequence["tokens"], sequence["offsets"], sequence["padding"]) == (
        4,
        [0, 2],
        0,
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert not records(pack(documents(spark, []), vocabulary))


def test_packed_pieces_covers_every_token_once_with_low_padding(
    spark, sample_dir, ids_of
):
    token_ids = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in read_rows(sample_dir, "documents")
    }
    pieces = records(queries.packed_pieces(spark, sample_dir))
    assert gapless_totals(pieces, "doc_id", "start") == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    for piece in pieces:
        doc_token_ids = np.array(token_ids[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[piece["start"] :][: piece["length"]]
        )
    sequence_lengths = list(gapless_totals(pieces, "sequence_id", "offset").values())
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.995 * 1024
