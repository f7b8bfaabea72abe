"""Byte-level BPE vocabularies, loaded once on the driver and shipped to tasks."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from spokeflow.llm.texts import from_bytes, to_bytes

# The GPT-2 pre-tokenization pattern. The group before `\s+(?!\S)` does not change any match; it
# consumes long whitespace runs in chunks to avoid overflowing the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"
)


def _build_byte_decoder() -> dict[int, int]:
    """Map the code points used in tokenizer files back to bytes.

    Printable non-space Latin-1 bytes map to themselves; the rest use code points from U+0100 up.
    """
    placeholders = count(256)
    visible_flags = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return {
        byte if is_visible else next(placeholders): byte
        for byte, is_visible in enumerate(visible_flags)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to rank (token id). Special token strings are treated as plain text."""

    ranks: dict[bytes, int]

    @classmethod
    def from_ranks_file(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def from_tokenizer_file(cls, path: str | os.PathLike) -> Vocabulary:
        """Load a ``tokenizers`` JSON file so that encoding produces the same ids as that library.

        Raises ``ValueError`` unless it is plain byte-level BPE with ids increasing in merge order.
        """
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_options.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(set(merge_ids)):
            raise ValueError(f"the ids of {path} do not follow its merges")
        special_ids = {token["id"] for token in config["added_tokens"]}
        byte_decoder = _build_byte_decoder()
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in model["vocab"].items()
                if rank not in special_ids
            }
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets preceded by a visible ASCII byte and followed by a space.

    The split pattern never matches or looks ahead across these boundaries.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
    return is_boundary


class Encoder:
    """A per-task BPE encoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode one text as token ids."""
        return self._encoding.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raises ``KeyError`` for an out-of-vocabulary id."""
        return self._encoding.decode_bytes(ids.view(np.uint32).tolist())

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text in a batch, encoding each distinct word only once."""
        data, offsets = to_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = encoded.values.to_numpy()
        return [ids[start:stop] for start, stop in pairwise(token_offsets.tolist())]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids, batching adjacent words that tokenize independently."""
        data, offsets = to_bytes(words)
        spans = pairwise(offsets[~_find_word_boundaries(data)[offsets]].tolist())
        encoded_spans = [
            self.encode(data[start:stop].tobytes().decode()) for start, stop in spans
        ]
        ids = np.concatenate([np.empty(0, np.int32), *encoded_spans])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)
