"""Measure the compressed size of texts under multiple zstandard dictionaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import zstandard

# zstandard stores very short inputs uncompressed, regardless of the dictionary. Compressible
# padding forces it to encode them, so sizes differ between dictionaries for short texts too.
_PADDING = bytes(48)


class BlockCompressor:
    """Compresses texts in independent blocks of at most ``block_bytes``.

    Compressed as a single block, a long text would mostly match its own earlier content instead of
    the dictionary. Independent blocks compare every part of the text with the dictionaries equally,
    so the compression ratio does not depend on text length.
    """

    def __init__(self, dictionaries: Sequence[bytes], level: int, block_bytes: int):
        self._block_bytes = block_bytes
        params = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=block_bytes,
            dict_size=max(map(len, dictionaries), default=0),
            write_content_size=False,
            write_dict_id=False,
        )
        self._compressors = [
            self._compressor(dict_bytes, params) for dict_bytes in dictionaries
        ]

    @staticmethod
    def _compressor(dict_bytes: bytes, params) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(dict_bytes or _PADDING)
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a (text, dictionary) matrix of compressed byte sizes, excluding frame overhead."""
        blocks, text_indices = [], []
        for text_index, text in enumerate(texts):
            num_blocks = math.ceil(len(text) / self._block_bytes)
            for i in range(num_blocks):
                start = len(text) * i // num_blocks
                stop = len(text) * (i + 1) // num_blocks
                blocks.append(text[start:stop] + _PADDING)
            text_indices += [text_index] * num_blocks
        sizes = np.zeros((len(texts), len(self._compressors)))
        for column, compressor in zip(sizes.T, self._compressors):
            frame_sizes = np.fromiter(
                map(len, map(compressor.compress, blocks)), float, len(blocks)
            )
            net_sizes = np.maximum(frame_sizes - len(compressor.compress(_PADDING)), 1)
            column += np.bincount(np.array(text_indices, int), net_sizes, len(texts))
        return sizes
