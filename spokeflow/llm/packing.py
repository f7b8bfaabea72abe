"""Online, bounded-memory packing of tokenised documents into training sequences.

Each task streams its documents through a fixed number of open windows using best-fit bin packing.
A document longer than a window is first split into full sequences. The remainder goes into the
best-fitting window; if none has room, the fullest is emitted. Windows still open at the end are
merged across tasks, and they are the only data that is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, repeat
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.llm.documents import select_id_and_text
from spokeflow.llm.texts import limit_arrow_batch_size, chunks
from spokeflow.llm.vocabulary import Encoder, Vocabulary
from spokeflow.session import checkpoint_to_parquet

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
MAX_PADDING = 8
ID_BYTES = 4

_TASKS_PER_MERGE = 256
# Sequence id layout, high to low bits: partition id, a 1-bit flag for merged leftovers, counter.
_COUNTER_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index ``start``."""

    id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        """Return tokens ``[start, stop)`` of this piece as a new piece."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.id, self.start + start, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best-fit bin packer with at most ``open_windows`` open windows of ``capacity`` tokens.

    If an evicted window would need more than ``max_padding`` padding tokens, it is first filled
    with a prefix of the piece that did not fit.
    """

    def __init__(self, capacity: int, open_windows: int, max_padding: int):
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._fullest_first: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, yielding each sequence as it is completed."""
        for piece in pieces:
            for start in range(0, piece.length, self._capacity):
                yield from self._place(piece.part(start, start + self._capacity))

    def leftovers(self) -> list[list[Piece]]:
        """Return the pieces of each window that is still open, fullest window first."""
        return [window.pieces for window in self._fullest_first]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        windows = self._fullest_first
        sort_key = attrgetter("room")
        best_fit_index = bisect_left(windows, piece.length, key=sort_key)
        if best_fit_index < len(windows):
            window = windows.pop(best_fit_index)
        elif len(windows) < self._open_windows or piece.length == self._capacity:
            window = _Window(self._capacity)
        else:
            fullest = windows.pop(0)
            if fullest.room > self._max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
            yield from self._place(piece)
            return
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=sort_key)
        else:
            yield window.pieces


@dataclass(frozen=True)
class _PackingJob:
    """Packing configuration and the task functions for the pack and merge stages."""

    schema: pa.Schema
    capacity: int
    open_windows: int
    max_padding: int

    def pack(
        self, batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Tokenise and pack (id, text) rows. Pieces in open windows get a null ``sequence_id``."""
        encoder = Encoder(vocabulary)
        end_token_bytes = end_id.to_bytes(ID_BYTES, "little")
        packer = Packer(self.capacity, self.open_windows, self.max_padding)
        partition_id = TaskContext.get().partitionId()
        sequence_ids = count(2 * partition_id << _COUNTER_BITS)
        for docs in (
            batch[chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            encoded = zip(docs["id"].to_pylist(), encoder.encode_all(docs["text"]))
            doc_pieces = (
                Piece(
                    doc_id,
                    0,
                    len(ids) + 1,
                    ids.astype("<u4").tobytes() + end_token_bytes,
                )
                for doc_id, ids in encoded
            )
            yield self._rows(packer.pack(doc_pieces), sequence_ids, partition_id)
        yield self._rows(packer.leftovers(), repeat(None), partition_id)

    def merge(self, leftovers: pa.Table) -> pa.Table:
        """Repack several tasks' leftovers, longest first, then compact the remaining windows."""
        sorted_pieces = leftovers.sort_by(
            [("length", "descending"), ("id", "ascending")]
        )
        packer = Packer(self.capacity, self.open_windows, self.max_padding)
        columns = (sorted_pieces[name].to_pylist() for name in Piece._fields)
        sequences = list(packer.pack(map(Piece, *columns)))
        tail_packer = Packer(self.capacity, 1, self.max_padding)
        sequences += tail_packer.pack(
            piece for window in packer.leftovers() for piece in window
        )
        partition_id = min(leftovers["task"].to_pylist())
        sequence_ids = count(2 * partition_id + 1 << _COUNTER_BITS)
        return pa.table(
            self._rows(sequences + tail_packer.leftovers(), sequence_ids, partition_id)
        )

    def _rows(
        self,
        sequences: Iterable[list[Piece]],
        sequence_ids: Iterator,
        partition_id: int,
    ) -> pa.RecordBatch:
        rows = []
        for pieces, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for piece in pieces:
                rows.append((*piece, piece.length, sequence_id, offset, partition_id))
                offset += piece.length
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(self.schema)))


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    open_windows: int = OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and assign every token to exactly one piece.

    Returns one row per piece: the document id, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, ``offset`` within that sequence, and ``ids`` as
    little-endian 32-bit integers. A sequence needs at most ``max_padding`` padding tokens, except
    the last one in each merge group of 256 tasks. If ``max_padding`` is at least the sequence
    length, documents that fit in one sequence are never split.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces an empty result.
    """
    if sequence_tokens < 1 or open_windows < 1:
        raise ValueError("packing needs at least one window of at least one token")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs, id_column, text_column)
    schema = StructType.fromDDL(
        f"id {texts.schema['id'].dataType.simpleString()}, start bigint, doc_tokens bigint,"
        " ids binary, length bigint, sequence_id bigint, offset bigint, task int"
    )
    job = _PackingJob(
        to_arrow_schema(schema), sequence_tokens, open_windows, max_padding
    )
    pieces = checkpoint_to_parquet(
        texts.mapInArrow(lambda batches: job.pack(batches, vocabulary, end_id), schema)
    )
    is_leftover = F.col("sequence_id").isNull()
    groups = pieces.where(is_leftover).groupBy(
        F.floor(F.col("task") / _TASKS_PER_MERGE)
    )
    packed = pieces.where(~is_leftover).union(
        groups.applyInArrow(lambda table: job.merge(table), schema)
    )
    columns = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")
    return packed.select(F.col("id").alias(id_column), *columns)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``.

    Each row has the token count ``tokens``, the piece ``offsets``, ``padding`` and ``ids``. The ids
    are padded to ``sequence_tokens``, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    padding = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    size_bytes = ((F.col("tokens") + padding) * ID_BYTES).cast("int")
    padded_ids = F.rpad(
        concatenated_ids, size_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id",
        "tokens",
        offsets,
        padding.alias("padding"),
        padded_ids.alias("ids"),
    )
