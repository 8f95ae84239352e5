"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Each document is tokenized where it is read; documents never move.  A task keeps its partly filled
windows by fill level and places each document online into the level that minimises the sum of
squared window counts over all partly filled levels (Csirik et al., "On the Sum-of-Squares Algorithm
for Bin Packing").  That keeps few windows open at any level, so most get filled exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.llm.tokenization import word_encoder

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)
_ARROW = pa.schema([
    (name, pa.binary() if kind == "binary" else pa.int64())
    for name, kind in (column.split() for column in PIECES.split(", "))
])
ID_BYTES = 4


class WindowPacker:
    """Open windows of one task, tracked in a level array of window counts."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece into a window; return the window's pieces once it is full."""
        room = self.capacity - length
        if not room:
            return [piece]
        count = self.count
        # Change of the sum of squares when a window rises from level h to h + length.
        change = 2 * (count[length : self.capacity] - count[:room]) + 2
        change[0] = 2 * count[length] + 1
        change[1:][count[1:room] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        if count[room] and 1 - 2 * count[room] <= change[level]:
            level = room
        pieces = self.open[level].pop() if level else []
        if level:
            count[level] -= 1
        pieces.append(piece)
        if level == room:
            return pieces
        count[level + length] += 1
        self.open.setdefault(level + length, []).append(pieces)
        return None

    def rest(self) -> list[tuple]:
        """Pieces of the windows still open, fullest first."""
        return [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]


def _cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
    doc, start, ids, total = piece
    return (doc, start, ids[: at * ID_BYTES], total), (doc, start + at, ids[at * ID_BYTES :], total)


def _tail_windows(pieces: list[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Cut what is left at the end of a task into full windows, then into power-of-two lengths,
    none of which needs padding."""
    left = sum(len(p[2]) for p in pieces) // ID_BYTES
    pieces = pieces[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            piece = pieces.pop()
            if len(piece[2]) > room * ID_BYTES:
                piece, rest = _cut(piece, room)
                pieces.append(rest)
            window.append(piece)
            room -= len(piece[2]) // ID_BYTES
        yield window


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, batch_pieces: int = 2000
) -> Iterator[pa.RecordBatch]:
    encoder, packer = word_encoder(tokenizer), WindowPacker(capacity)
    end = end_id.to_bytes(ID_BYTES, "little")
    sequence = TaskContext.get().partitionId() << 33
    rows: list[tuple] = []

    def add(window: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, total in window:
            length = len(ids) // ID_BYTES
            rows.append((doc, start, length, ids, total, sequence, offset))
            offset += length
        sequence += 1

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _ARROW)], schema=_ARROW)
        rows.clear()
        return out

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py() or b"") + end
            total = len(ids) // ID_BYTES
            piece = (doc, 0, ids, total)
            while len(piece[2]) > capacity * ID_BYTES:
                full, piece = _cut(piece, capacity)
                add([full])
            if done := packer.place(piece, len(piece[2]) // ID_BYTES):
                add(done)
            if len(rows) >= batch_pieces:
                yield flush()
    for window in _tail_windows(packer.rest(), capacity):
        add(window)
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: its ids (packed little-endian, four bytes each), their
    place in the document and their place in a sequence.  Sequences are full but for the last few of
    each task, whose lengths are powers of two.  A null text counts as empty and yields ``end_id``
    alone; rows with a null id or a repeated id are packed like any other; no rows give no pieces.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    task = partial(_pack_partition, tokenizer=tokenizer, end_id=end_id, capacity=capacity)
    return texts.mapInArrow(task, PIECES)
