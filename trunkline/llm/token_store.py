"""Token files with direct access to any token (directly addressable codes).

Each id is split into eight-bit chunks.  Level 0 holds the lowest chunk of every token, level 1 the
next chunk of those tokens that need one, and so on; a bitmap per level marks the tokens that
continue.  A rank directory over the bitmap gives a token's place on the next level, so any token is
read without decoding the ones before it (Brisaboa et al., "DACs: Bringing direct access to
variable-length codes").
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.llm.tokenization import word_encoder

MAGIC = b"TOKDAC1\0"
# A file is closed once it holds this many tokens, which bounds the memory of writers and readers.
FILE_TOKENS = 4_000_000
BLOCK_BYTES = 64
NO_ID = np.iinfo(np.int64).min


class Codes:
    """An immutable array of unsigned integers below 2**32 in directly addressable form."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # chunks, continuation bitmap, ones before each bitmap block

    @classmethod
    def encode(cls, values: np.ndarray) -> Codes:
        levels = []
        while True:
            more = values > 0xFF
            bits = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK_BYTES), dtype=np.uint32) \
                if len(bits) else np.zeros(0, np.uint32)
            levels.append((values.astype(np.uint8), bits, (np.cumsum(ones) - ones).astype(np.uint32)))
            if not more.any():
                return cls(levels)
            values = values[more] >> 8

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at positions ``at``, in that order."""
        out = np.zeros(len(at), np.uint32)
        slot = np.arange(len(at))
        for level, (chunks, bits, directory) in enumerate(self.levels):
            out[slot] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            goes_on = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            slot, at = slot[goes_on], at[goes_on]
            if not len(at):
                break
            at = self._rank(bits, directory, at)
        return out

    def run(self, first: int, last: int) -> np.ndarray:
        """The values from position ``first`` up to ``last``, which lie side by side on each level."""
        out = np.zeros(last - first, np.uint32)
        slot = np.arange(last - first)
        for level, (chunks, bits, directory) in enumerate(self.levels):
            if first == last:
                break
            out[slot] |= chunks[first:last].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[first >> 3 : (last + 7) >> 3], bitorder="little")[first & 7 :]
            slot = slot[more[: last - first].view(bool)]
            first = int(self._rank(bits, directory, np.array([first]))[0])
            last = first + len(slot)
        return out

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ones before each position: those before its block, its block's whole bytes and its byte."""
        byte, block = at >> 3, at // (8 * BLOCK_BYTES)
        first, last = int(block.min()) * BLOCK_BYTES, int(byte.max()) + 1
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits[first:last]), dtype=np.int64)])
        inside = before[byte - first] - before[block * BLOCK_BYTES - first]
        low = bits[byte] & ((1 << (at & 7)) - 1).astype(np.uint8)
        return directory[block].astype(np.int64) + inside + np.bitwise_count(low)


def to_bytes(doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole token file.  ``starts`` has one more entry than ``doc_ids``: the number of tokens."""
    codes = Codes.encode(ids)
    parts = [doc_ids.astype("<i8"), starts.astype("<i8")]
    for level in codes.levels:
        parts += level
    sizes = [p.nbytes for p in parts]
    head = MAGIC + struct.pack(f"<I{len(sizes)}Q", len(sizes), *sizes)
    return b"".join([head, *(p.tobytes() for p in parts)])


class TokenFile:
    """Documents and tokens of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        (n,) = struct.unpack_from("<I", data, 8)
        sizes = struct.unpack_from(f"<{n}Q", data, 12)
        kinds = ["<i8", "<i8", *["u1", "u1", "<u4"] * ((n - 2) // 3)]
        at, parts = 12 + 8 * n, []
        for kind, size in zip(kinds, sizes):
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size
        self.doc_ids, self.starts = parts[:2]
        self.codes = Codes([tuple(parts[i : i + 3]) for i in range(2, n, 3)])

    def tokens(self, first: int, last: int) -> np.ndarray:
        return self.codes.run(first, last)

    def document(self, i: int) -> np.ndarray:
        return self.tokens(int(self.starts[i]), int(self.starts[i + 1]))


FILES = "part int, file int, path string, n_tokens bigint"
_FILES = pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())])


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
    part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
    docs: list[int] = []
    texts: list[bytes] = []
    held = files = 0

    def close() -> pa.RecordBatch:
        nonlocal held, files
        starts = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])])
        path = f"{root}/{part:06d}-{files:04d}-{attempt}.tokens"
        with store.open_output_stream(path) as out:
            out.write(to_bytes(np.array(docs, np.int64), starts, np.frombuffer(b"".join(texts), "<u4")))
        row = pa.RecordBatch.from_arrays(
            [pa.array([v], f.type) for v, f in zip((part, files, path, int(starts[-1])), _FILES)], schema=_FILES
        )
        files, held = files + 1, 0
        docs.clear()
        texts.clear()
        return row

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            docs.append(NO_ID if doc is None else doc)
            texts.append(encoder.encode(text.as_py() or b"") + end)
            held += len(texts[-1]) // 4
            if held >= file_tokens:
                yield close()
    if docs:
        yield close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` into token files in ascending ``doc_id`` order.

    ``folder`` is a URI on storage that all executors share.  Returns the list of files with
    ``start``, the number of tokens in all files before each.  A file's name carries its task attempt,
    and the list names only the files of attempts that counted, so retries cannot mix.  A null text
    counts as empty; null ids come first; repeated ids stay separate documents; other columns are
    ignored; no rows give no files.
    """
    fs_, root = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root, recursive=True)
    task = partial(_write_partition, folder=folder, tokenizer=tokenizer, end_id=end_id, file_tokens=file_tokens)
    files = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(task, FILES)
    )
    # One row per file: a few thousand bytes of metadata for each terabyte of text.
    start, listed = 0, []
    for row in sorted(files.collect(), key=lambda r: (r.part, r.file)):
        listed.append((row.path, start))
        start += row.n_tokens
    spark = docs.sparkSession
    return spark.createDataFrame(listed, "path string, start bigint").repartition(max(1, len(listed)), "path")


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with store.open_input_file(path) as file:
                data = TokenFile(file.read())
            for i in range(0, len(data.doc_ids), 1000):
                j = min(i + 1000, len(data.doc_ids))
                bounds = data.starts[i : j + 1]
                ids = data.tokens(int(bounds[0]), int(bounds[-1])).astype("<u4").tobytes()
                docs = data.doc_ids[i:j]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, mask=docs == NO_ID),
                    pa.array(bounds[:-1] + start),
                    pa.array(np.diff(bounds)),
                    pa.array([ids[(a - bounds[0]) * 4 : (b - bounds[0]) * 4] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document of the listed token files: its ids packed little-endian in ``ids``, and
    ``start``, the number of tokens in all documents before it."""
    return files.select("path", "start").mapInArrow(
        partial(_read_files, folder=folder), "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def new_token_folder(spark: SparkSession, root: str) -> str:
    """A fresh folder URI under a shared root."""
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return f"{root.rstrip('/')}/tokens/{uuid.uuid4().hex}"
