"""Packing of documents into training sequences: best-fit decreasing over open windows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tideline.llm.tokens import read_definition, text_parts, worker_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary")


class OpenWindows:
    """Windows by the room left in them; a segment tree over the room finds the tightest that fits."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self._windows[room].append(window)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, and that room; None if none has it."""
        node = length + self._leaves
        while not self._count[node]:
            while node & 1:  # the right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Place pieces of at most ``window`` tokens; returns each piece's window, its offset and the number of windows."""
    spots, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    free = OpenWindows(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = free.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        spot, room = found
        spots[piece], offsets[piece] = spot, window - room
        free.put(spot, room - length)
    return spots, offsets, opened


def cut(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into full windows and a rest: each piece's document, start and length."""
    parts = -(-tokens // window)
    doc = np.repeat(np.arange(len(tokens)), parts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
    return doc, start, np.minimum(tokens[doc] - start, window)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 4096, end: int = 2,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``window`` tokens.

    Each text (null counts as empty) is encoded with the tokenizer file at ``tokenizer`` and ends with the id
    ``end``.  Documents longer than a window are first cut into full windows; the rests and the shorter documents
    go, longest first, into the open window that they fill best.  Each task packs blocks of about
    ``block_tokens`` tokens on its own, so memory is bounded, nothing is shuffled, and at most one window's worth
    of padding per block is added to what best fit leaves.

    Returns one row per piece: its document, start and length there, the document's tokens, the sequence, the
    offset in it and the ids as little-endian unsigned 32-bit integers.  Repeated rows and rows without an id are
    packed like any other.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_encoder(tokenizer, definition.value)
        sequence = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, ids, held
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            doc, start, length = cut(tokens, window)
            spot, offset, opened = best_fit_decreasing(length, window)
            for first in range(0, len(doc), 4096):
                part = slice(first, first + 4096)
                pieces = [ids[d][4 * a:4 * (a + n)] for d, a, n in zip(doc[part].tolist(), start[part].tolist(),
                                                                      length[part].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[d] for d in doc[part].tolist()], pa.int64()), pa.array(start[part]),
                     pa.array(length[part]), pa.array(tokens[doc[part]]), pa.array(sequence + spot[part]),
                     pa.array(offset[part]), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += opened
            names, ids, held = [], [], 0

        for batch in batches:
            for part, texts in text_parts(batch):
                new = encoder.encode(texts, end)
                names += part["doc_id"].to_pylist()
                ids += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield from packed()
        if ids:
            yield from packed()

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(pack, PIECES))


@F.arrow_udf(LongType())
def crc32(values: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of binary values."""
    return pa.array([None if v is None else zlib.crc32(v) for v in values.to_pylist()], pa.int64())
