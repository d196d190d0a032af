"""Token ids on disk with random access: directly addressable codes in Parquet rows.

An id is split into chunks of a few bits, lowest first.  Level k holds the k-th chunk of every id that is that
long, next to a bitmap that says which of them go on in level k + 1.  The place of an id in the next level is the
number of set bits before it, which a directory of running counts gives in one step, so any id is read with one
look per level and nothing before it is decoded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tideline.llm.tokens import read_definition, text_parts, worker_encoder
from tideline.session import shared_folder

#: Bits of an id's chunks, lowest first; together 32.  Chunks are stored in whole bytes.
CHUNKS = (8, 8, 16)
#: Ids for which one entry of the rank directory counts the set bits.
STEP = 512

RECORD = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, codes binary"


@dataclass(frozen=True)
class Codes:
    """A coded sequence of ids: per level its chunks, continuation bitmap and running counts."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, without decoding any other."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for (chunks, more, ranks), bits in zip(self.levels, CHUNKS):
            value |= int(chunks[place]) << shift
            if not more[place >> 3] >> (place & 7) & 1:
                break
            first = place // STEP * (STEP // 8)
            before = more[first:(place >> 3) + 1].copy()
            before[-1] &= (1 << (place & 7)) - 1
            place, shift = int(ranks[place // STEP]) + int(np.bitwise_count(before).sum()), shift + bits
        return value

    def all(self) -> np.ndarray:
        """All ids."""
        ids, shift = None, 0
        rows = np.zeros(0, np.int64)
        for (chunks, more, _), bits in zip(self.levels, CHUNKS):
            if ids is None:
                ids, rows = chunks.astype(np.uint32), np.arange(len(chunks))
            else:
                ids[rows] |= chunks.astype(np.uint32) << np.uint32(shift)
            rows = rows[np.unpackbits(more, count=len(chunks), bitorder="little").astype(bool)]
            shift += bits
        return np.zeros(0, np.uint32) if ids is None else ids


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids: the number of levels, each level's length, then its three arrays."""
    parts, rest = [], ids.astype(np.uint32)
    for bits in CHUNKS:
        if not len(rest):
            break
        later = rest >> np.uint32(bits) if bits < 32 else np.zeros_like(rest)
        more = later > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint32)
        parts.append([(rest & np.uint32((1 << bits) - 1)).astype(f"<u{bits // 8}"),
                      np.packbits(more, bitorder="little"), (np.cumsum(counts) - counts).astype("<u4")])
        rest = later[more]
    head = np.array([len(parts), *(len(p[0]) for p in parts)], "<u4").tobytes()
    return head + b"".join(a.tobytes() for p in parts for a in p)


def open_codes(data: bytes) -> Codes:
    """Views of the arrays in a coded sequence; nothing is decoded or copied."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    sizes = np.frombuffer(data, "<u4", count, 4).tolist()
    at, levels = 4 * (count + 1), []
    for size, bits in zip(sizes, CHUNKS):
        level = []
        for kind, n in ((f"<u{bits // 8}", size), ("u1", -(-size // 8)), ("<u4", -(-size // STEP))):
            level.append(np.frombuffer(data, kind, n, at))
            at += level[-1].nbytes
        levels.append(tuple(level))
    return Codes(levels)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = 2) -> None:
    """Encode every text and write its ids, in ascending ``doc_id`` order, as coded Parquet rows at ``path``.

    Null texts count as empty; every document ends with the id ``end``.  Rows without an id come first, repeated
    ids stay repeated.  The rows are dealt out by ranges of ``doc_id`` before they are encoded, so each task
    encodes once and writes one shard in order; ``shard_start`` counts the shard's ids before the document.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_encoder(tokenizer, definition.value)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part, texts in text_parts(batch):
                ids = [np.frombuffer(x, "<u4") for x in encoder.encode(texts, end)]
                sizes = np.array([len(x) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.full(len(ids), shard, np.int32)),
                     pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([encode_ids(x) for x in ids], pa.binary())],
                    ["doc_id", "shard", "shard_start", "n_tokens", "codes"])
                before += int(sizes.sum())

    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(encode, RECORD).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``codes``.

    Only one row per shard is summed up to find where each shard starts.
    """
    rows = spark.read.schema(RECORD).parquet(path)
    starts = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base")))
    return (rows.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "codes"))


def new_token_path(spark: SparkSession) -> str:
    """A fresh folder name for token files in the folder that the cluster shares."""
    return f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"


@F.arrow_udf(BinaryType())
def decoded_ids(codes: pa.Array) -> pa.Array:
    """The ids of coded sequences, as little-endian unsigned 32-bit integers."""
    return pa.array([None if c is None else open_codes(c).all().astype("<u4").tobytes() for c in codes.to_pylist()],
                    pa.binary())
