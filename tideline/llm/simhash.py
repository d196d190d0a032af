"""Near-duplicate texts by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import connected_components
from tideline.session import materialize

BITS = 64


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the given 64-bit hashes."""
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):  # bounds the memory for very long texts
        part = hashes[first:first + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a UTF-8 text: the majority bits of its word shingles' XXH64 hashes (seed 42).

    Words are separated by ASCII white space and A to Z are lower-cased.  A text of fewer words than a shingle
    counts as one shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return majority_bits(np.array([digest(join(run), 42) for run in runs], np.uint64))


def fingerprints(shingle: int):
    """A column function from binary UTF-8 texts to fingerprints, as signed 64-bit integers."""

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([simhash(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return fingerprint


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of as many segments as make one of them differ by at most one bit."""
    count = max(2, distance // 2 + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(one, two)`` of distinct fingerprints, ``one < two``, that differ in at most ``distance`` bits.

    ``prints`` holds distinct values in column ``fingerprint``.  The bits are cut into just enough segments that
    two such fingerprints differ by at most one bit in some segment.  Each segment is filed once per bit with that
    bit left out; equal files meet in a join that verifies the full distance.  A pair comes out only from
    the first segment and the first left-out bit that bring it together, so no pair is made twice.
    """
    segments, variants = _segments(distance), []
    for number, (first, width) in enumerate(segments):
        for bit in range(width):
            rest = ((1 << width) - 1) & ~(1 << bit)
            held = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit(rest))
            variants.append(held.bitwiseOR(F.lit((first + bit) << (BITS - 7))))
    filed = prints.select("fingerprint", F.explode(F.array(*variants)).alias("file"))
    one, two = filed.alias("one"), filed.alias("two")
    changed = F.col("one.fingerprint").bitwiseXOR(F.col("two.fingerprint"))
    left_out = F.shiftrightunsigned("one.file", BITS - 7)

    def differs(first: int, width: int) -> Column:
        return F.shiftrightunsigned(changed, first).bitwiseAND(F.lit((1 << width) - 1))

    first_meeting = reduce(
        lambda later, segment: F.when(
            F.bit_count(differs(*segment)) <= 1,
            left_out == F.when(differs(*segment) == 0, F.lit(segment[0])).otherwise(
                F.lit(segment[0]) + F.length(F.bin(differs(*segment))) - 1)).otherwise(later),
        reversed(segments), F.lit(False))
    return (one.join(two, (F.col("one.file") == F.col("two.file"))
                     & (F.col("one.fingerprint") < F.col("two.fingerprint"))
                     & (F.bit_count(changed) <= distance) & first_meeting)
            .select(F.col("one.fingerprint").alias("one"), F.col("two.fingerprint").alias("two")))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``text_hash`` (XXH64 of the text, null for a null text), ``fingerprint`` (signed 64-bit),
    ``group`` (a fingerprint that names the group) and ``component_id``, the smallest ``doc_id`` of the group.  Copies
    of one text share a fingerprint and are joined to their group as one, however many there are.  Null texts count as
    empty; all texts without words have the fingerprint zero.  Rows with a null ``doc_id`` are kept and get
    their group's smallest id, null if there is none.  Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    prints = materialize(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
        fingerprints(shingle)(text).alias("fingerprint")))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = similar_fingerprints(firsts.select("fingerprint"), distance)
    groups = connected_components(links, "one", "two").withColumnRenamed("node", "fingerprint")
    known = materialize(firsts.join(groups, "fingerprint", "left")
                        .withColumn("group", F.coalesce("component", "fingerprint")))
    lowest = known.where("component is not null").groupBy("group").agg(F.min("first").alias("lowest"))
    known = materialize(known.join(lowest, "group", "left")
                        .select("fingerprint", "group", F.coalesce("lowest", "first").alias("component_id")))
    return prints.join(known, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Rows without an id give way to rows that have one.  Columns are returned as they are.
    """
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (near_duplicates(documents, shingle, distance).groupBy("group").agg(F.min(row).alias("row"))
            .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash")))
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint").alias("id"),
                            F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & F.col("hash").eqNullSafe(F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("document.*")
