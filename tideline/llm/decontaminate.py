"""Benchmark passages in training documents, found by greedy string tiling.

Tiles are the longest runs of words that a document and a benchmark item share, taken greedily and without overlap,
so a passage is recognised when its sentences were moved around or interrupted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tokens import portions
from tideline.llm.words import hashed_words, sliding_hashes
from tideline.session import materialize

#: Bits of the seed filter.  Its size, 2 MB, doesn't depend on how many benchmark items there are.
FILTER_BITS = 24
#: Windows of more words than this are not tried; longer matches are found by extending shorter ones.
MOST_WINDOW = 1 << 16

_TILED = pa.struct([("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([
    ("words", pa.int32()), ("document", pa.int32()), ("item", pa.int32())])))])


def _maximal_matches(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray,
                     size: int) -> list[tuple[int, int, int]]:
    """(length, place in the document, place in the item) of free matches of ``size`` words or more."""
    def windows(values: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.append(0, np.cumsum(~free))
        open_ = np.flatnonzero(taken[size:] == taken[:-size]) if len(values) >= size else np.zeros(0, np.int64)
        return sliding_hashes(values, size)[open_], open_

    item_hashes, item_places = windows(item, free_item)
    doc_hashes, doc_places = windows(doc, free_doc)
    order = np.argsort(item_hashes, kind="stable")
    low = np.searchsorted(item_hashes[order], doc_hashes, "left")
    count = np.searchsorted(item_hashes[order], doc_hashes, "right") - low
    d = np.repeat(doc_places, count)
    i = item_places[order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]]
    before = (d > 0) & (i > 0)
    inner = before & (doc[d - 1] == item[i - 1]) & free_doc[d - 1] & free_item[i - 1]
    found = []
    for a, b in zip(d[~inner].tolist(), i[~inner].tolist()):
        most = min(len(doc) - a, len(item) - b)
        same = (doc[a:a + most] == item[b:b + most]) & free_doc[a:a + most] & free_item[b:b + most]
        length = most if same.all() else int(np.argmin(same))
        if length >= size:  # hashes may lie
            found.append((length, a, b))
    return found


def greedy_tiles(doc: np.ndarray, item: np.ndarray, least: int, barred: np.ndarray | None = None
                 ) -> list[tuple[int, int, int]]:
    """Tiles (length, place in the document, place in the item) of at least ``least`` words, longest first.

    Words are numbers; those at ``barred`` places of the document match nothing.  Windows of the current size are
    compared by running Karp-Rabin hashes; the size halves once no match of it is left.
    """
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    if barred is not None:
        free_doc[barred] = False
    tiles, size = [], max(least, min(len(doc), len(item), MOST_WINDOW))
    while True:
        found = _maximal_matches(doc, item, free_doc, free_item, size)
        for length, a, b in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if free_doc[a:a + length].all() and free_item[b:b + length].all():
                free_doc[a:a + length] = free_item[b:b + length] = False
                tiles.append((length, a, b))
        if not found:
            if size == least:
                return tiles
            size = max(least, size // 2)


def _filter_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64), ((seeds >> np.uint64(8)) & mask).astype(np.int64)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap with two bits set for each seed, put together on the cluster; at most 2 MB reach the driver."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.concatenate(_filter_places(batch["seed"].to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits >> 6), pa.array((np.uint64(1) << (bits & 63).astype(np.uint64)).view(np.int64))],
                ["slot", "bits"])

    slots = (seeds.select("seed").mapInArrow(places, "slot bigint, bits bigint")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bitmap


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 6] >> (places & 63)) & 1 > 0


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_words: int = 5,
                       coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in tiles of ``least_words`` or more.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row per
    document and item: ``doc_id``, ``text_hash`` (of the document's text), ``item_id``, ``coverage`` and ``tiles``
    (words, place in the document, place in the item).  Words are runs of letters and digits in any case.  Null and
    empty texts, and items of fewer than ``least_words`` words, match nothing.  Rows are judged one by one: repeated
    rows come out repeatedly, null ids stay null.

    Every run of ``least_words`` words in an item is a seed.  Documents pass a fixed-size filter of the seeds,
    and only the stretches that pass are joined with the seeds, compared and tiled.
    """

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                _, words = hashed_words([text])
                seeds, places = np.unique(words.shingles(least_words), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seeds), item)), pa.array(seeds.view(np.int64)), pa.array(places),
                     pa.array(np.full(len(seeds), len(words.hashes)))], ["item", "seed", "places", "words"])

    items = materialize(benchmark.where("text is not null").select(
        F.monotonically_increasing_id().alias("item"), F.col("item_id"), F.col("text").cast("binary").alias("text")))
    seeds = materialize(items.select("item", "text").mapInArrow(
        item_seeds, "item bigint, seed bigint, places bigint, words bigint"))
    bitmap = documents.sparkSession.sparkContext.broadcast(seed_filter(seeds))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in portions(np.array([len(t) for t in texts]), 1 << 20):
                data, words = hashed_words(texts[a:b])
                shingles = words.shingles(least_words)
                one, two = _filter_places(shingles)
                hits = np.flatnonzero(_has(bitmap.value, one) & (shingles > 0))
                hits = hits[_has(bitmap.value, two[hits])]
                if len(hits):
                    apart = (np.diff(hits) > least_words) | (np.diff(words.text[hits]) > 0)
                    edges = np.flatnonzero(np.concatenate([[True], apart, [True]]))
                    first, last = hits[edges[:-1]], hits[edges[1:] - 1] + least_words - 1
                    text = words.text[first]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(a + text)), batch["text_hash"].take(pa.array(a + text)),
                         pa.array(row + a + text), pa.array(first - np.searchsorted(words.text, text)),
                         pa.array([data[x:y] for x, y in zip(words.starts[first].tolist(), words.ends[last].tolist())],
                                  pa.binary()),
                         pa.array([shingles[hits[x:y]].view(np.int64) for x, y in zip(edges, edges[1:])],
                                  pa.list_(pa.int64()))],
                        ["doc_id", "text_hash", "row", "start", "stretch", "seeds"])
            row += len(texts)

    found = materialize(
        documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"),
                                                   F.col("text").cast("binary").alias("text"))
        .mapInArrow(stretches, "doc_id bigint, text_hash bigint, row bigint, start bigint, stretch binary, "
                               "seeds array<bigint>"))
    # Tiles cover at most least_words words per shared seed, which rules most pairs out before any text is compared.
    shared = (found.select("row", "start", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
              .groupBy("row", "item", "seed").agg(F.first("places").alias("places"), F.first("words").alias("words"),
                                                  F.collect_set("start").alias("starts"))
              .groupBy("row", "item").agg(F.sum("places").alias("places"), F.first("words").alias("words"),
                                          F.array_distinct(F.flatten(F.collect_set("starts"))).alias("starts"))
              .where(F.col("places") * least_words >= F.col("words") * coverage)
              .select("row", "item", F.explode("starts").alias("start")))
    pairs = (shared.join(found, ["row", "start"]).groupBy("row", "item")
             .agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                  F.collect_list(F.struct("start", "stretch")).alias("stretches"))
             .join(items.withColumnRenamed("text", "item_text"), "item"))

    @F.arrow_udf("struct<coverage: double, tiles: array<struct<words: int, document: int, item: int>>>")
    def tile(stretches: pa.Array, item_texts: pa.Array) -> pa.Array:
        out = []
        for parts, text in zip(stretches.to_pylist(), item_texts.to_pylist()):
            parts = sorted(parts, key=lambda p: p["start"])
            _, words = hashed_words([p["stretch"] for p in parts])
            _, wanted = hashed_words([text])
            sizes = np.bincount(words.text, minlength=len(parts))
            place = np.repeat([p["start"] for p in parts], sizes) + np.arange(len(words.text)) - np.repeat(
                np.cumsum(sizes) - sizes, sizes)
            # A word of its own, which matches nothing, keeps tiles from running on into the next stretch.
            gaps = np.cumsum(sizes)[:-1]
            doc = np.insert(words.hashes, gaps, 0)
            tiles = greedy_tiles(doc, wanted.hashes, least_words, gaps + np.arange(len(gaps)))
            place = np.insert(place, gaps, -1)
            out.append({"coverage": sum(t[0] for t in tiles) / len(wanted.hashes),
                        "tiles": [{"words": n, "document": int(place[a]), "item": b} for n, a, b in tiles]})
        return pa.array(out, _TILED)

    return (pairs.select("doc_id", "text_hash", "item_id", tile("stretches", "item_text").alias("found"))
            .where(F.col("found.coverage") >= coverage)
            .select("doc_id", "text_hash", "item_id", "found.coverage", "found.tiles"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least_words: int = 5,
                      coverage: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item (see ``benchmark_passages``), with their columns as they are."""
    found = (benchmark_passages(documents, benchmark, least_words, coverage)
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct())
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("hash") == F.col("found_hash"))
    return rows.join(found, same, "left_anti").select("document.*")
