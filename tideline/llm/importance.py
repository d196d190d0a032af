"""Draw documents that look like a target: importance resampling over hashed word n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tokens import text_parts
from tideline.operators.ordered import numbered
from tideline.session import materialize

#: What each byte becomes: A-Z in lower case, digits, letters and all bytes beyond ASCII as they are, others a blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def ngram_hashes(text: bytes, longest: int, reach: int = 1 << 22) -> Iterator[np.ndarray]:
    """The crc32 of every run of 1 to ``longest`` words, joined by blanks; about ``reach`` bytes of text at a time.

    A checksum can be carried on, so a run's hash is that of the run without its last word, extended by that word.
    """
    data, first, kept = text.translate(_WORD_BYTES), 0, []
    while first < len(data):
        last = data.find(b" ", first + reach)
        last = len(data) if last < 0 else last
        words = kept + data[first:last].split()
        runs = list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                runs = list(map(crc32, words[n - 1:], map(crc32, repeat(b" "), runs)))
            yield np.array(runs[max(0, len(kept) - n + 1):], np.int64)  # those before lie in the part before
        kept, first = words[max(0, len(words) - longest + 1):], last


def _texts(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def ngram_counts(df: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word n-grams of all texts fall into each bucket; every task sends one number per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for _, texts in text_parts(batch):
                for text in texts:
                    for hashes in ngram_hashes(text, longest):
                        counts.update((hashes % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["bucket", "n"])

    rows = _texts(df).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(buckets, np.int64)
    found[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier the target is to hit it (one added to each count)."""
    size, total, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resampled(documents: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000,
              min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those that look like ``target`` being likelier to be drawn.

    A document's ``weight`` is the mean gain of its word n-grams' buckets; its ``score`` adds Gumbel noise made from
    ``seed`` and ``doc_id``, so that the highest scores are a random draw in proportion to the weights.  Returns
    ``doc_id, n_features, weight, score, rank`` for every document; ``rank`` counts those drawn from 1 and is null
    for the others.  Only documents of ``min_words`` words or more are drawn.  Null and empty texts have no features
    and weight 0; repeated rows are rows like any other; long texts are read whole, a part at a time.
    """
    gains = bucket_gains(ngram_counts(documents, longest, buckets), ngram_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch):
                rows = []
                for text in texts:
                    words = features = total = 0
                    for i, hashes in enumerate(ngram_hashes(text, longest)):
                        words += len(hashes) if i % longest == 0 else 0
                        features += len(hashes)
                        total += int(gains[hashes % buckets].sum())
                    rows.append((words, features, total // features if features else 0))
                columns = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)],
                                                 ["doc_id", "words", "n_features", "weight"])

    weighed = (_texts(documents, F.col("doc_id").cast("bigint").alias("doc_id"))
               .mapInArrow(weigh, "doc_id bigint, words bigint, n_features bigint, weight bigint"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    enough = F.col("words") >= min_words
    placed = numbered(materialize(scored), [enough.desc(), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = placed.where(enough).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
