"""Record-at-a-time transforms: projections, word splitting, filters, labels, routes and merges."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import double_text, split_words, utf16_length


def explode_words(df: DataFrame, text: str = "value", keep: Sequence[str] = (), word: str = "word",
                  pos: str | None = "pos") -> DataFrame:
    """One row per word of ``text`` (split at single spaces, trailing empties dropped).

    ``pos`` is the 1-based position of the word in its line.  ``keep`` columns
    are carried along.  The split and explode run inside generated code.
    """
    tokens = split_words(F.col(text))
    if pos is None:
        return df.select(*keep, F.explode(tokens).alias(word))
    return (df.select(*keep, F.posexplode(tokens).alias("_p", word))
            .withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p")
            .select(*keep, pos, word))


def java_split(line: str) -> list[str]:
    """Python twin of :func:`tideline.functions.text.split_words` for per-partition functions."""
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ")


def words_by_partition(df: DataFrame, id_col: str = "line_id", text: str = "value") -> DataFrame:
    """Split lines into (id, pos, word) with a function called once per data partition.

    The function receives the partition as Arrow batches and returns Arrow
    batches, so the data crosses into Python in columnar form.  Partitioning
    does not change the result.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col).to_pylist()
            lines = batch.column(text).to_pylist()
            out_ids, out_pos, out_words = [], [], []
            for i, line in zip(ids, lines):
                if line is None:
                    continue
                for p, w in enumerate(java_split(line), start=1):
                    out_ids.append(i)
                    out_pos.append(p)
                    out_words.append(w)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_ids, pa.int64()), pa.array(out_pos, pa.int32()), pa.array(out_words, pa.string())],
                names=[id_col, "pos", "word"],
            )

    return df.select(id_col, text).mapInArrow(split_partition, f"{id_col} bigint, pos int, word string")


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Call ``fn`` once per partition with its Arrow batches."""
    return df.mapInArrow(fn, schema)


def scale(df: DataFrame, column: str, factor: float, out: str) -> DataFrame:
    """One output per input: ``column * factor``."""
    return df.withColumn(out, F.col(column) * F.lit(factor))


def longer_than(df: DataFrame, text: str, n: int) -> DataFrame:
    """Rows whose text is longer than ``n`` UTF-16 code units (the JVM's ``String.length``)."""
    return df.where(utf16_length(text) > n)


def label_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "labels") -> DataFrame:
    """Give each row the list of labels whose predicate holds."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.withColumn(out, F.filter(arr, lambda x: x.isNotNull()))


def select_labels(df: DataFrame, wanted: Sequence[str], labels: str = "labels") -> DataFrame:
    """Rows carrying at least one of the wanted labels."""
    return df.where(F.arrays_overlap(F.col(labels), F.array(*[F.lit(w) for w in wanted])))


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, out: str = "route") -> DataFrame:
    """First-match routing: each row gets the name of the first rule it passes, else ``default``."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def split_routes(df: DataFrame, names: Sequence[str], route_col: str = "route") -> Mapping[str, DataFrame]:
    """One DataFrame per route name (use inside one ``foreachBatch`` to read the input once)."""
    return {name: df.where(F.col(route_col) == name) for name in names}


def temperature_routes(df: DataFrame, value: str = "temperature", low_limit: float = 32.0) -> DataFrame:
    """Readings split three ways: 'negative' (v < 0), 'low' (0 < v < low_limit), else 'main'.

    Exactly 0 goes to 'main'.  Negative readings carry the message
    ``' le one =  '`` followed by the value as the shortest decimal.
    """
    v = F.col(value)
    routed = route(df, [("negative", v < 0), ("low", (v > 0) & (v < low_limit))], "main")
    return routed.withColumn(
        "message", F.when(F.col("route") == "negative", F.concat(F.lit(" le one =  "), double_text(v))))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge same-typed inputs, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
            right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge two differently typed inputs with one function per side and no shared state."""
    return left_fn(left).unionByName(right_fn(right))
