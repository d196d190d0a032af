"""Aggregations: word counts, keyed sums, global reductions, whole-group reductions, distinct rows.

All use Spark's built-in aggregates, which combine partially on the map side
before the shuffle, so a hot key costs one partial row per task rather than
all its rows.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tideline.functions.text import split_words


def word_counts(lines: DataFrame, text: str = "value", word: str = "word", out: str = "counts") -> DataFrame:
    """Occurrences of every word over all lines; case, tabs and Unicode forms are kept."""
    return (lines.select(F.explode(split_words(F.col(text))).alias(word))
            .groupBy(word).agg(F.count(F.lit(1)).alias(out)))


def keyed_sum(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key (null keys form one group)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def global_reduce(df: DataFrame, aggs: Sequence[Column], count_name: str = "_rows") -> DataFrame:
    """Reduce all rows to one; an empty input gives no row rather than a row of nulls."""
    return (df.agg(*aggs, F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 0).drop(count_name))


def reduce_group(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Reduce each key's rows to one row with built-in aggregates (combinable, so skew-safe)."""
    return df.groupBy(*keys).agg(*aggs)


def process_group(df: DataFrame, keys: Sequence[str], fn: Callable[[Iterator[pa.RecordBatch]], Sequence], results: str) -> DataFrame:
    """One row per key: the values that ``fn`` returns after it has seen all rows of the key.

    For logic that built-in aggregates can't express.  ``fn`` gets the rows in Arrow batches, in no given order, so a
    group of any size passes through one task without being held there.  ``results`` names and types the values.
    """
    given = df.select(*keys).schema
    schema = T.StructType([*given.fields, *T.StructType.fromDDL(results).fields])
    columns = to_arrow_schema(schema)

    def one_row(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [*(k.as_py() for k in key), *fn(batches)]
        yield pa.RecordBatch.from_arrays([pa.array([v], c.type) for v, c in zip(values, columns)], names=columns.names)

    # Spark reads from these hints that the function takes batches; they must be types, not text.
    one_row.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return df.groupBy(*keys).applyInArrow(one_row, schema)


def line_totals(lines: DataFrame, key: str = "path", text: str = "value") -> DataFrame:
    """Per file: number of lines and number of words (as :func:`word_counts` splits them)."""
    sized = lines.select(key, F.size(split_words(F.col(text))).alias("words"))

    def totals(batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
        rows = words = 0
        for batch in batches:
            rows += batch.num_rows
            words += pc.sum(batch.column("words"), min_count=0).as_py()
        return rows, words

    return process_group(sized, [key], totals, "lines bigint, tokens bigint")


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key; which one is open."""
    return df.dropDuplicates(list(keys))


def first_by_order(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str], out: str) -> DataFrame:
    """Per key, ``value`` of the earliest row in ``order_by`` (a deterministic distinct)."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*order_by)).alias(out))


def last_write_wins(df: DataFrame, keys: Sequence[str], value: str, order_by: str) -> DataFrame:
    """Per key, the value of the write with the greatest ``order_by`` (e.g. hash fields)."""
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order_by)).alias(value))


def top_ranked(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], most: int, out: str = "rank") -> DataFrame:
    """Per key, the first ``most`` rows in ``order_by`` with their rank from 1.

    Spark keeps only each task's first rows of a key before the shuffle, so a hot key sends few rows.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(out, place).where(F.col(out) <= most)


def reduce_pairwise(df: DataFrame, keys: Sequence[str], value: str, fn, value_type: str,
                    out: str | None = None) -> DataFrame:
    """Reduce each key's values with a user function of two values (associative, like a sum).

    The function runs twice, as a combiner would: first over each partition's
    values of a key, then over the partial results per key.  A hot key's final
    group therefore holds at most one partial per partition.  An empty input
    gives no row.
    """
    import functools

    import pandas as pd

    out = out or value
    group = list(keys) or ["_all"]
    staged = df.select(*keys, value) if keys else df.select(F.lit(0).alias("_all"), value)
    key_schema = [f for f in staged.schema.fields if f.name in group]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_schema] + [f"{out} {value_type}"])

    def reduce_frame(pdf: pd.DataFrame, column: str) -> pd.DataFrame:
        grouped = pdf.groupby(group, dropna=False, sort=False)[column]
        rows = [(*_null_keys(k if isinstance(k, tuple) else (k,)), functools.reduce(fn, vals.tolist()))
                for k, vals in grouped]
        return pd.DataFrame(rows, columns=[*group, out])

    def partials(batches):
        frames = [b for b in batches if len(b)]
        if frames:
            yield reduce_frame(pd.concat(frames), value)

    merged = staged.mapInPandas(partials, schema).groupBy(*group).applyInPandas(
        lambda pdf: reduce_frame(pdf, out), schema)
    return merged if keys else merged.drop("_all")


def _null_keys(values: tuple) -> tuple:
    """pandas reports a null group key as NaN; give it back as null."""
    return tuple(None if isinstance(v, float) and v != v else v for v in values)
