"""Order-sensitive per-key scans that stay parallel when one key is hot.

Spark has no row order, so every operator here takes explicit ``order_by``
columns, unique within a key.  A plain ``Window.partitionBy(key)`` would put
all rows of a key in one task; if one sensor or word holds a third of the
data, that task holds a third of the data.  Instead the rows are cut into
*chunks*: consecutive ranges of the order with about equally many rows each
(:func:`in_ranges`).  Each scan runs in two levels:

1. inside each (key, chunk) partition, a window gives the local result;
2. a small table with one row per (key, chunk), summed up from those same
   partitions, gives what earlier chunks of the key contribute (a count, a
   sum, a maximum, a last value), using a window over chunks only;

and an equi-join on (key, chunk) combines them.  The per-chunk table has one
row per key and chunk that holds rows.  Null keys form one group, as in
``GROUP BY``.

Only *hot* keys need chunks, and :func:`cut_hot_keys` cuts no others.  With ``hot_rows`` set, keys holding at most
that many rows keep a single chunk (so their per-chunk table has one row per
key and their offsets are zero) and only the keys above it are cut.  The hot
keys are found with one combinable count; there are at most
``total rows / hot_rows`` of them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import materialize

_CHUNK = "_chunk"
#: Column that ``in_ranges`` adds.
RANGE = "_range"
# Tables of keys with more rows than this are not broadcast.
_MOST_BROADCAST = 100_000


def in_ranges(df: DataFrame, order_by: Sequence[str], out: str = RANGE) -> DataFrame:
    """Add ``out``: the number of the row's range in ``order_by``, each range holding about equally many rows.

    There are as many ranges as shuffle partitions.  Spark finds their limits by sampling, so outlying clocks
    don't matter; the rows are written once, so that every later reader sees the same ranges.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(count, *order_by).withColumn(out, F.spark_partition_id().cast("bigint")))


def cut_hot_keys(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 hot_rows: int) -> tuple[DataFrame, Column | None]:
    """The rows, and the ``chunk`` to give the scans below, cut only where a key has more than ``hot_rows`` rows.

    One combinable count finds the hot keys.  Usually there are none: the rows come back as they are, with no chunk, and
    a scan shuffles them once, by key.  Otherwise only the rows of hot keys are dealt out by ranges of ``order_by``.
    ``df`` is read twice, so materialize it first if it is costly to compute.
    """
    hot = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows))
    found = hot.count()
    if not found:
        return df, None
    staged, enc = _encode_keys(df, keys)
    hot = _encode_keys(hot, keys)[0].select(*enc)
    side = F.broadcast(hot) if found <= _MOST_BROADCAST else hot
    cold = staged.join(side, enc, "left_anti").drop(*enc).withColumn(RANGE, F.lit(0).cast("bigint"))
    return cold.unionByName(in_ranges(staged.join(side, enc, "left_semi").drop(*enc), order_by)), F.col(RANGE)


def _encode_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add null-safe join keys: a null flag and a non-null stand-in per key column."""
    out, enc = df, []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        default = _default_for(types[k])
        out = out.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), default))
        enc += [f"_kn{i}", f"_kv{i}"]
    return out, enc


def _default_for(dt: T.DataType) -> Column:
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dt)


def _drop_enc(df: DataFrame, enc: Sequence[str]) -> DataFrame:
    return df.drop(*enc, _CHUNK)


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _prepare(df: DataFrame, keys: Sequence[str], chunk: Column | None, hot_rows: int | None = None):
    if chunk is None:
        chunk, hot_rows = F.lit(0).cast("bigint"), None
    staged, enc = _encode_keys(df, keys)
    if keys and hot_rows:
        hot = (staged.groupBy(*enc).agg(F.count(F.lit(1)).alias("_rows"))
               .where(F.col("_rows") > hot_rows).select(*enc, F.lit(True).alias("_hot")))
        staged = (staged.join(hot, on=enc, how="left")
                  .withColumn(_CHUNK, F.when(F.col("_hot"), chunk).otherwise(F.lit(0).cast("bigint")))
                  .drop("_hot"))
    else:
        staged = staged.withColumn(_CHUNK, chunk)
    return staged, enc


def _chunk_window(enc: Sequence[str], order_by) -> Window:
    return Window.partitionBy(*enc, _CHUNK).orderBy(*_order_cols(order_by))


def _across_chunks(enc: Sequence[str]) -> Window:
    w = Window.partitionBy(*enc) if enc else Window.partitionBy()
    return w.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def _attach(staged: DataFrame, per_chunk: DataFrame, enc: Sequence[str]) -> DataFrame:
    # Without keys the per-chunk table has one row per range.
    side = per_chunk if enc else F.broadcast(per_chunk)
    return staged.join(side, on=[*enc, _CHUNK], how="left")


def _plain(keys: Sequence[str], order_by) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*_order_cols(order_by))


def running_count(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  chunk: Column | None, out: str = "n", hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row among its key's rows in ``order_by``.

    ``chunk=None`` is for keys that are known to be small: a plain per-key window is used.
    """
    if chunk is None:
        return df.withColumn(out, F.row_number().over(_plain(keys, order_by)).cast("bigint"))
    staged, enc = _prepare(df, keys, chunk, hot_rows)
    local = staged.withColumn("_local", F.row_number().over(_chunk_window(enc, order_by)))
    per_chunk = (
        local.groupBy(*enc, _CHUNK).agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_before", F.coalesce(F.sum("_cnt").over(_across_chunks(enc)), F.lit(0)))
        .drop("_cnt")
    )
    joined = _attach(local, per_chunk, enc)
    return _drop_enc(joined.withColumn(out, (F.col("_local") + F.col("_before")).cast("bigint"))
                     .drop("_local", "_before"), enc)


def running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                chunk: Column | None, value: str, out: str = "running", inclusive: bool = True,
                hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one (or strictly before it)."""
    if chunk is None:
        upper = Window.currentRow if inclusive else -1
        frame = _plain(keys, order_by).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumn(out, F.coalesce(F.sum(value).over(frame), F.lit(0)))
    staged, enc = _prepare(df, keys, chunk, hot_rows)
    upper = Window.currentRow if inclusive else -1
    frame = _chunk_window(enc, order_by).rowsBetween(Window.unboundedPreceding, upper)
    local = staged.withColumn("_local", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    per_chunk = (
        local.groupBy(*enc, _CHUNK).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_s"))
        .withColumn("_before", F.coalesce(F.sum("_s").over(_across_chunks(enc)), F.lit(0)))
        .drop("_s")
    )
    joined = _attach(local, per_chunk, enc)
    return _drop_enc(joined.withColumn(out, F.col("_local") + F.col("_before")).drop("_local", "_before"), enc)


def running_max(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                chunk: Column | None, value: str, out: str = "running_max", inclusive: bool = True,
                hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's rows up to this one (or strictly before).

    Null when there is no such row.  With ``keys=[]`` this is a global prefix
    maximum, e.g. the greatest event time seen so far in arrival order.
    """
    if chunk is None:
        upper = Window.currentRow if inclusive else -1
        return df.withColumn(out, F.max(value).over(_plain(keys, order_by).rowsBetween(
            Window.unboundedPreceding, upper)))
    staged, enc = _prepare(df, keys, chunk, hot_rows)
    upper = Window.currentRow if inclusive else -1
    frame = _chunk_window(enc, order_by).rowsBetween(Window.unboundedPreceding, upper)
    local = staged.withColumn("_local", F.max(value).over(frame))
    per_chunk = (
        local.groupBy(*enc, _CHUNK).agg(F.max(value).alias("_m"))
        .withColumn("_before", F.max("_m").over(_across_chunks(enc)))
        .drop("_m")
    )
    joined = _attach(local, per_chunk, enc)
    return _drop_enc(joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before")))
                     .drop("_local", "_before"), enc)


def previous_value(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   chunk: Column | None, value: str, out: str = "previous", default=None,
                   hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order_by`` (``default`` for the first)."""
    if chunk is None:
        w = _plain(keys, order_by)
        prev = F.lag(F.col(value)).over(w)
        if default is not None:
            prev = F.when(F.row_number().over(w) == 1, F.lit(default)).otherwise(prev)
        return df.withColumn(out, prev)
    staged, enc = _prepare(df, keys, chunk, hot_rows)
    w = _chunk_window(enc, order_by)
    local = (staged.withColumn("_rn", F.row_number().over(w))
             .withColumn("_lag", F.lag(F.col(value)).over(w)))
    order_struct = F.struct(*_order_cols(order_by))
    per_chunk = (
        local.groupBy(*enc, _CHUNK).agg(F.max_by(F.struct(F.col(value).alias("v")), order_struct).alias("_last"))
        .withColumn("_prev_chunk", F.last("_last").over(_across_chunks(enc)))
        .select(*enc, _CHUNK, "_prev_chunk")
    )
    joined = _attach(local, per_chunk, enc)
    first_prev = F.when(F.col("_prev_chunk").isNotNull(), F.col("_prev_chunk.v"))
    if default is not None:
        first_prev = first_prev.otherwise(F.lit(default))
    result = joined.withColumn(out, F.when(F.col("_rn") == 1, first_prev).otherwise(F.col("_lag")))
    return _drop_enc(result.drop("_rn", "_lag", "_prev_chunk"), enc)


def last_known(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
               chunk: Column | None, value: str, out: str = "last_known") -> DataFrame:
    """Add ``out``: the latest ``value`` that is not null among the key's rows up to and including this one."""
    upto_here = (Window.unboundedPreceding, Window.currentRow)
    if chunk is None:
        return df.withColumn(out, F.last(value, ignorenulls=True).over(_plain(keys, order_by).rowsBetween(*upto_here)))
    staged, enc = _prepare(df, keys, chunk)
    local = staged.withColumn("_local", F.last(value, ignorenulls=True).over(
        _chunk_window(enc, order_by).rowsBetween(*upto_here)))
    named = F.when(F.col(value).isNotNull(), F.struct(*_order_cols(order_by)))
    per_chunk = (
        local.groupBy(*enc, _CHUNK).agg(F.max_by(value, named).alias("_v"))
        .withColumn("_before", F.last("_v", ignorenulls=True).over(_across_chunks(enc)))
        .drop("_v")
    )
    joined = _attach(local, per_chunk, enc)
    return _drop_enc(joined.withColumn(out, F.coalesce("_local", "_before")).drop("_local", "_before"), enc)


def count_below(df: DataFrame, value: str, out: str = "below") -> DataFrame:
    """Add ``out``: how many rows have a smaller ``value``, for a column without nulls.

    Rows are counted per distinct value first; the running total of these counts is taken over ranges of values, so no
    task sees them all.
    """
    counts = in_ranges(df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")), [value])
    below = running_sum(counts, [], [value], F.col(RANGE), "_rows", out=out, inclusive=False)
    return df.join(below.select(value, out), value)


def numbered(df: DataFrame, order_by: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Add ``out``: each row's 1-based position in the order of the whole table, with no task that sees all rows.

    Rows are dealt out by ranges, sorted there and written once; one row per range tells how many rows lie before
    it.  ``order_by`` should leave no ties, or rows that tie may change places from run to run.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _order_cols(order_by)
    # The generated number holds the range in its upper bits and the row's place in the range in the lower 33.
    placed = materialize(df.repartitionByRange(count, *order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_place", 33)))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(before), "_part").withColumn(out, F.col("_before") + place + 1)
            .drop("_part", "_place", "_before"))
