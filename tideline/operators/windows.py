"""Time windows (tumbling, sliding, session), count windows and window functions.

Time windows are epoch-aligned and half-open, ``[start, end)``; empty windows
produce nothing.  Event-time windows work on epoch milliseconds and report
their bounds as timestamps.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import millis_to_timestamp
from tideline.operators.aggregates import process_group
from tideline.operators.ordered import _CHUNK, _encode_keys, _prepare, running_count, running_sum
from tideline.operators.watermark import lateness_class, on_time


def assign_windows(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int | None = None,
                   start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """One row per (row, window containing it): ``ceil(size / slide)`` windows when sliding.

    Windows whose limits don't fit 64 bits are left out.  Window limits outside the years 1 to 9999 become null
    timestamps in the jobs' results.
    """
    slide = slide_ms or size_ms
    t = F.col(ts_ms)
    latest = F.try_subtract(t, F.pmod(t, F.lit(slide)))
    if slide == size_ms:
        staged = df.withColumn(start, latest)
    else:
        steps = F.sequence(F.lit(0), F.lit(-(-size_ms // slide) - 1))
        staged = (df.withColumn(start, F.explode(F.transform(
            steps, lambda i: F.try_subtract(latest, i.cast("bigint") * slide))))
            .where(t - F.col(start) < size_ms))
    return staged.withColumn(end, F.try_add(F.col(start), F.lit(size_ms))).where(F.col(end).isNotNull())


def _bounds(df: DataFrame, start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    return (df.withColumn("window_start", millis_to_timestamp(F.col(start)))
            .withColumn("window_end", millis_to_timestamp(F.col(end))))


def event_window_sets(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                      slide_ms: int | None = None, watermark: str | None = "watermark") -> DataFrame:
    """Per key and event-time window, the ascending distinct event times of contributing rows.

    With a ``watermark`` column, a row contributes to a window only while the
    watermark is below the window's last instant; late rows are left out.
    The set of a window holds at most one value per millisecond of the window.
    """
    w = assign_windows(df, ts_ms, size_ms, slide_ms)
    if watermark:
        w = w.where(on_time(watermark, "window_end_ms"))
    agg = (w.groupBy(*keys, "window_start_ms", "window_end_ms")
           .agg(F.sort_array(F.collect_set(F.col(ts_ms))).alias("ts_set")))
    return _bounds(agg).select(*keys, "window_start", "window_end", "ts_set")


def event_window_agg(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int, aggs: Sequence[Column],
                     slide_ms: int | None = None, watermark: str | None = "watermark") -> DataFrame:
    """Per key and event-time window, built-in aggregates over the contributing rows."""
    w = assign_windows(df, ts_ms, size_ms, slide_ms)
    if watermark:
        w = w.where(on_time(watermark, "window_end_ms"))
    agg = w.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)
    names = [c for c in agg.columns if c not in (*keys, "window_start_ms", "window_end_ms")]
    return _bounds(agg).select(*keys, "window_start", "window_end", *names)


def sliding_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int, slide_ms: int,
                   out: str = "counts") -> DataFrame:
    """Rows per key and sliding window (``window_start_ms``), each row counted once.

    Windows are made of panes as long as the slide, so only one count per key and pane is copied into the windows
    that hold the pane, not every row.  ``size_ms`` must be a multiple of ``slide_ms``.
    """
    if size_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    pane = F.try_subtract(F.col(ts_ms), F.pmod(F.col(ts_ms), F.lit(slide_ms))).alias("_pane")
    panes = df.groupBy(*keys, pane).agg(F.count(F.lit(1)).alias("_rows"))
    return (assign_windows(panes, "_pane", size_ms, slide_ms).groupBy("window_start_ms", *keys)
            .agg(F.sum("_rows").alias(out)))


def lateness_firings(df: DataFrame, keys: Sequence[str], ts_ms: str, arrival_order: Sequence[str],
                     size_ms: int, allowed_ms: int, watermark: str = "watermark") -> DataFrame:
    """Every emission of windows that stay open ``allowed_ms`` for late rows.

    A window first emits its on-time rows when the watermark passes its last
    instant (or at the end of input).  Each late row then re-emits the full
    set with itself added; rows later than the allowed lateness are dropped.
    A window with only late rows starts with a late emission.  Output: keys,
    window_start, window_end, firing (1, 2, ...), is_late, ts_set.
    """
    w = assign_windows(df, ts_ms, size_ms)
    w = w.withColumn("_class", lateness_class(watermark, "window_end_ms", allowed_ms)) \
        .where(F.col("_class") != "dropped")
    win_keys = [*keys, "window_start_ms", "window_end_ms"]
    on_time_sets = (w.where(F.col("_class") == "on_time").groupBy(*win_keys)
                    .agg(F.sort_array(F.collect_set(F.col(ts_ms))).alias("_base")))
    late = w.where(F.col("_class") == "late")
    enc_late, enc = _encode_keys(late, win_keys)
    order = Window.partitionBy(*enc).orderBy(*[F.col(c) for c in arrival_order])
    late_runs = (enc_late
                 .withColumn("_rank", F.row_number().over(order))
                 .withColumn("_seen", F.collect_set(F.col(ts_ms)).over(
                     order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                 .drop(*enc))
    base_emission = on_time_sets.select(*win_keys, F.lit(1).alias("firing"), F.lit(False).alias("is_late"),
                                        F.col("_base").alias("ts_set"))
    base = on_time_sets.select(*[F.col(c).alias(f"_b_{c}") for c in win_keys], "_base")
    null_safe = [late_runs[c].eqNullSafe(base[f"_b_{c}"]) for c in win_keys]
    late_emissions = (late_runs.join(base, on=null_safe, how="left")
                      .select(*[late_runs[c] for c in win_keys],
                              (F.col("_rank") + F.when(F.col("_base").isNotNull(), 1).otherwise(0))
                              .cast("int").alias("firing"),
                              F.lit(True).alias("is_late"),
                              F.array_sort(F.array_union(F.coalesce(F.col("_base"), F.array().cast("array<bigint>")),
                                                         F.col("_seen"))).alias("ts_set")))
    return _bounds(base_emission.unionByName(late_emissions)).select(
        *keys, "window_start", "window_end", "firing", "is_late", "ts_set")


def sessions(df: DataFrame, keys: Sequence[str], ts_ms: str, tiebreak: str, gap_ms: int, chunk: Column | None,
             aggs: Sequence[Column], end_pad_ms: int | None = None, hot_rows: int | None = None) -> DataFrame:
    """Per key, sessions of rows whose event times are at most ``gap_ms`` apart.

    Rows exactly ``gap_ms`` apart share a session.  ``chunk`` must be monotonic
    in ``ts_ms``.  One chunked scan finds each row's session start: inside a
    (key, chunk) partition a row starts a session when the gap to the row
    before exceeds ``gap_ms``; a small per-chunk table (first and last time,
    latest local start) settles the first row of each chunk and carries the
    latest start into later chunks.  Output: keys, session_start and
    session_end (last time + ``end_pad_ms``, default the gap) as timestamps,
    plus ``aggs``.
    """
    pad = gap_ms if end_pad_ms is None else end_pad_ms
    t = F.col(ts_ms)

    def apart(later: Column, earlier: Column) -> Column:
        return F.coalesce(F.try_subtract(later, earlier) > gap_ms, F.lit(True))  # null: too far for 64 bits

    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(t, F.col(tiebreak))
        starts = F.when(F.lag(t).over(w).isNull() | (apart(t, F.lag(t).over(w))), t)
        assigned = df.withColumn("_start", starts).withColumn(
            "_session", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    else:
        staged, enc = _prepare(df, keys, chunk, hot_rows)
        w = Window.partitionBy(*enc, _CHUNK).orderBy(t, F.col(tiebreak))
        local = (staged.withColumn("_rn", F.row_number().over(w))
                 .withColumn("_lag", F.lag(t).over(w))
                 .withColumn("_start_local", F.when((F.col("_rn") > 1) & (apart(t, F.col("_lag"))), t))
                 .withColumn("_latest_local", F.max("_start_local").over(
                     w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        across = (Window.partitionBy(*enc) if enc else Window.partitionBy()).orderBy(_CHUNK)
        summary = (local.groupBy(*enc, _CHUNK).agg(F.min(t).alias("_first"), F.max(t).alias("_last"),
                                                    F.max("_start_local").alias("_chunk_latest"))
                   .withColumn("_prev_last", F.lag("_last").over(across))
                   .withColumn("_first_starts",
                               F.col("_prev_last").isNull() | (apart(F.col("_first"), F.col("_prev_last"))))
                   .withColumn("_chunk_start", F.greatest(F.when(F.col("_first_starts"), F.col("_first")),
                                                          F.col("_chunk_latest")))
                   .withColumn("_carried", F.max("_chunk_start").over(
                       across.rowsBetween(Window.unboundedPreceding, -1)))
                   .select(*enc, _CHUNK, "_first", "_first_starts", "_carried"))
        joined = local.join(summary, on=[*enc, _CHUNK], how="left")
        session = F.greatest(F.col("_latest_local"), F.when(F.col("_first_starts"), F.col("_first")),
                             F.col("_carried"))
        assigned = joined.withColumn("_session", session)
    grouped = assigned.groupBy(*keys, "_session").agg(F.max(ts_ms).alias("_last_ts"), *aggs)
    names = [c for c in grouped.columns if c not in (*keys, "_session", "_last_ts")]
    return grouped.select(*keys, millis_to_timestamp("_session").alias("session_start"),
                          millis_to_timestamp(F.try_add(F.col("_last_ts"), F.lit(pad))).alias("session_end"), *names)


def count_tumbling(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column | None, size: int,
                   value: str | None = None, block: str = "block", out: str = "counts",
                   hot_rows: int | None = None) -> DataFrame:
    """Per key, aggregate every ``size`` consecutive rows; an incomplete last block never fires.

    Without ``value`` every row counts 1, so a block fires at each ``size``-th
    row with the count ``size`` and no grouping is needed.
    """
    numbered = running_count(df, keys, order_by, chunk, out="_n", hot_rows=hot_rows)
    if value is None:
        return numbered.where(F.col("_n") % size == 0).select(
            *keys, (F.col("_n") / F.lit(size)).cast("bigint").alias(block), F.lit(size).cast("bigint").alias(out))
    val = F.col(value)
    blocks = numbered.withColumn(block, F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint") + 1)
    return (blocks.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_rows"), F.sum(val).cast("bigint").alias(out))
            .where(F.col("_rows") == size).drop("_rows"))


def count_sliding(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column | None, size: int,
                  slide: int, value: str | None = None, firing: str = "firing", out: str = "counts",
                  hot_rows: int | None = None) -> DataFrame:
    """Per key, on every ``slide``-th row, aggregate the last ``size`` rows or fewer.

    Uses running sums: the window sum at row n is S(n) - S(n - size), where
    S(n - size) comes from an equi-join on (key, position), so no task needs
    more than one chunk of a key.  Without ``value`` every row counts 1 and
    the sum is simply ``min(n, size)``.
    """
    if value is None:
        numbered = running_count(df, keys, order_by, chunk, out="_n", hot_rows=hot_rows)
        return numbered.where(F.col("_n") % slide == 0).select(
            *keys, (F.col("_n") / F.lit(slide)).cast("bigint").alias(firing),
            F.least(F.col("_n"), F.lit(size)).cast("bigint").alias(out))
    staged = df.withColumn("_val", F.col(value))
    numbered = running_count(staged, keys, order_by, chunk, out="_n", hot_rows=hot_rows)
    summed = running_sum(numbered, keys, order_by, chunk, "_val", out="_s", hot_rows=hot_rows)
    fired = summed.where(F.col("_n") % slide == 0)
    enc_fired, enc = _encode_keys(fired, keys)
    earlier, _ = _encode_keys(summed, keys)
    earlier = earlier.select(*enc, (F.col("_n") + F.lit(size)).alias("_n"), F.col("_s").alias("_s_before"))
    joined = enc_fired.join(earlier, on=[*enc, "_n"], how="left")
    return joined.select(*keys, (F.col("_n") / F.lit(slide)).cast("bigint").alias(firing),
                         (F.col("_s") - F.coalesce(F.col("_s_before"), F.lit(0))).cast("bigint").alias(out))


def clock_window_counts(df: DataFrame, keys: Sequence[str], clock: str, size: str, slide: str | None = None,
                        out: str = "counts") -> DataFrame:
    """Row counts per key and processing-time window of a recorded clock column."""
    win = F.window(F.col(clock), size, slide) if slide else F.window(F.col(clock), size)
    return (df.groupBy(*keys, win.alias("_w")).agg(F.count(F.lit(1)).alias(out))
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out))


def window_reduce(df: DataFrame, keys: Sequence[str], clock: str, size: str, value: str,
                  reducer: Callable[[Column, Column], Column] | None = None, zero: Column | None = None,
                  aggregate: Callable[[Column], Column] | None = None, out: str = "counts") -> DataFrame:
    """Pairwise reduction of ``value`` per key and window of ``clock``.

    With ``aggregate`` (a built-in such as ``F.sum``, ``F.max``) the reduction
    is Spark's own incremental one: partial results per task, merged after the
    shuffle, so a hot key never buffers its values.  Otherwise ``reducer``
    combines two values as column expressions and is folded, from ``zero``,
    over the window's collected values.
    """
    win = F.window(F.col(clock), size).alias("_w")
    if aggregate is not None:
        grouped = df.groupBy(*keys, win).agg(aggregate(F.col(value)).alias(out))
    else:
        grouped = df.groupBy(*keys, win).agg(F.aggregate(F.collect_list(F.col(value)), zero, reducer).alias(out))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out)


def window_process(df: DataFrame, keys: Sequence[str], clock: str, size: str,
                   fn: Callable[[Column], Column], out: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Give ``fn`` all rows of each key and window, as an array of row structs, and keep its result.

    ``fn`` maps the array column to a result column (for example ``F.size``
    or an ``F.aggregate`` fold), so it runs as a generated expression over the
    window's rows.  All rows of one window meet in one task.
    """
    cols = list(fields) if fields else [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys, F.window(F.col(clock), size).alias("_w")).agg(
        F.collect_list(F.struct(*cols)).alias("_rows"))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          fn(F.col("_rows")).alias(out))


def window_process_batches(df: DataFrame, keys: Sequence[str], clock: str, size: str,
                           fn: Callable[[Iterator[pa.RecordBatch]], Sequence], results: str) -> DataFrame:
    """``(keys, window_start, window_end, results)``: what ``fn`` returns after it has seen all rows of a key's window.

    The rows come in Arrow batches, so a large window passes through its task without being held there.  Each window
    costs a call of Python: for very many small ones, :func:`window_process` is much faster.
    """
    window = F.window(F.col(clock), size)
    staged = df.withColumn("_w", window).withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
    return process_group(staged.drop("_w"), [*keys, "window_start", "window_end"], fn, results)
