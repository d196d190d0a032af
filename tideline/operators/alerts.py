"""Per-key alert operators replayed over a table in arrival order.

Both keep one small piece of state per key in their streaming form (see
:mod:`tideline.streaming.keyed`); here the same state machines are expressed
with parallel scans, so a sensor sending a third of all readings is split
across many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.ordered import _CHUNK, _prepare, previous_value


def jump_alerts(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column | None, value: str,
                threshold: float = 10.0, initial: float | None = 0.0, mode: str = "previous_abs",
                previous: str = "previous", hot_rows: int | None = None) -> DataFrame:
    """Rows whose value jumps by more than ``threshold`` over the key's previous value.

    ``mode="previous_abs"`` alerts when ``v - |prev| > threshold`` (drops never
    alert); ``mode="absolute"`` alerts when ``|v - prev| > threshold``.  The
    previous value of a key's first row is ``initial``; with ``initial=None``
    the first row never alerts.  Adds ``previous`` to the alert rows.
    """
    with_prev = previous_value(df, keys, order_by, chunk, value, out=previous, default=initial, hot_rows=hot_rows)
    v, p = F.col(value), F.col(previous)
    cond = (v - F.abs(p) > threshold) if mode == "previous_abs" else (F.abs(v - p) > threshold)
    return with_prev.where(p.isNotNull() & cond)


def rise_alerts(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column | None, value: str,
                clock: str, timer_ms: int = 1000, zero_resets: bool = True, out: str = "alert_at",
                hot_rows: int | None = None) -> DataFrame:
    """Alerts when a key's value keeps rising for ``timer_ms`` of ``clock`` without a drop.

    State per key: the previous value p (starts at 0) and an optional
    deadline.  For each row in order, a deadline at or before the row's clock
    fires first.  Then a row with ``v <= p`` (or ``p == 0`` when
    ``zero_resets``) clears the deadline, and a rise sets one at
    ``clock + timer_ms`` if none is pending.  A deadline still pending after
    the key's last row fires.  ``clock`` must not decrease along ``order_by``.

    Rows between two resets form a *run*; the deadlines of a run depend only
    on its rows and on the clock of the reset that ends it (the clock of the
    row after the run's last row), so runs are folded independently with
    ``F.aggregate`` over the run's clocks.  Output: keys, ``out``.
    """
    staged, enc = _prepare(df, keys, chunk, hot_rows)
    v = F.col(value)
    w = Window.partitionBy(*enc, _CHUNK).orderBy(*[F.col(c) for c in order_by])

    def resets(cur: Column, prev: Column) -> Column:
        return (cur <= prev) | (prev == 0) if zero_resets else (cur <= prev)

    clock_us = F.unix_micros(F.col(clock))
    local = (staged.withColumn("_rn", F.row_number().over(w))
             .withColumn("_lag", F.lag(v).over(w))
             .withColumn("_c", clock_us)
             .withColumn("_lead_c", F.lead(clock_us).over(w))
             .withColumn("_reset_local", F.when(F.col("_rn") > 1, resets(v, F.col("_lag")).cast("int"))
                         .otherwise(F.lit(0)))
             .withColumn("_resets_local", F.sum("_reset_local").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    order_struct = F.struct(*[F.col(c) for c in order_by])
    if chunk is None:
        # One chunk per key: nothing comes before it, so its first row compares with the initial 0.
        first_reset = resets(v, F.lit(0.0)).cast("int")
        numbered = (local
                    .withColumn("_reset", F.when(F.col("_rn") == 1, first_reset).otherwise(F.col("_reset_local")))
                    .withColumn("_run", F.sum("_reset").over(w.rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)))
                    .withColumn("_next_c", F.col("_lead_c")))
    else:
        across = (Window.partitionBy(*enc) if enc else Window.partitionBy()).orderBy(_CHUNK)
        summary = (local.groupBy(*enc, _CHUNK).agg(
            F.min_by(v, order_struct).alias("_first_v"), F.max_by(v, order_struct).alias("_last_v"),
            F.min_by(F.col("_c"), order_struct).alias("_first_c"), F.sum("_reset_local").alias("_rest_resets"))
            .withColumn("_prev_last", F.coalesce(F.lag("_last_v").over(across), F.lit(0.0)))
            .withColumn("_first_reset", resets(F.col("_first_v"), F.col("_prev_last")).cast("int"))
            .withColumn("_before", F.coalesce(F.sum(F.col("_first_reset") + F.col("_rest_resets")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_next_first_c", F.lead("_first_c").over(across))
            .select(*enc, _CHUNK, "_prev_last", "_first_reset", "_before", "_next_first_c"))
        joined = local.join(summary, on=[*enc, _CHUNK], how="left")
        numbered = (joined
                    .withColumn("_reset", F.when(F.col("_rn") == 1, F.col("_first_reset"))
                                .otherwise(F.col("_reset_local")))
                    .withColumn("_run", F.col("_before") + F.col("_first_reset") + F.col("_resets_local"))
                    .withColumn("_next_c", F.coalesce(F.col("_lead_c"), F.col("_next_first_c"))))
    runs = numbered.groupBy(*enc, "_run").agg(
        F.first(F.struct(*[F.col(k) for k in keys])).alias("_key"),
        F.max_by(F.col("_next_c"), order_struct).alias("_end_clock"),
        F.sort_array(F.collect_list(F.when(F.col("_reset") == 0, F.struct(*[F.col(c) for c in order_by],
                                                                          F.col("_c").alias("c"))))).alias("_rising"),
    )
    timer_us = F.lit(timer_ms * 1000)
    init = F.struct(F.lit(None).cast("bigint").alias("d"), F.array().cast("array<bigint>").alias("fired"))

    def step(acc: Column, row: Column) -> Column:
        c = row["c"]
        d = acc["d"]
        fired = acc["fired"]
        return (F.when(d.isNull(), F.struct((c + timer_us).alias("d"), fired.alias("fired")))
                .when(c >= d, F.struct((c + timer_us).alias("d"), F.concat(fired, F.array(d)).alias("fired")))
                .otherwise(acc))

    folded = runs.withColumn("_state", F.aggregate(F.col("_rising"), init, step))
    d, end = F.col("_state.d"), F.col("_end_clock")
    final = F.when(d.isNotNull() & (end.isNull() | (end >= d)), F.concat(F.col("_state.fired"), F.array(d))) \
        .otherwise(F.col("_state.fired"))
    return (folded.select("_key", F.explode(final).alias("_alert"))
            .select(*[F.col(f"_key.{k}").alias(k) for k in keys], F.timestamp_micros("_alert").alias(out)))


def silence_alerts(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column | None, clock: str, now,
                   longest_s: float, hot_rows: int | None = None) -> DataFrame:
    """``(keys, silent_from, silent_until)``: where a key's next row comes more than ``longest_s`` later.

    The last row of a key counts too if ``now`` is that far beyond it; then ``silent_until`` is null.
    """
    longest = F.lit(int(longest_s * 1_000_000))
    told = previous_value(df, keys, order_by, chunk, clock, out="silent_from", hot_rows=hot_rows)
    ended = (told.where(F.unix_micros(clock) - F.unix_micros("silent_from") > longest)
             .select(*keys, "silent_from", F.col(clock).alias("silent_until")))
    last = df.groupBy(*keys).agg(F.max(clock).alias("silent_from"))
    open_ = last.where(F.unix_micros(F.lit(now)) - F.unix_micros("silent_from") > longest)
    return ended.unionByName(open_.withColumn("silent_until", F.lit(None).cast("timestamp")))
