"""Bounded-delay watermarks replayed over a table in arrival order.

A row's watermark is the greatest event time among rows that arrived before
it, minus a delay; before any row it is minus infinity (null here).  This is
the watermark of a streaming job that advances after every record, which a
table can replay exactly.  The prefix maximum over arrival order is computed
with :func:`tideline.operators.ordered.running_max` over arrival chunks, so
no task ever holds the whole feed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.ordered import running_max


def arrival_watermark(df: DataFrame, event_ms: str, arrival_order: Sequence[str], chunk: Column | None,
                      delay_ms: int, out: str = "watermark") -> DataFrame:
    """Add ``out``: greatest ``event_ms`` of strictly earlier arrivals, minus ``delay_ms``."""
    prior = running_max(df, [], arrival_order, chunk, event_ms, out="_prior_max", inclusive=False)
    return prior.withColumn(out, F.try_subtract(F.col("_prior_max"), F.lit(delay_ms))).drop("_prior_max")


def on_time(watermark: Column | str, window_end_ms: Column | str) -> Column:
    """A row counts for a window while its watermark is below the window's last instant."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    return wm.isNull() | (wm < end - 1)


def lateness_class(watermark: Column | str, window_end_ms: Column | str, allowed_ms: int) -> Column:
    """'on_time', 'late' (within the allowed lateness) or 'dropped' for a row and window."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    return (F.when(on_time(wm, end), F.lit("on_time"))
            .when(F.coalesce(F.try_subtract(wm, F.lit(allowed_ms)) < end - 1, F.lit(True)), F.lit("late"))
            .otherwise(F.lit("dropped")))


def delay_losses(df: DataFrame, keys: Sequence[str], event_ms: str, latest: str, size_ms: int,
                 delays_s: Sequence[int]) -> DataFrame:
    """One row per watermark delay: the rows it would lose, and the windows it would damage or lose whole.

    ``latest`` is the greatest event time that arrived before a row (a watermark without delay).  Each row is read once
    for all delays: counts per key and window are taken first, then added up.
    """
    t = F.col(event_ms)
    end = F.try_add(t - F.pmod(t, F.lit(size_ms)), F.lit(size_ms))
    behind = F.try_subtract(F.col(latest), end - 1)
    lost = [F.count_if(behind >= delay * 1000).alias(f"_lost{i}") for i, delay in enumerate(delays_s)]
    per_window = df.groupBy(*keys, end.alias("_end")).agg(F.count(F.lit(1)).alias("_rows"), *lost)
    totals = per_window.agg(*(F.struct(
        F.lit(delay).alias("delay_seconds"),
        F.coalesce(F.sum(f"_lost{i}"), F.lit(0)).alias("lost_rows"),
        F.count_if(F.col(f"_lost{i}") > 0).alias("damaged_windows"),
        F.count_if(F.col(f"_lost{i}") == F.col("_rows")).alias("missing_windows")).alias(f"_delay{i}")
        for i, delay in enumerate(delays_s)))
    return totals.select(F.inline(F.array(*(f"_delay{i}" for i in range(len(delays_s))))))
