"""Intervals opened and closed by events, and how many are open at once."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.ordered import RANGE, in_ranges, previous_value, running_sum


def opened_and_closed(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], opens: Column, out: str = "step",
                      hot_rows: int | None = None) -> DataFrame:
    """Keep the events that open an interval (``out`` 1) or close it (-1).

    Every event of the input either opens or closes (``opens`` false).  Per key, in ``order_by``, an opening event
    counts unless an interval is open, and a closing one only if one is; so each event needs only the one before it.
    """
    staged = in_ranges(df.withColumn("_opens", opens), order_by)
    told = previous_value(staged, keys, order_by, F.col(RANGE), "_opens", out="_open", default=False, hot_rows=hot_rows)
    return (told.where(F.col("_opens") != F.col("_open"))
            .withColumn(out, F.when(F.col("_opens"), 1).otherwise(-1)).drop("_opens", "_open", RANGE))


def greatest_overlap(steps: DataFrame, keys: Sequence[str], at: str, step: str = "step", most: str = "most",
                     first: str = "first", hot_rows: int | None = None) -> DataFrame:
    """Per key, the most intervals open at one time, and the earliest time when so many were.

    ``steps`` has 1 where an interval starts and -1 where it ends; an interval does not cover its end.  Steps are summed
    per key and time first.  The running total is taken over ranges of time, so one key's times may fill many tasks.
    ``first`` is null where no interval covers any time.
    """
    changes = in_ranges(steps.groupBy(*keys, at).agg(F.sum(step).alias("_change")), [at])
    totals = running_sum(changes, keys, [at], F.col(RANGE), "_change", out="_open", hot_rows=hot_rows)
    best = totals.groupBy(*keys).agg(F.max(F.struct("_open", (-F.col(at)).alias("_at"))).alias("_best"))
    open_ = F.greatest(F.col("_best._open"), F.lit(0))
    return best.select(*keys, open_.cast("bigint").alias(most), F.when(open_ > 0, -F.col("_best._at")).alias(first))
