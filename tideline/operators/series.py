"""Regular time series from rows that come at any time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.ordered import cut_hot_keys, previous_value
from tideline.session import materialize


def regular_series(df: DataFrame, keys: Sequence[str], at_ms: str, tiebreak: str, value: str, step_ms: int,
                   longest_gap_ms: int, hot_rows: int, rows: str = "rows") -> DataFrame:
    """``(keys, start_ms, value, rows)``: one row per key and step of time, with the last ``value`` before its end.

    Steps without a row repeat the value before them, if the rows around them are at most ``longest_gap_ms`` apart.
    ``rows`` counts the rows within the step.  Rows are summed up per step before anything is ordered, so a key costs
    one row per step, however often it reports; steps whose start doesn't fit 64 bits are left out.
    """
    at = F.col(at_ms)
    steps = (df.withColumn("start_ms", F.try_subtract(at, F.pmod(at, F.lit(step_ms)))).where(F.col("start_ms").isNotNull())
             .groupBy(*keys, "start_ms").agg(
                 F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias(rows),
                 F.max_by(value, F.struct(at_ms, tiebreak)).alias(value)))
    steps, chunk = cut_hot_keys(materialize(steps), keys, ["start_ms"], hot_rows)
    told = previous_value(steps.withColumn("_this", F.struct("start_ms", "_last", F.col(value).alias("value"))),
                          keys, ["start_ms"], chunk, "_this", out="_before")
    near = F.try_subtract("_first", F.col("_before._last")) <= longest_gap_ms
    gap_from, gap_to = F.col("_before.start_ms") + step_ms, F.col("start_ms") - step_ms
    empty = F.when(near & (gap_from <= gap_to), F.sequence(gap_from, gap_to, F.lit(step_ms).cast("bigint")))
    filled = told.select(*keys, F.explode(empty).alias("start_ms"), F.col("_before.value").alias(value),
                         F.lit(0).cast("bigint").alias(rows))
    return steps.select(*keys, "start_ms", value, rows).unionByName(filled)
