"""Changelogs: rows flagged as additions or retractions for a downstream table.

Applying a changelog in order (an addition inserts its row, a retraction
deletes one equal row) keeps the downstream table equal to the current
result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_only(df: DataFrame, flag: str = "is_add") -> DataFrame:
    """An append-only result as a changelog: every row is an addition."""
    return df.select(F.lit(True).alias(flag), *df.columns)


def retract_running(df: DataFrame, count: str, cols_before: Sequence[str], cols_after: Sequence[str],
                    flag: str = "is_add") -> DataFrame:
    """For each update of a running value: retract the previous value (if any), then add the new one.

    ``count`` is the running count after the update; the previous value is
    ``count - 1``, and a first update (count 1) only adds.
    """
    pair = F.array(
        F.struct(F.lit(False).alias("_add"), (F.col(count) - 1).alias("_v")),
        F.struct(F.lit(True).alias("_add"), F.col(count).alias("_v")),
    )
    steps = F.when(F.col(count) > 1, pair).otherwise(F.slice(pair, 2, 1))
    return (df.select(*cols_before, *cols_after, F.explode(steps).alias("_step"))
            .select(*cols_before, F.col("_step._add").alias(flag), *cols_after,
                    F.col("_step._v").cast("bigint").alias(count)))
