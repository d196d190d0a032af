"""Physical layout operators: per-partition sort, round-robin and hash placement, task tags."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_index(df: DataFrame, out: str = "task") -> DataFrame:
    """Tag every row with the index of the partition (task) that holds it."""
    return df.withColumn(out, F.spark_partition_id())


def sort_partitions(df: DataFrame, cols: Sequence[str], out: str | None = "part") -> DataFrame:
    """Sort rows inside each partition only; no total order and no shuffle."""
    sorted_df = df.sortWithinPartitions(*cols)
    return partition_index(sorted_df, out) if out else sorted_df


def rebalance(df: DataFrame, n: int = 16, out: str | None = "part") -> DataFrame:
    """Spread rows round-robin over ``n`` partitions, whatever the key skew."""
    spread = df.repartition(n)
    return partition_index(spread, out) if out else spread


def hash_partition(df: DataFrame, keys: Sequence[str], n: int = 16, out: str | None = "part") -> DataFrame:
    """Place all rows with equal keys in the same one of ``n`` partitions."""
    placed = df.repartition(n, *keys)
    return partition_index(placed, out) if out else placed
