"""Equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner equi-join emitting every matching pair.

    No side is forced to be broadcast: adaptive execution does so by the bytes it measures.
    """
    return left.join(right, on=on, how="inner")
