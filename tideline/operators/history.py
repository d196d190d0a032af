"""Histories from repeated writes: which values held from when to when."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.ordered import RANGE, _encode_keys, in_ranges, previous_value, running_count
from tideline.session import materialize


def versions(writes: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str], clock: str,
             hot_rows: int | None = None) -> DataFrame:
    """``(keys, version, values, valid_from, valid_to)``: one row per run of writes with equal ``values``.

    Writes are taken per key in ``order_by`` (no ties within a key).  A write that changes nothing adds nothing, two
    nulls are equal, and a value that returns is a new version.  ``valid_from`` is the ``clock`` of the write that
    starts a version, ``valid_to`` that of the next one, null for the last.
    """
    held = in_ranges(writes, order_by).withColumn("_held", F.struct(*values))
    told = previous_value(held, keys, order_by, F.col(RANGE), "_held", out="_held_before", hot_rows=hot_rows)
    starts = told.where(F.col("_held_before").isNull() | ~F.col("_held").eqNullSafe(F.col("_held_before")))
    numbered = running_count(starts, keys, order_by, F.col(RANGE), out="version", hot_rows=hot_rows)
    found, enc = _encode_keys(materialize(numbered.select(*keys, F.col("version").cast("int").alias("version"), *values,
                                                          F.col(clock).alias("valid_from"))), keys)
    following = found.select(*enc, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return found.join(following, [*enc, "version"], "left").select(*keys, "version", *values, "valid_from", "valid_to")
