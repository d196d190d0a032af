"""Event patterns: pairs of matching events within a time horizon, and steps taken in a given order.

Pairs are ``first`` followed by any later ``second`` of the same key less than
``within_ms`` after it, whatever lies between (rows may be reused across
matches).  Expressed as an equi-join on (key, time bucket): each candidate
second event is copied into its own bucket and the previous one, so a pair is
found exactly once and a hot key is spread over its buckets.  The output is
inherently as large as the number of pairs.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.ordered import _encode_keys
from tideline.session import materialize


def followed_by_any(first: DataFrame, second: DataFrame, keys: Sequence[str], ts_ms: str, tiebreak: str,
                    within_ms: int, first_cols: Sequence[str], second_cols: Sequence[str]) -> DataFrame:
    """Pairs (a, b) with a before b by (ts, tiebreak) and ``b.ts - a.ts < within_ms``.

    Output columns: keys, then ``first_cols`` prefixed ``a_`` and ``second_cols``
    prefixed ``b_`` (ts and tiebreak are always included).
    """
    bucket = F.floor(F.col(ts_ms) / F.lit(within_ms))
    a_cols = list(dict.fromkeys([ts_ms, tiebreak, *first_cols]))
    b_cols = list(dict.fromkeys([ts_ms, tiebreak, *second_cols]))
    a_enc, enc = _encode_keys(first, keys)
    b_enc, _ = _encode_keys(second, keys)
    a = a_enc.select(*enc, *[F.col(k) for k in keys], bucket.alias("_bk"),
                     *[F.col(c).alias(f"a_{c}") for c in a_cols])
    b = b_enc.select(*enc, F.explode(F.array(bucket, bucket - 1)).alias("_bk"),
                     *[F.col(c).alias(f"b_{c}") for c in b_cols])
    pairs = a.join(b, on=[*enc, "_bk"], how="inner")
    a_ts, b_ts = F.col(f"a_{ts_ms}"), F.col(f"b_{ts_ms}")
    before = (a_ts < b_ts) | ((a_ts == b_ts) & (F.col(f"a_{tiebreak}") < F.col(f"b_{tiebreak}")))
    return pairs.where(before & (b_ts - a_ts < within_ms)).drop(*enc, "_bk")


def pattern_rows(pairs: DataFrame, projection: Sequence[Column]) -> DataFrame:
    """Turn each match into an output row (the select step of a pattern)."""
    return pairs.select(*projection)


def ordered_steps(df: DataFrame, keys: Sequence[str], step: str, order_by: Sequence[str], steps: Sequence[str],
                  out: str = "reached") -> DataFrame:
    """Per key, one row for each of ``steps`` reached: the step's number from 1.

    A step is reached if such an event comes after the earliest event that reached the step before; others may lie in
    between.  Each step needs only the earliest event of the step before, so no list of a key's events is built.
    """
    events, enc = _encode_keys(materialize(df.select(*keys, step, F.struct(*order_by).alias("_at"))), keys)
    reached, found = None, []
    for number, name in enumerate(steps, 1):
        rows = events.where(F.col(step) == name)
        if reached is not None:
            rows = rows.join(reached.select(*enc, F.col("_at").alias("_since")), enc).where("_at > _since")
        reached = rows.groupBy(*enc, *keys).agg(F.min("_at").alias("_at"))
        found.append(reached.select(*keys, F.lit(number).alias(out)))
    return reduce(DataFrame.unionByName, found)
