"""Event-time windows on a stream that stay open for late rows and emit again for each of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import TimestampType

from tideline.functions.time import millis_to_timestamp
from tideline.session import use_rocksdb_state

COLUMNS = ["key", "end_ms", "firing", "is_late", "ts_set"]


class LateWindows(StatefulProcessor):
    """Keeps the event times of a key's open windows; timers say when a window fires and when it is forgotten."""

    def __init__(self, size_ms: int, allowed_ms: int):
        self._size_ms, self._allowed_ms = size_ms, allowed_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._windows = handle.getMapState("windows", "end_ms bigint", "times array<bigint>, firings int")

    def _watermark(self, timer_values) -> int:
        # Spark's own watermark is held back further, so that it drops no row that a window still accepts.
        return timer_values.getCurrentWatermarkInMs() + self._allowed_ms + self._size_ms

    def _emit(self, key: tuple, end: int, times: list[int], firings: int, late: bool) -> tuple:
        self._windows.updateValue((end,), (times, firings))
        return key[0], end, firings, late, times

    def _wake_at(self, instant: int) -> None:
        self._handle.registerTimer(instant - self._allowed_ms - self._size_ms - 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark, out = self._watermark(timerValues), []
        for at in pd.concat(rows).sort_values("arrival")["event_ms"].tolist():
            end = at - at % self._size_ms + self._size_ms
            if watermark >= end - 1 + self._allowed_ms:
                continue
            known = self._windows.containsKey((end,))
            times, firings = self._windows.getValue((end,)) if known else ([], 0)
            with_row = sorted({*times, at})
            if watermark < end - 1:
                self._windows.updateValue((end,), (with_row, 0))
                self._wake_at(end - 1)
                continue
            if known and not firings:
                out.append(self._emit(key, end, list(times), 1, False))
                firings = 1
            out.append(self._emit(key, end, with_row, firings + 1, True))
            self._wake_at(end - 1 + self._allowed_ms)
        yield pd.DataFrame(out, columns=COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark, out = self._watermark(timerValues), []
        for (end,), (times, firings) in list(self._windows.iterator()):
            if watermark >= end - 1 and not firings:
                out.append(self._emit(key, end, list(times), 1, False))
            if watermark >= end - 1 + self._allowed_ms:
                self._windows.removeKey((end,))
            else:
                self._wake_at(end - 1 + (self._allowed_ms if watermark >= end - 1 else 0))
        yield pd.DataFrame(out, columns=COLUMNS)

    def close(self) -> None:
        pass


def late_window_sets(rows: DataFrame, key: str, event_ms: str, arrival_order: Sequence[str], size_ms: int = 2000,
                     delay_ms: int = 2000, allowed_ms: int = 3000) -> DataFrame:
    """Every emission of windows that accept late rows for ``allowed_ms`` more, as the distinct event times so far.

    A window first fires when the watermark (the greatest event time of earlier micro-batches less ``delay_ms``) passes
    its last instant, and again for each late row; rows later than that are dropped.  With one row in each micro-batch
    this is exactly what :func:`tideline.operators.windows.lateness_firings` finds in a table; in larger ones the rows of
    a micro-batch share a watermark.  Event times must lie after 1970.  State and timers are in Spark's state store
    (RocksDB, which this sets for the session) and survive restarts.
    """
    use_rocksdb_state(rows.sparkSession)
    clocks = [F.unix_micros(c) if rows.schema[c].dataType == TimestampType() else F.col(c) for c in arrival_order]
    timed = (rows.withColumn("event_at", F.timestamp_millis(event_ms))
             .withWatermark("event_at", f"{delay_ms + allowed_ms + size_ms} milliseconds")
             .select(F.col(key).alias("key"), F.col(event_ms).alias("event_ms"), "event_at",
                     F.concat_ws(" ", *(F.lpad(c.cast("string"), 20, "0") for c in clocks)).alias("arrival")))
    found = timed.groupBy("key").transformWithStateInPandas(
        LateWindows(size_ms, allowed_ms), f"key {rows.schema[key].dataType.simpleString()}, end_ms bigint, firing int, "
        "is_late boolean, ts_set array<bigint>", "append", "eventTime")
    return found.select(F.col("key").alias(key), millis_to_timestamp(F.col("end_ms") - size_ms).alias("window_start"),
                        millis_to_timestamp("end_ms").alias("window_end"), "firing", "is_late", "ts_set")
