"""A general keyed process operator: user logic per record with per-key state and timers.

A processor sees one key's records in order.  It keeps a small dict of state
and may register timers (epoch microseconds of the clock column).  Before a
record with clock ``c`` is processed, every pending timer at or before ``c``
fires (earliest first).  At the end of a finite input every pending timer
fires.

Two runners share the processors:

* :func:`keyed_process` (tables): rows are hash-partitioned by key and sorted
  by (key, order) inside partitions; each key's rows then reach Python as a
  stream of Arrow batches, so memory stays bounded even for a hot key.
* :func:`keyed_process_stream` (streams): ``applyInPandasWithState`` keeps the
  processor state and timers in Spark's checkpointed state store, so a
  restarted query resumes them.  Timers fire when the event-time watermark
  passes them.
"""

from __future__ import annotations

import bisect
import json
from typing import Any, Iterable, Iterator, Sequence, Tuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType


class Timers:
    """Pending timers of one key (epoch microseconds)."""

    def __init__(self, pending: Iterable[int] = ()):
        self.pending: list[int] = sorted(pending)

    def register(self, when: int) -> None:
        if when not in self.pending:
            bisect.insort(self.pending, when)

    def delete(self, when: int) -> None:
        if when in self.pending:
            self.pending.remove(when)

    def clear(self) -> None:
        self.pending.clear()

    def due(self, now: int) -> list[int]:
        cut = bisect.bisect_right(self.pending, now)
        fired, self.pending = self.pending[:cut], self.pending[cut:]
        return fired


class KeyedProcessor:
    """Base class of per-key logic.  Subclasses override the three hooks."""

    def initial_state(self) -> dict:
        return {}

    def process(self, key: tuple, row: dict, state: dict, timers: Timers) -> Iterable[tuple]:
        return ()

    def on_timer(self, key: tuple, when: int, state: dict, timers: Timers) -> Iterable[tuple]:
        return ()


def _run_rows(processor: KeyedProcessor, key: tuple, rows: Iterable[dict], clock: str | None, state: dict,
              timers: Timers) -> list[tuple]:
    out: list[tuple] = []
    for row in rows:
        if clock is not None:
            now = row[clock]
            for when in timers.due(now):
                out.extend(processor.on_timer(key, when, state, timers))
        out.extend(processor.process(key, row, state, timers))
    return out


def _flush(processor: KeyedProcessor, key: tuple, state: dict, timers: Timers, until: int | None) -> list[tuple]:
    out: list[tuple] = []
    while timers.pending and (until is None or timers.pending[0] <= until):
        when = timers.pending.pop(0)
        out.extend(processor.on_timer(key, when, state, timers))
    return out


def _micros_clock(df: DataFrame, clock: str | None) -> DataFrame:
    return df.withColumn("_clock_us", F.unix_micros(F.col(clock))) if clock else df


def keyed_process(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], processor: KeyedProcessor,
                  output_schema: str, clock: str | None = None) -> DataFrame:
    """Run ``processor`` over each key's rows in ``order_by`` order (tables).

    ``clock`` (a timestamp column that does not decrease along ``order_by``)
    drives timers; the processor sees it as ``row["_clock_us"]``.
    """
    staged = _micros_clock(df, clock)
    clock_field = "_clock_us" if clock else None
    prepared = staged.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    types = to_arrow_schema(_struct(df, output_schema))

    def rows_out(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), types)], schema=types)

    def run_group(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_values = tuple(k.as_py() for k in key)
        state, timers = processor.initial_state(), Timers()
        last = None
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                current = tuple(r[c] for c in order_by)
                if last is not None and current < last:
                    raise ValueError("rows of a key arrived out of order")
                last = current
            out = _run_rows(processor, key_values, rows, clock_field, state, timers)
            if out:
                yield rows_out(out)
        tail = _flush(processor, key_values, state, timers, None)
        if tail:
            yield rows_out(tail)

    return prepared.groupBy(*keys).applyInArrow(_batch_iterator(run_group), output_schema)


def _batch_iterator(fn):
    """Wrap ``fn`` with the type hints that select the iterator form of ``applyInArrow``."""

    def run(key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fn(key, batches)

    return run


STATE_SCHEMA = "state string, timers string"


def keyed_process_stream(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], processor: KeyedProcessor,
                         output_schema: str, clock: str | None = None, output_mode: str = "append") -> DataFrame:
    """Run ``processor`` on a stream, with its state and timers in Spark's state store.

    Inside a micro-batch a key's rows are sorted by ``order_by``; across
    batches the order is arrival order.  With ``clock``, the input must carry
    a watermark on that column and pending timers fire once the watermark
    passes them (``EventTimeTimeout``).
    """
    staged = _micros_clock(df, clock)
    clock_field = "_clock_us" if clock else None
    names = _struct(df, output_schema).names
    timeout = GroupStateTimeout.EventTimeTimeout if clock else GroupStateTimeout.NoTimeout

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            stored, pending = state.get
            user_state, timers = json.loads(stored), Timers(json.loads(pending))
        else:
            user_state, timers = processor.initial_state(), Timers()
        out: list[tuple] = []
        if state.hasTimedOut:
            watermark_us = state.getCurrentWatermarkMs() * 1000
            out.extend(_flush(processor, key, user_state, timers, watermark_us))
        else:
            frames = [c for c in chunks if len(c)]
            if frames:
                rows = pd.concat(frames).sort_values(list(order_by), kind="stable")
                out.extend(_run_rows(processor, key, _records(rows), clock_field, user_state, timers))
        state.update((json.dumps(user_state), json.dumps(timers.pending)))
        if clock and timers.pending:
            state.setTimeoutTimestamp(max(timers.pending[0] // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=names, dtype=object)  # objects keep integers beside nulls

    return staged.groupBy(*keys).applyInPandasWithState(step, output_schema, STATE_SCHEMA, output_mode, timeout)


def _struct(df: DataFrame, schema: str) -> StructType:
    """A DDL schema string, parsed by Spark itself."""
    return df.sparkSession.createDataFrame([], schema).schema


def _records(pdf: pd.DataFrame) -> Iterator[dict[str, Any]]:
    for rec in pdf.to_dict("records"):
        yield {k: _plain(v) for k, v in rec.items()}


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v
