"""End-to-end sensor alerting: raw topic records in, jump alerts out to a database table.

Records are validated (malformed ones go to a quarantine writer), each
sensor's previous temperature lives in the checkpointed state store, and the
alerts of every micro-batch are handed to a writer together with the batch
id.  Delivery is at least once: after a failure the last batch may be written
again, so the target keeps one row per ``feed_offset`` (or discards a batch id
it has seen).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.parsing import validate_sensor_feed
from tideline.streaming.jobs import jump_alerts
from tideline.streaming.runner import for_each_batch, with_batch_id

Writer = Callable[[DataFrame], None]


def record_keys(raw: DataFrame) -> list[str]:
    """What identifies a record: its position, within its partition if the feed has partitions."""
    return [c for c in ("partition", "feed_offset") if c in raw.columns]


def distinct_records(raw: DataFrame, delay: str | None) -> DataFrame:
    """Each record once.  With ``delay``, copies that arrive later than that after the first are taken for new
    ones, and the state that remembers records stays bounded."""
    if delay is None:
        return raw.dropDuplicates(record_keys(raw))
    return raw.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(record_keys(raw))


def sensor_alert_stream(raw: DataFrame, threshold: float = 10.0, delay: str | None = None) -> DataFrame:
    """Jump alerts of a raw feed stream (feed_offset, arrived_at, value, and partition if it has any)."""
    valid, _ = validate_sensor_feed(distinct_records(raw, delay), dedupe=False, keys=record_keys(raw))
    return jump_alerts(valid, threshold)


def run_sensor_alerting(raw: DataFrame, write_alerts: Writer, write_quarantine: Writer | None,
                        checkpoint: str, threshold: float = 10.0, trigger: str | None = "availableNow",
                        timeout_s: float | None = 600.0, delay: str | None = None) -> list[StreamingQuery]:
    """Start the alert query (and the quarantine query when a writer is given).

    ``write_alerts`` receives each micro-batch of alerts with a ``batch_id``
    column; ``write_quarantine`` receives malformed records with their reason.
    The two queries keep separate checkpoints under ``checkpoint``.  ``delay``
    (such as ``"1 hour"``) says how late a redelivered copy can come and
    bounds the state of both queries.
    """
    queries = [for_each_batch(sensor_alert_stream(raw, threshold, delay),
                              lambda df, batch_id: write_alerts(with_batch_id(df, batch_id)),
                              f"{checkpoint}/alerts", trigger=trigger, timeout_s=timeout_s)]
    if write_quarantine is not None:
        _, bad = validate_sensor_feed(distinct_records(raw, delay), dedupe=False, keys=record_keys(raw))
        queries.append(for_each_batch(bad, lambda df, batch_id: write_quarantine(with_batch_id(df, batch_id)),
                                      f"{checkpoint}/quarantine", trigger=trigger, timeout_s=timeout_s))
    return queries
