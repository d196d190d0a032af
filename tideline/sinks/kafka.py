"""Publish string values to a topic (at least once)."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.streaming.runner import await_or_stop


def as_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows as unkeyed messages: the value as UTF-8 bytes and no key."""
    return df.select(F.col(value).cast("string").cast("binary").alias("value"))


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, value: str = "value",
                   options: Mapping[str, str] | None = None, available_now: bool = False,
                   timeout_s: float | None = None) -> StreamingQuery:
    """Send every row's value to ``topic``; a restart resends at most the last unfinished batch."""
    writer = (as_messages(df, value).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    return await_or_stop(query, timeout_s) if timeout_s else query


def publish(df: DataFrame, servers: str, topic: str, value: str = "value",
            options: Mapping[str, str] | None = None) -> None:
    """Send every row of a table's ``value`` column to ``topic``."""
    writer = as_messages(df, value).write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
