"""Jobs that move the event tables to and from external systems.

They need a reachable database, message broker or their connectors on the
cluster, so they take connection settings as arguments and return or start
the Spark work; nothing here opens a connection until the job runs.
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tideline.plans.common import table
from tideline.sinks.jdbc import Connection, jdbc_append, stream_to_table, write_partitions
from tideline.sinks.kafka import publish, publish_stream
from tideline.sources.jdbc import jdbc_scan
from tideline.sources.kafka import topic_stream
from tideline.streaming.runner import to_table

PERSON_COLUMNS = ["id", "name", "age"]


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person rows as the target table holds them: id, name, age (nulls kept)."""
    return table(spark, data_dir, "person_rows").select(*PERSON_COLUMNS)


def append_persons(spark: SparkSession, data_dir: str, url: str, target: str = "person",
                   properties: Mapping[str, str] | None = None) -> None:
    """Append every person row to a database table in batched inserts; never truncates it."""
    jdbc_append(persons(spark, data_dir), url, target, properties)


def insert_persons_per_partition(spark: SparkSession, data_dir: str, connect: Callable[[], Connection],
                                 target: str = "person") -> None:
    """Insert the person rows with one connection per data partition, closed after it."""
    write_partitions(persons(spark, data_dir), connect, target)


def read_persons(spark: SparkSession, url: str, target: str = "person", partitions: int = 8,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the whole person table in parallel ranges of id."""
    return jdbc_scan(spark, url, target, partition_column="id", partitions=partitions,
                     properties=properties).select(*PERSON_COLUMNS)


def stream_persons(stream: DataFrame, url: str, checkpoint: str, target: str = "person",
                   properties: Mapping[str, str] | None = None) -> StreamingQuery:
    """Insert a stream of person rows into the person table, at least once, each row with its batch id."""
    return stream_to_table(stream.select(*PERSON_COLUMNS), url, target, checkpoint, properties)


def stream_lines_to_table(lines: DataFrame, url: str, checkpoint: str, target: str = "lines",
                          properties: Mapping[str, str] | None = None) -> StreamingQuery:
    """Insert each arriving text line into a one-column table; empty lines stay empty strings."""
    return stream_to_table(lines.select("value"), url, target, checkpoint, properties)


def publish_lines(spark: SparkSession, data_dir: str, servers: str, topic: str) -> None:
    """Send every text line to a topic as an unkeyed UTF-8 message."""
    publish(table(spark, data_dir, "text_lines").select("value"), servers, topic)


def publish_line_stream(lines: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Send arriving text lines to a topic, at least once across restarts."""
    return publish_stream(lines.select("value"), servers, topic, checkpoint)


def ingest_topic(spark: SparkSession, servers: str, topic: str, path: str, checkpoint: str,
                 starting_offsets: str = "latest", group: str | None = None) -> StreamingQuery:
    """Land a topic's raw string values in a table, resuming from the checkpoint after a stop.

    ``starting_offsets`` applies only to the first run; later runs continue
    where the checkpoint stopped, without gaps or repeats in the table.
    """
    options = {"kafka.group.id": group} if group else None
    raw = topic_stream(spark, servers, topic, starting_offsets, options)
    return to_table(raw.select("value"), path, checkpoint, trigger="1 second", timeout_s=None)
