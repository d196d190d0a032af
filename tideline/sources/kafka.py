"""Message topics as sources (Spark's Kafka connector must be on the classpath)."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic as a stream of records: feed_offset, arrived_at and the value as UTF-8 text.

    ``starting_offsets`` applies only when the query has no checkpoint yet; a
    restarted query resumes from its checkpointed offsets.  Offsets are
    per partition, so ``feed_offset`` is unique only together with ``partition``.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_records(reader.load())


def topic_batch(spark: SparkSession, servers: str, topic: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Everything currently in a topic, as a table of records."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_records(reader.load())


def decode_records(records: DataFrame) -> DataFrame:
    """Kafka rows to the feed schema (plus the partition)."""
    return records.select(
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
        F.col("partition"),
    )
