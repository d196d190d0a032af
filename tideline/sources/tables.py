"""Explicit schemas of the event tables and readers for them.

Nothing is inferred from data: every reader passes its schema, so a batch job
and its streaming twin see the same columns and types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw feeds as a message topic delivers them: position, arrival clock, payload.
FEED_SCHEMA = "feed_offset bigint, arrived_at timestamp, value string"
TEXT_LINES_SCHEMA = "line_id bigint, path string, line_no int, arrived_at timestamp, value string"
LOGIN_EVENTS_SCHEMA = (
    "login_id bigint, received_at timestamp, platform string, server string, uid string, "
    "ip string, status string, event_time string"
)
BROWSE_LOG_SCHEMA = "log_id bigint, received_at timestamp, json string"
GOODS_SCHEMA = "goods_id bigint, code string, brand string, category string, list_price double"
ROSTER_LINES_SCHEMA = "line_id bigint, path string, line_no int, value string"
PERSON_ROWS_SCHEMA = "write_id bigint, id bigint, name string, age int, writer string, written_at timestamp"
KV_UPDATES_SCHEMA = "update_id bigint, hash_name string, field string, value string, written_at timestamp"

SCHEMAS = {
    "sensor_feed": FEED_SCHEMA,
    "word_feed": FEED_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "login_events": LOGIN_EVENTS_SCHEMA,
    "browse_log": BROWSE_LOG_SCHEMA,
    "goods": GOODS_SCHEMA,
    "roster_lines": ROSTER_LINES_SCHEMA,
    "person_rows": PERSON_ROWS_SCHEMA,
    "kv_updates": KV_UPDATES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than cores.

    A small file with one row group is read by one task; CPU-heavy parsing
    after it would then run on one core.  Large inputs already have many
    splits and are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table, a folder of Parquet files or a single one, as a file stream.

    ``max_files_per_trigger`` bounds how many new files one micro-batch reads.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may match a single file, a plain path must be a folder
