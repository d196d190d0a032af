"""Jobs over the raw sensor topic: validation, deduplication, layout, alerts, routes and windows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import aggregates, alerts, partitioning, series, transforms, windows
from tideline.operators.parsing import validate_sensor_feed
from tideline.operators.watermark import arrival_watermark, delay_losses
from tideline.operators.ordered import RANGE, cut_hot_keys, in_ranges
from tideline.plans import common
from tideline.plans.common import FEED_ORDER, sensor_readings, table
from tideline.session import ensure_utc, materialize, shared_folder
from tideline.sources.tables import read_table_stream
from tideline.streaming.runner import to_table
from tideline.streaming.silence import silences, watched

READING_COLUMNS = ["feed_offset", "arrived_at", "sensor_id", "event_ms", "temperature"]


def sensor_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the raw feed, each topic record once; malformed ones are left out."""
    return sensor_readings(spark, data_dir).select(*READING_COLUMNS)


def sensor_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed feed records, once each, with the reason they were set aside."""
    return validate_sensor_feed(table(spark, data_dir, "sensor_feed"))[1]


def write_sensor_validation(spark: SparkSession, data_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid readings and the quarantine as two Parquet tables."""
    common.write_validated(validate_sensor_feed(common.parse_input(spark, data_dir, "sensor_feed")), valid_path, quarantine_path)


def feed_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with redelivered copies removed: one row per topic position, bytes unchanged."""
    return table(spark, data_dir, "sensor_feed").dropDuplicates(["feed_offset"])


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading's temperature times ten."""
    scaled = transforms.scale(sensor_readings(spark, data_dir), "temperature", 10.0, "scaled")
    return scaled.select("feed_offset", "sensor_id", "scaled")


def global_sum_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of all valid temperatures and their count; no row when there are none."""
    return aggregates.global_reduce(sensor_readings(spark, data_dir), [
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("readings")])


def sort_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings sorted by event time within each partition, tagged with the partition."""
    readings = sensor_readings(spark, data_dir).select("feed_offset", "sensor_id", "event_ms")
    return partitioning.sort_partitions(readings, ["event_ms"], out="part")


def rebalance_rows(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Every raw record spread round-robin over ``n`` partitions, tagged with its partition."""
    return partitioning.rebalance(table(spark, data_dir, "sensor_feed"), n, out="part")


def hash_partition_rows(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Valid readings placed by sensor id, so one sensor's readings share a partition."""
    readings = sensor_readings(spark, data_dir).select("feed_offset", "sensor_id")
    return partitioning.hash_partition(readings, ["sensor_id"], n, out="part")


def partition_index_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record tagged with the index of the task that read it."""
    return partitioning.partition_index(table(spark, data_dir, "sensor_feed").select("feed_offset", "value"), "task")


def _readings_by_sensor(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column | None]:
    """Valid readings, and where to cut sensors with very many of them in scans of arrival order."""
    return cut_hot_keys(materialize(sensor_readings(spark, data_dir)), ["sensor_id"], FEED_ORDER, common.HOT_ROWS)


def sensor_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings that exceed the sensor's absolute previous reading by more than ``threshold``."""
    readings, chunk = _readings_by_sensor(spark, data_dir)
    found = alerts.jump_alerts(readings, ["sensor_id"], FEED_ORDER, chunk, "temperature", threshold=threshold, initial=0.0)
    return found.select("feed_offset", "sensor_id", "event_ms", "temperature", "previous")


def sensor_rise_alert(spark: SparkSession, data_dir: str, timer_ms: int = 1000) -> DataFrame:
    """Per sensor, the deadlines at which a rise lasted ``timer_ms`` of arrival clock without a drop."""
    readings, chunk = _readings_by_sensor(spark, data_dir)
    return alerts.rise_alerts(readings, ["sensor_id"], FEED_ORDER, chunk, "temperature", clock="arrived_at", timer_ms=timer_ms)


def sensor_side_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings routed 'negative' (with a message), 'low' (0 < v < 32) or 'main'."""
    routed = transforms.temperature_routes(sensor_readings(spark, data_dir))
    return routed.select("feed_offset", "route", "sensor_id", "event_ms", "temperature", "message")


def sensor_event_window_sums(spark: SparkSession, data_dir: str, size_ms: int = 60_000,
                             delay_ms: int = 2000) -> DataFrame:
    """Per sensor and event-time minute: reading count and temperature sum of on-time readings."""
    readings = in_ranges(sensor_readings(spark, data_dir), FEED_ORDER)
    marked = arrival_watermark(readings, "event_ms", FEED_ORDER, F.col(RANGE), delay_ms)
    return windows.event_window_agg(marked, ["sensor_id"], "event_ms", size_ms, [
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")])


def sensor_outages(spark: SparkSession, data_dir: str, longest_s: float = 60.0) -> DataFrame:
    """Times of over a minute without a valid reading of a sensor, computed from the whole table at once."""
    now = table(spark, data_dir, "sensor_feed").agg(F.max("arrived_at").cast("string")).first()[0]
    readings, chunk = _readings_by_sensor(spark, data_dir)
    return alerts.silence_alerts(readings, ["sensor_id"], FEED_ORDER, chunk, "arrived_at", F.lit(now).cast("timestamp"), longest_s)


def stream_sensor_outages(raw: DataFrame, path: str, checkpoint: str, longest_s: float = 60.0, **run) -> None:
    """Append outage alerts of a raw feed stream to the table ``path``; ``run`` goes to the stream runner."""
    readings = validate_sensor_feed(watched(raw, "arrived_at"), dedupe=False)[0]
    to_table(silences(readings, "sensor_id", "arrived_at", longest_s), path, checkpoint, **run)


def settled_outages(alerts_sent: DataFrame, now: Column, longest_s: float = 60.0) -> DataFrame:
    """One row per outage of the alerts that a stream has sent, with its end if the sensor is back."""
    told = alerts_sent.groupBy("sensor_id", "silent_from").agg(F.max("silent_until").alias("silent_until"))
    silent_us = F.unix_micros(F.coalesce("silent_until", now)) - F.unix_micros("silent_from")
    return told.where(silent_us > int(longest_s * 1_000_000))


def sensor_outage_alert(spark: SparkSession, data_dir: str, longest_s: float = 60.0) -> DataFrame:
    """Sensors that sent no valid reading for over a minute, and when they came back, from the feed read as a stream."""
    ensure_utc(spark)
    folder = f"{shared_folder(spark)}/sensor-outages-{uuid.uuid4().hex}"
    stream_sensor_outages(read_table_stream(spark, data_dir, "sensor_feed"), f"{folder}/alerts", f"{folder}/state", longest_s)
    now = table(spark, data_dir, "sensor_feed").agg(F.max("arrived_at").cast("string")).first()[0]
    sent = spark.read.schema("sensor_id string, silent_from timestamp, silent_until timestamp").parquet(f"{folder}/alerts")
    return settled_outages(sent, F.lit(now).cast("timestamp"), longest_s)


def sensor_minute_series(spark: SparkSession, data_dir: str, longest_gap_ms: int = 3_600_000) -> DataFrame:
    """One temperature per sensor and minute, gaps of up to an hour filled, for charts, forecasts and comparisons."""
    found = series.regular_series(sensor_readings(spark, data_dir), ["sensor_id"], "event_ms", "feed_offset", "temperature",
                                  60_000, longest_gap_ms, common.HOT_ROWS, rows="readings")
    return found.withColumnRenamed("start_ms", "minute_start_ms")


def watermark_delay_losses(spark: SparkSession, data_dir: str, size_ms: int = 60_000,
                           delays_s: tuple[int, ...] = (0, 1, 2, 5, 10, 30, 60, 300, 900, 1800)) -> DataFrame:
    """How many readings and minutes each watermark delay would cost, to choose a stream's delay from facts."""
    readings = in_ranges(sensor_readings(spark, data_dir), FEED_ORDER)
    marked = arrival_watermark(readings, "event_ms", FEED_ORDER, F.col(RANGE), 0)
    losses = delay_losses(marked, ["sensor_id"], "event_ms", "watermark", size_ms, delays_s)
    return losses.withColumnRenamed("lost_rows", "lost_readings")


def keyed_process_function(spark: SparkSession, data_dir: str, timer_ms: int = 1000) -> DataFrame:
    """The rise alert written as plain per-record logic with state and a timer, run per sensor.

    The general operator gives arbitrary logic a key's rows in order; its
    result equals :func:`sensor_rise_alert`, which computes the same state
    machine with parallel scans.
    """
    from tideline.streaming.keyed import keyed_process
    from tideline.streaming.processors import RiseAlert

    readings = sensor_readings(spark, data_dir)
    out = keyed_process(readings, ["sensor_id"], FEED_ORDER, RiseAlert("temperature", timer_ms * 1000),
                        "sensor_id string, alert_us bigint", clock="arrived_at")
    return out.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"))
