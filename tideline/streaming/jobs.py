"""Streaming forms of the jobs.  Each takes a streaming DataFrame and returns one.

Sources are any streaming reader with the table's schema (files, Kafka after
decoding, ...).  Keyed state lives in Spark's checkpointed state store, so a
restarted query continues counts, previous values, timers and seen keys.
Within a micro-batch rows are ordered by the job's order columns; across
micro-batches the order is arrival order, so a stream equals the table job
when each batch arrives after the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import millis_to_timestamp, seconds_text_to_timestamp
from tideline.operators import changelog
from tideline.operators.parsing import validate_sensor_feed, validate_word_feed
from tideline.operators.transforms import explode_words, temperature_routes
from tideline.streaming.keyed import keyed_process_stream
from tideline.streaming.processors import CountWindow, FirstSeen, JumpAlert, RiseAlert, RunningCount

LINE_ORDER = ["arrived_at", "line_id", "pos"]
FEED_ORDER = ["arrived_at", "feed_offset"]


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Every word occurrence with the word's running count (continues across restarts)."""
    tokens = explode_words(lines, keep=["line_id", "arrived_at"])
    return keyed_process_stream(tokens, ["word"], LINE_ORDER, RunningCount(["line_id", "pos", "word"]),
                                "line_id bigint, pos int, word string, counts bigint")


def word_count_changelog(lines: DataFrame) -> DataFrame:
    """Running word counts as retract/add pairs."""
    return changelog.retract_running(word_occurrences(lines), "counts", ["line_id", "pos"], ["word"])


def word_count_blocks(lines: DataFrame, size: int = 2, slide: int | None = None) -> DataFrame:
    """Per word, the sum over the last ``size`` occurrences on every ``slide``-th one (count windows)."""
    tokens = explode_words(lines, keep=["line_id", "arrived_at"])
    step = slide or size
    name = "block" if step == size else "firing"
    return keyed_process_stream(tokens, ["word"], LINE_ORDER, CountWindow(size, step),
                                f"word string, {name} bigint, counts bigint")


def valid_readings(raw: DataFrame, delay: str | None = None) -> DataFrame:
    """Valid sensor readings of a raw feed stream, each record once.

    Without ``delay`` every seen position stays in state; with it, copies are
    dropped through a watermark on the arrival clock (see
    :func:`deduplicated_feed`) and the state stays bounded.
    """
    if delay is None:
        return validate_sensor_feed(raw)[0]
    return validate_sensor_feed(deduplicated_feed(raw, delay), dedupe=False)[0]


def jump_alerts(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Checkpointed per-sensor jump alerts."""
    return keyed_process_stream(
        readings, ["sensor_id"], FEED_ORDER,
        JumpAlert("temperature", ["feed_offset", "sensor_id", "event_ms", "temperature"], threshold),
        "feed_offset bigint, sensor_id string, event_ms bigint, temperature double, previous double")


def rise_alerts(readings: DataFrame, timer_ms: int = 1000, delay: str = "0 seconds") -> DataFrame:
    """Per-sensor rise alerts with one timer per sensor on the arrival clock.

    Timers fire before a later record of the same sensor, or once the
    watermark on ``arrived_at`` (minus ``delay``) passes them.
    """
    marked = readings.withWatermark("arrived_at", delay)
    out = keyed_process_stream(marked, ["sensor_id"], FEED_ORDER, RiseAlert("temperature", timer_ms * 1000),
                               "sensor_id string, alert_us bigint", clock="arrived_at")
    return out.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"))


def side_routes(readings: DataFrame) -> DataFrame:
    """Readings with their route; write them with :func:`tideline.sinks.routes.write_routes`."""
    return temperature_routes(readings)


def first_words(raw: DataFrame) -> DataFrame:
    """Each distinct word once, at its earliest arrival."""
    words = validate_word_feed(raw)[0]
    return keyed_process_stream(words, ["word"], FEED_ORDER, FirstSeen(["feed_offset"]),
                                "word string, first_offset bigint")


def deduplicated_feed(raw: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop redelivered copies of feed records.

    Without ``delay`` the seen positions are kept forever (exact for any
    redelivery delay).  With ``delay``, the watermark on ``arrived_at`` bounds
    the state: a copy repeats its original's ``arrived_at``, so a copy older
    than the watermark is dropped as late and a newer one by the state.
    """
    if delay is None:
        return raw.dropDuplicates(["feed_offset"])
    return raw.withWatermark("arrived_at", delay).dropDuplicates(["feed_offset", "arrived_at"])


def event_window_sets(words: DataFrame, size: str = "2 seconds", slide: str | None = None,
                      delay: str = "2 seconds") -> DataFrame:
    """Per word and event-time window, the distinct event times, emitted when the window closes.

    Spark moves the watermark once per micro-batch, so rows that a per-record
    watermark would call late can still count here.
    """
    timed = words.withColumn("event_ts", millis_to_timestamp("event_ms")).withWatermark("event_ts", delay)
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    return (timed.groupBy("word", win.alias("w")).agg(F.sort_array(F.collect_set("event_ms")).alias("ts_set"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts_set"))


def event_sessions(words: DataFrame, gap: str = "2 seconds", delay: str = "2 seconds") -> DataFrame:
    """Per word, record counts per event-time session, emitted when the session closes; rows ``gap`` apart or more are separate."""
    timed = words.withColumn("event_ts", millis_to_timestamp("event_ms")).withWatermark("event_ts", delay)
    return (timed.groupBy("word", F.session_window("event_ts", gap).alias("s"))
            .agg(F.count(F.lit(1)).alias("counts"))
            .select("word", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "counts"))


def ingestion_stamp(lines: DataFrame) -> DataFrame:
    """Each line with the time its micro-batch was read."""
    return lines.select("line_id", "value", F.current_timestamp().alias("ingested_at"))


def distinct_categories(goods: DataFrame) -> DataFrame:
    """Each distinct category once, as an add-only changelog."""
    return changelog.add_only(goods.select("category").dropDuplicates(["category"]))


LOGIN_WINDOW_SQL = """
SELECT true AS is_add, platform, window.start AS window_start, window.end AS window_end, count(1) AS counts
FROM {view}
WHERE status = 'LOGIN'
GROUP BY platform, window(ts, '{size}')
"""


def login_window_counts(logins: DataFrame, size: str = "2 seconds", delay: str = "2 seconds",
                        view: str = "login_stream") -> DataFrame:
    """LOGIN counts per platform and event-time window, in SQL over a streaming view.

    The view carries the event-time attribute ``ts`` with its watermark; the
    result is append-only (each window once, when it closes), so as a
    changelog every row is an addition.
    """
    digits = F.coalesce(F.col("event_time").rlike(r"^[0-9]+\z"), F.lit(False))
    timed = (logins.where(digits)
             .select("platform", "status", seconds_text_to_timestamp("event_time").alias("ts"))
             .withWatermark("ts", delay))
    timed.createOrReplaceTempView(view)
    return timed.sparkSession.sql(LOGIN_WINDOW_SQL.format(view=view, size=size))


def sensor_window_sums(readings: DataFrame, size: str = "1 minute", delay: str = "2 seconds") -> DataFrame:
    """Per sensor and event-time window, reading count and temperature sum, appended as windows close."""
    timed = readings.withColumn("event_ts", millis_to_timestamp("event_ms")).withWatermark("event_ts", delay)
    return (timed.groupBy("sensor_id", F.window("event_ts", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "temperature_sum"))


def platform_changelog(logins: DataFrame) -> DataFrame:
    """Running LOGIN count per platform as retract/add pairs; the counts survive restarts."""
    counted = keyed_process_stream(logins.where(F.col("status") == "LOGIN"), ["platform"],
                                   ["received_at", "login_id"], RunningCount(["login_id", "platform"]),
                                   "login_id bigint, platform string, counts bigint")
    return changelog.retract_running(counted, "counts", ["login_id"], ["platform"])


def word_count_hash_writes(occurrences_batch: DataFrame) -> DataFrame:
    """The hash writes of one micro-batch of word occurrences: each word's newest total as text.

    Only the last write per field matters, so a batch is reduced to it before
    it reaches the store.
    """
    return (occurrences_batch.groupBy("word").agg(F.max("counts").alias("counts"))
            .select(F.lit("word_counts").alias("hash_name"), F.col("word").alias("field"),
                    F.col("counts").cast("string").alias("value")))


def distinct_categories_view(goods: DataFrame, view: str = "goods_stream") -> DataFrame:
    """Distinct categories in SQL over a streaming view, as an add-only changelog."""
    goods.createOrReplaceTempView(view)
    distinct = goods.sparkSession.sql(f"SELECT category FROM {view}").dropDuplicates(["category"])
    return changelog.add_only(distinct)


def failure_pairs(logins: DataFrame, within_ms: int = 10_000, delay: str = "10 seconds") -> DataFrame:
    """Every pair of one user's login failures less than ``within_ms`` apart, on a stream.

    A stream-stream self-join on (user, time bucket) with an event-time range
    condition; the watermark (``delay``) lets Spark drop join state older than
    the horizon.  Rows later than the watermark are dropped rather than
    matched, which the table job's in-order rule decides row by row instead.
    """
    digits = F.coalesce(F.col("event_time").rlike(r"^[0-9]+\z"), F.lit(False))
    fails = (logins.where(digits & (F.col("status") == "FAIL"))
             .select("uid", "login_id", "event_time",
                     seconds_text_to_timestamp("event_time").alias("ts"))
             .withColumn("bucket", F.floor(F.unix_millis("ts") / F.lit(within_ms)))
             .withWatermark("ts", delay))
    first = fails.select(*[F.col(c).alias(f"a_{c}") for c in fails.columns])
    second = fails.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1))) \
        .select(*[F.col(c).alias(f"b_{c}") for c in fails.columns])
    horizon = F.expr(f"INTERVAL {within_ms} MILLISECONDS")
    cond = ((F.col("a_uid") == F.col("b_uid")) & (F.col("a_bucket") == F.col("b_bucket"))
            & (F.col("b_ts") >= F.col("a_ts")) & (F.col("b_ts") < F.col("a_ts") + horizon)
            & ((F.col("a_ts") < F.col("b_ts")) | (F.col("a_login_id") < F.col("b_login_id"))))
    return first.join(second, cond, "inner").select(
        F.col("a_uid").alias("uid"),
        F.col("a_login_id").alias("first_login_id"), F.col("b_login_id").alias("second_login_id"),
        F.col("a_event_time").alias("first_event_time"), F.col("b_event_time").alias("second_event_time"),
        F.lit(f"two login failures within {within_ms // 1000} s").alias("msg"))
