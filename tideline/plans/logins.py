"""Jobs over platform logins: windowed counts in SQL, failure patterns and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import millis_to_timestamp
from tideline.operators import aggregates, changelog, groups, intervals, patterns
from tideline.operators.watermark import arrival_watermark, on_time
from tideline.operators.ordered import RANGE, cut_hot_keys, in_ranges, running_count
from tideline.plans import common
from tideline.plans.common import LOGIN_ORDER, logins, table
from tideline.session import materialize

LOGIN_DELAY_MS = 2000

# Counts LOGIN rows per platform and 2-second window of a view with an
# event-time column ``ts`` and a ``counted`` flag (on time for its window).
WINDOW_COUNT_SQL = """
SELECT true AS is_add, platform, window.start AS window_start, window.end AS window_end,
       count(1) AS counts
FROM {view}
WHERE status = 'LOGIN' AND counted
GROUP BY platform, window(ts, '{size}')
"""


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole login row per user id (which one is open)."""
    return aggregates.distinct_by_key(table(spark, data_dir, "login_events"), ["uid"])


def login_event_tumble_counts(spark: SparkSession, data_dir: str, size_ms: int = 2000,
                              view: str = "login_stream") -> DataFrame:
    """LOGIN counts per platform and 2 s event-time window, as an add-only changelog, via SQL.

    The watermark (greatest event time of earlier arrivals minus 2 s, over all
    valid rows) marks which rows still count for their window; the view then
    carries the event-time attribute ``ts`` and SQL does the window count.
    """
    valid = in_ranges(logins(spark, data_dir).where(F.col("event_ms").isNotNull()), LOGIN_ORDER)
    marked = arrival_watermark(valid, "event_ms", LOGIN_ORDER, F.col(RANGE),
                               LOGIN_DELAY_MS)
    end_ms = F.try_add(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms)), F.lit(size_ms))
    staged = marked.select("platform", "status", millis_to_timestamp("event_ms").alias("ts"),
                           on_time("watermark", end_ms).alias("counted"))
    staged.createOrReplaceTempView(view)
    return spark.sql(WINDOW_COUNT_SQL.format(view=view, size=f"{size_ms} milliseconds"))


def login_proc_tumble_counts(spark: SparkSession, data_dir: str, size: str = "2 seconds",
                             view: str = "login_proc_stream") -> DataFrame:
    """LOGIN counts per platform and 2 s window of the arrival clock, via the same SQL."""
    staged = logins(spark, data_dir).select("platform", "status", F.col("received_at").alias("ts"),
                                            F.lit(True).alias("counted"))
    staged.createOrReplaceTempView(view)
    return spark.sql(WINDOW_COUNT_SQL.format(view=view, size=size))


def login_fail_warnings(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Every pair of one user's login failures less than 10 s apart, events in between allowed.

    Rows whose event time is below the greatest event time of earlier
    arrivals are late and ignored (an in-order watermark).
    """
    valid = in_ranges(logins(spark, data_dir).where(F.col("event_ms").isNotNull()), LOGIN_ORDER)
    marked = arrival_watermark(valid, "event_ms", LOGIN_ORDER, F.col(RANGE), 0)
    kept = marked.where(F.col("watermark").isNull() | (F.col("event_ms") >= F.col("watermark")))
    fails = kept.where(F.col("status") == "FAIL").select("uid", "event_ms", "login_id", "event_time")
    pairs = patterns.followed_by_any(fails, fails, ["uid"], "event_ms", "login_id", within_ms,
                                     ["event_time"], ["event_time"])
    return patterns.pattern_rows(pairs, [
        "uid",
        F.col("a_login_id").alias("first_login_id"),
        F.col("b_login_id").alias("second_login_id"),
        F.col("a_event_time").alias("first_event_time"),
        F.col("b_event_time").alias("second_event_time"),
        F.lit(f"two login failures within {within_ms // 1000} s").alias("msg"),
    ])


def login_platform_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running LOGIN count per platform as a retract changelog in arrival order."""
    login_rows = materialize(logins(spark, data_dir).where(F.col("status") == "LOGIN"))
    login_rows, chunk = cut_hot_keys(login_rows, ["platform"], LOGIN_ORDER, common.HOT_ROWS)
    counted = running_count(login_rows, ["platform"], LOGIN_ORDER, chunk, out="counts")
    return changelog.retract_running(counted, "counts", ["login_id"], ["platform"])


def platform_online_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: sessions from login to logout, the seconds spent online, and when most users were online at once.

    A login opens a session unless the user has one open on the platform; the next logout ends it.
    """
    seconds = F.col("event_ms") / F.lit(1000)
    used = (logins(spark, data_dir).where(F.col("status").isin("LOGIN", "LOGOUT") & (seconds <= 2147483647))
            .select("platform", "uid", "login_id", "status", seconds.cast("bigint").alias("at")))
    steps = materialize(intervals.opened_and_closed(used, ["platform", "uid"], ["at", "login_id"], F.col("status") == "LOGIN",
                                                    hot_rows=common.HOT_ROWS))
    at, start = F.col("at"), F.col("step") == 1
    # Ends minus starts is the time online, but for a session that never ended, whose start must not count.
    unended = F.when(F.sum("step") > 0, F.max(F.when(start, at))).otherwise(0)
    users = steps.groupBy("platform", "uid").agg(F.count_if(start).alias("sessions"),
                                                 (unended - F.sum(at * F.col("step"))).alias("online"))
    totals = users.groupBy("platform").agg(F.sum("sessions").alias("sessions"), F.sum("online").alias("online_seconds"))
    peaks = intervals.greatest_overlap(steps, ["platform"], "at", most="peak_users", first="peak", hot_rows=common.HOT_ROWS)
    return (totals.unionByName(peaks, allowMissingColumns=True).groupBy("platform")
            .agg(*(F.max(c).alias(c) for c in ["sessions", "online_seconds", "peak_users", "peak"]))
            .withColumn("peak_at", F.timestamp_seconds("peak")).drop("peak"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by shared IP addresses, also over other accounts, to find rings run by one party."""
    grouped = groups.grouped_by_shared(table(spark, data_dir, "login_events"), "uid", "ip", size="accounts")
    return grouped.withColumnRenamed("group", "group_uid").select("uid", "group_uid", "accounts")
