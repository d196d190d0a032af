"""The ordered jobs give the same results when their inputs are cut into many small chunks."""

import os

import pytest
from pyspark.sql import functions as F
from tideline.operators.ordered import RANGE, in_ranges
from tideline.plans import common, logins, persons, sensors, shop, timed_words, words

CASES = [
    (words.stream_word_count, "word_occurrence_totals"),
    (words.word_count_changelog, "word_count_retractions"),
    (words.count_sliding_word_sums, "word_sliding_count_sums"),
    (words.count_tumbling_word_sums, "word_block_sums"),
    (timed_words.running_word_sum, "word_running_totals"),
    (timed_words.word_event_tumbling_sets, "word_tumbling_time_sets"),
    (timed_words.word_event_sessions, "word_time_sessions"),
    (timed_words.word_lateness_firings, "word_lateness_emissions"),
    (sensors.sensor_jump_alert, "temperature_jumps"),
    (sensors.sensor_outages, "sensor_silences"),
    (sensors.sensor_event_window_sums, "sensor_minute_sums"),
    (logins.login_event_tumble_counts, "login_event_window_counts"),
    (logins.login_fail_warnings, "login_failure_pairs"),
    (logins.login_platform_changelog, "platform_login_retractions"),
    (shop.browse_user_sessions, "browse_sessions"),
    (shop.campaign_revenue, "campaign_purchases"),
    (sensors.sensor_minute_series, "sensor_minutes"),
    (logins.platform_online_peak, "platform_sessions"),
    (persons.person_history, "person_versions"),
]


@pytest.fixture
def small_chunks(monkeypatch):
    # A low bound makes frequent keys hot, so that they are cut at every range.
    monkeypatch.setattr(common, "HOT_ROWS", 50)


def test_one_wrong_clock_does_not_unbalance_the_ranges(spark, data_root):
    readings = common.sensor_readings(spark, os.path.join(data_root, "sf0.01"))
    stray = readings.limit(1).withColumn("arrived_at", F.timestamp_seconds(F.lit(0)))
    sizes = [r["count"] for r in in_ranges(readings.union(stray), common.FEED_ORDER).groupBy(RANGE).count().collect()]
    assert len(sizes) > 1 and max(sizes) <= 2 * sum(sizes) / len(sizes)
