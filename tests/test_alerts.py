import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.models import jump_alerts_model, rise_alerts_model
from tideline.operators.alerts import jump_alerts, rise_alerts
from tests.chunks import ChunkPlan
from tideline.plans import sensors

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    data = [(k, EPOCH + dt.timedelta(milliseconds=c), o, float(v)) for k, c, o, v in rows]
    return spark.createDataFrame(data, "sensor_id string, clock timestamp, seq long, temperature double")


def _rise(spark, rows, width_us=250_000, timer_ms=1000, hot_rows=None):
    plan = ChunkPlan(width_us)
    out = rise_alerts(_readings(spark, rows), ["sensor_id"], ["clock", "seq"], plan.of_timestamp("clock"),
                      "temperature", clock="clock", timer_ms=timer_ms, hot_rows=hot_rows)
    return sorted((r.sensor_id, r.us // 1000)
                  for r in out.select("sensor_id", F.unix_micros("alert_at").alias("us")).collect())


def test_rise_alert_examples(spark):
    # Made-up readings (key, clock ms, order, value).
    rows = [("a", 0, 1, 10), ("a", 100, 2, 11), ("a", 600, 3, 12), ("a", 1200, 4, 13), ("a", 2500, 5, 9),
            ("b", 0, 6, 10), ("b", 100, 7, 11), ("b", 500, 8, 11),
            ("c", 0, 9, 0), ("c", 100, 10, 5),
            ("d", 0, 11, 1), ("d", 100, 12, 2)]
    assert _rise(spark, rows) == [("a", 1100), ("a", 2200), ("d", 1100)]


def test_rise_alert_matches_model_on_random_input(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for key in ["hot", "k1", "k2", "k3"]:
        clock = 0
        for _ in range(400 if key == "hot" else 60):
            clock += rng.choice([0, 50, 300, 700, 1000, 1500])
            seq += 1
            rows.append((key, clock, seq, rng.choice([0, 1, 2, 3, 5, 8, 13, 13, -4])))
    rng.shuffle(rows)
    expected = rise_alerts_model([(k, c, o, v) for k, c, o, v in rows], 1000)
    assert _rise(spark, rows, width_us=400_000) == expected
    assert _rise(spark, rows, width_us=400_000, hot_rows=100) == expected


def test_jump_alert_examples(spark):
    rows = [("s", i, float(v)) for i, v in enumerate([15, 30, 5, -20, 0, 10])]
    df = spark.createDataFrame(rows, "sensor_id string, seq long, temperature double")
    plan = ChunkPlan(3)
    got = jump_alerts(df, ["sensor_id"], ["seq"], plan.of_millis("seq"), "temperature")
    assert sorted(r.temperature for r in got.collect()) == [15.0, 30.0]
    got = jump_alerts(df, ["sensor_id"], ["seq"], plan.of_millis("seq"), "temperature", mode="absolute",
                      initial=None)
    assert sorted(r.temperature for r in got.collect()) == [-20.0, 0.0, 5.0, 30.0]
    assert jump_alerts_model(rows, mode="absolute", initial=None) == [(1, 30, 15), (2, 5, 30), (3, -20, 5),
                                                                      (4, 0, -20)]


def test_sensor_rise_alert_matches_model_on_feed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    readings = sensors.sensor_feed_validate(spark, data_dir).select(
        "sensor_id", F.unix_micros("arrived_at").alias("us"), "feed_offset", "temperature").collect()
    rows = [(r.sensor_id, r.us, r.feed_offset, r.temperature) for r in readings]
    expected = rise_alerts_model(rows, 1_000_000)
    got = sorted((r.sensor_id, r.us) for r in sensors.sensor_rise_alert(spark, data_dir).select(
        "sensor_id", F.unix_micros("alert_at").alias("us")).collect())
    assert got == expected


def test_sensor_rise_alert_chunked_matches_model(spark, data_root, monkeypatch):
    from tideline.plans import common

    # A low target makes the busiest sensors hot, so that they are cut at every range.
    monkeypatch.setattr(common, "HOT_ROWS", 300)
    data_dir = os.path.join(data_root, "sf0.01")
    readings = sensors.sensor_feed_validate(spark, data_dir).select(
        "sensor_id", F.unix_micros("arrived_at").alias("us"), "feed_offset", "temperature").collect()
    expected = rise_alerts_model([(r.sensor_id, r.us, r.feed_offset, r.temperature) for r in readings], 1_000_000)
    got = sorted((r.sensor_id, r.us) for r in sensors.sensor_rise_alert(spark, data_dir).select(
        "sensor_id", F.unix_micros("alert_at").alias("us")).collect())
    assert got == expected


def test_rise_alert_plain_path_without_zero_resets(spark):
    rows = [("a", 0, 1, 3.0), ("a", 1500, 2, 4.0), ("a", 1600, 3, 0.0), ("a", 1700, 4, 2.0),
            ("b", 0, 5, -1.0), ("b", 100, 6, 5.0)]
    epoch = EPOCH
    df = spark.createDataFrame([(k, epoch + dt.timedelta(milliseconds=c), o, v) for k, c, o, v in rows],
                               "sensor_id string, clock timestamp, seq long, temperature double")
    for chunk in (None, ChunkPlan(500_000).of_timestamp("clock")):
        out = rise_alerts(df, ["sensor_id"], ["clock", "seq"], chunk, "temperature", clock="clock",
                          zero_resets=False)
        got = sorted((r.sensor_id, r.us // 1000) for r in out.select(
            "sensor_id", F.unix_micros("alert_at").alias("us")).collect())
        assert got == rise_alerts_model(rows, 1000, zero_resets=False)


def test_general_keyed_process_equals_the_parallel_rise_alert(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    general = sensors.keyed_process_function(spark, data_dir)
    parallel = sensors.sensor_rise_alert(spark, data_dir)
    assert general.count() == parallel.count() > 0
    assert general.exceptAll(parallel).count() == 0 and parallel.exceptAll(general).count() == 0
