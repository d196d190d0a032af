"""Feeds with times beyond any calendar, lines that are nearly JSON, and topics of several partitions."""

from pyspark.sql import functions as F

from tideline.functions.time import lenient_epoch_millis
from tideline.operators.parsing import validate_browse_log, validate_sensor_feed
from tideline.plans import logins, sensors, timed_words
from tideline.streaming.alerting import record_keys

FEED = "feed_offset bigint, arrived_at timestamp, value string"


def write(spark, folder, name, rows, schema, clock):
    spark.createDataFrame(rows, schema).withColumn(clock, F.timestamp_seconds("second")).drop("second") \
        .write.parquet(f"{folder}/{name}.parquet")


def test_times_beyond_the_calendar_leave_other_windows_alone(spark, scratch_dir):
    far = [1_772_440_000_000_000_000, (1 << 63) - 1]
    times = [-(1 << 63), 1000, 2500, 3000, *far]
    write(spark, scratch_dir, "word_feed", [(i, i, f"kalo {t}") for i, t in enumerate(times)],
          "feed_offset bigint, second int, value string", "arrived_at")
    write(spark, scratch_dir, "sensor_feed", [(i, i, f"th-1\t{t}\t1.5") for i, t in enumerate(times)],
          "feed_offset bigint, second int, value string", "arrived_at")
    for job, ends in ((timed_words.word_event_tumbling_sets, {2: [1000], 4: [2500, 3000]}),
                      (timed_words.word_lateness_firings, {2: [1000], 4: [2500, 3000]}),
                      (timed_words.word_event_sliding_sets, {2: [1000], 4: [1000, 2500, 3000], 6: [2500, 3000]})):
        got = {int(r.window_end.timestamp()): r.ts_set for r in job(spark, scratch_dir).where(
            F.unix_seconds("window_end").between(0, 100)).collect()}
        assert got == ends, job.__name__
    sessions = timed_words.word_event_sessions(spark, scratch_dir).where("session_start is not null").collect()
    assert [s.counts for s in sessions] == [3]
    assert sensors.sensor_event_window_sums(spark, scratch_dir).where("window_start is not null").count() == 1
    rows = [(i, i, "web", "LOGIN", str(t)) for i, t in enumerate([1, 2, *far, 10 ** 25])]
    write(spark, scratch_dir, "login_events", [(i, s, p, "srv", "u", "ip", st, t) for i, s, p, st, t in rows],
          "login_id bigint, second int, platform string, server string, uid string, ip string, status string, "
          "event_time string", "received_at")
    assert logins.login_event_tumble_counts(spark, scratch_dir).count() >= 2


def test_only_whole_objects_are_browse_events(spark):
    # Made-up lines: one good event, and shapes that a lenient parser would take for it.
    good = '{"userID": 5, "eventTime": "2026-03-02 08:00:00", "eventType": "buy", "productID": "product_1"}'
    bad = [good + "}", f"{good} {good}", good + " junk}", f"{good},{good}", good + ",0", f"[{good}]", "", "{", "null"]
    raw = spark.createDataFrame(enumerate([good, f" {good}\n", *bad, None]), "log_id bigint, json string") \
        .withColumn("received_at", F.current_timestamp())
    valid, aside = validate_browse_log(raw.union(raw))
    assert sorted(r.log_id for r in valid.collect()) == [0, 1]
    assert sorted(r.log_id for r in aside.collect()) == list(range(2, len(bad) + 3))


def test_equal_offsets_in_two_partitions_are_two_records(spark):
    raw = spark.createDataFrame([(7, "a\t1\t2.5", 0), (7, "b\t1\t2.5", 1), (7, "b\t1\t2.5", 1), (8, "bad", 0), (8, "bad", 1)],
                                "feed_offset bigint, value string, partition int") \
        .withColumn("arrived_at", F.timestamp_seconds(F.lit(0)))
    valid, aside = validate_sensor_feed(raw, keys=record_keys(raw))
    assert sorted(r.sensor_id for r in valid.collect()) == ["a", "b"]
    assert sorted((r.partition, r.feed_offset) for r in aside.collect()) == [(0, 8), (1, 8)]


def test_the_year_zero_counts(spark):
    df = spark.createDataFrame([("0000-01-01 00:00:00",), ("0001-01-01 00:00:00",), ("0000-1-1",)], "t string")
    assert [r[0] for r in df.select(lenient_epoch_millis("t")).collect()] == [-62_167_219_200_000, -62_135_596_800_000, None]
