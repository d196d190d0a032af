import os
from collections import Counter

from tests.fakes import FileConnection, read_jsonl
from tests.streaming_inputs import split_by_arrival
from tideline.plans import sensors
from tideline.sinks.jdbc import write_partitions
from tideline.sources.tables import SCHEMAS
from tideline.streaming.alerting import run_sensor_alerting


def test_alerts_reach_the_database_once_per_reading_across_restarts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    src = os.path.join(data_dir, "sensor_feed.parquet")
    inbox, db, bad_db = (os.path.join(scratch_dir, n) for n in ("in", "db", "bad"))
    os.makedirs(db)
    os.makedirs(bad_db)

    def start():
        raw = spark.readStream.schema(SCHEMAS["sensor_feed"]).option("maxFilesPerTrigger", "1").parquet(inbox)
        run_sensor_alerting(raw, lambda df: write_partitions(df, lambda: FileConnection(db), "alerts"),
                            lambda df: write_partitions(df, lambda: FileConnection(bad_db), "quarantine"),
                            os.path.join(scratch_dir, "ckpt"))

    split_by_arrival(src, inbox, ["arrived_at", "feed_offset"], 4, 0, 2)
    start()
    split_by_arrival(src, inbox, ["arrived_at", "feed_offset"], 4, 2, 4)
    start()
    written = {r["feed_offset"]: (r["sensor_id"], r["event_ms"], r["temperature"], r["previous"])
               for r in read_jsonl(db, "conn-")}
    want = {r.feed_offset: (r.sensor_id, r.event_ms, r.temperature, r.previous)
            for r in sensors.sensor_jump_alert(spark, data_dir).collect()}
    assert written == want
    quarantined = Counter(r["feed_offset"] for r in read_jsonl(bad_db, "conn-"))
    assert set(quarantined) == {r.feed_offset for r in sensors.sensor_feed_quarantine(spark, data_dir).collect()}
