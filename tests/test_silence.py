import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.streaming_inputs import split_by_arrival
from tideline.plans import sensors
from tideline.sources.tables import read_table_stream


def test_outages_survive_a_stop_and_restart(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01", "sensor_feed.parquet")
    inbox = os.path.join(scratch_dir, "sensor_feed.parquet")
    out, state = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "state")
    left_open = []
    for first, last in ((0, 2), (2, 4)):
        split_by_arrival(source, inbox, ["arrived_at", "feed_offset"], 4, first, last)
        sensors.stream_sensor_outages(read_table_stream(spark, scratch_dir, "sensor_feed", 1), out, state)
        now = F.lit(str(max(max(pq.read_table(os.path.join(inbox, f))["arrived_at"].to_pylist()) for f in os.listdir(inbox)))).cast("timestamp")
        got = sensors.settled_outages(spark.read.parquet(out), now).collect()
        assert sorted(map(repr, got)) == sorted(map(repr, sensors.sensor_outages(spark, scratch_dir).collect()))
        left_open.append({r[:2] for r in got if r.silent_until is None})
    assert left_open[0] - left_open[1]  # alerted before the stop, back after the restart
