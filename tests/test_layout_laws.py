"""Laws of the layout jobs on the sensor feed: rows unchanged, placement and order as promised."""

import os
from collections import Counter, defaultdict

from tideline.plans import sensors
from tideline.sources.tables import read_table


def test_rebalance_spreads_evenly(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, data_dir, "sensor_feed")
    out = sensors.rebalance_rows(spark, data_dir, n=16).collect()
    sizes = Counter(r.part for r in out)
    average = len(out) / 16
    assert set(sizes) <= set(range(16)) and all(average / 2 <= c <= average * 2 for c in sizes.values())
    assert Counter((r.feed_offset, r.value) for r in out) == Counter((r.feed_offset, r.value) for r in raw.collect())


def test_hash_partition_keeps_each_sensor_together(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = sensors.hash_partition_rows(spark, data_dir, n=16).collect()
    parts = defaultdict(set)
    for r in out:
        parts[r.sensor_id].add(r.part)
    assert all(len(p) == 1 for p in parts.values()) and all(0 <= r.part < 16 for r in out)
    assert sorted(r.feed_offset for r in out) == sorted(
        r.feed_offset for r in sensors.sensor_feed_validate(spark, data_dir).collect())


def test_sort_partition_orders_inside_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = sensors.sort_partition(spark, data_dir).collect()
    by_part = defaultdict(list)
    for r in out:
        by_part[r.part].append(r.event_ms)
    assert all(ms == sorted(ms) for ms in by_part.values())
    assert len(out) == sensors.sensor_feed_validate(spark, data_dir).count()


def test_partition_index_tags_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = sensors.partition_index_tag(spark, data_dir).collect()
    raw = read_table(spark, data_dir, "sensor_feed").collect()
    assert len(out) == len(raw) and all(r.task is not None and r.task >= 0 for r in out)
