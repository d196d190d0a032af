"""Valid rows and quarantined records split each distinct input record exactly once."""

import os

import pytest

from tideline.plans import roster, sensors, shop, timed_words
from tideline.sources.tables import read_table

CASES = [
    ("sensor_feed", "feed_offset", sensors.sensor_feed_validate, sensors.sensor_feed_quarantine),
    ("word_feed", "feed_offset", timed_words.word_feed_validate, timed_words.word_feed_quarantine),
    ("browse_log", "log_id", shop.browse_log_validate, shop.browse_log_quarantine),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,key,valid,quarantine", CASES, ids=[c[0] for c in CASES])
def test_valid_and_quarantine_partition_the_records(spark, data_root, scale, table, key, valid, quarantine):
    data_dir = os.path.join(data_root, scale)
    keys = {r[0] for r in read_table(spark, data_dir, table).select(key).distinct().collect()}
    good = [r[0] for r in valid(spark, data_dir).select(key).collect()]
    bad = quarantine(spark, data_dir)
    bad_keys = [r[0] for r in bad.select(key).collect()]
    assert len(good) == len(set(good)) and len(bad_keys) == len(set(bad_keys))
    assert set(good) | set(bad_keys) == keys and not set(good) & set(bad_keys)
    assert bad.where("reason is null").count() == 0


def test_roster_lines_are_valid_skipped_or_quarantined(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = read_table(spark, data_dir, "roster_lines")
    body = lines.where("line_no <> 1 and value <> ''").count()
    assert roster.roster_csv_scan(spark, data_dir).count() + roster.roster_quarantine(spark, data_dir).count() == body


@pytest.mark.parametrize("write,valid,quarantine", [
    (sensors.write_sensor_validation, sensors.sensor_feed_validate, sensors.sensor_feed_quarantine),
    (timed_words.write_word_validation, timed_words.word_feed_validate, timed_words.word_feed_quarantine),
    (shop.write_browse_validation, shop.browse_log_validate, shop.browse_log_quarantine),
    (roster.write_roster_validation, roster.roster_csv_scan, roster.roster_quarantine)], ids=lambda f: f.__name__)
def test_both_tables_of_a_feed_are_written(spark, data_root, scratch_dir, write, valid, quarantine):
    data_dir = os.path.join(data_root, "odd")
    paths = [os.path.join(scratch_dir, name) for name in ("valid", "quarantine")]
    write(spark, data_dir, *paths)
    for path, rows in zip(paths, (valid(spark, data_dir), quarantine(spark, data_dir))):
        back = spark.read.parquet(path).select(rows.columns)
        assert back.count() == rows.count() > 0 and back.exceptAll(rows).count() == 0
