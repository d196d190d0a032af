"""The chunked scans give the same results when only hot keys are split, on real feeds."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same, duck_connection
from tideline.operators import transforms, windows
from tideline.operators.ordered import RANGE, in_ranges, running_count
from tideline.operators.watermark import arrival_watermark, on_time
from tideline.plans.common import FEED_ORDER, sensor_readings, table, timed_words
from tideline.plans.statements import statement

# A low bound, so frequent keys are split and the rest are not.
HOT_ROWS = 40


def test_word_totals_with_hot_words_split(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tokens = transforms.explode_words(in_ranges(table(spark, data_dir, "text_lines"), ["arrived_at", "line_id"]),
                                      keep=["line_id", "arrived_at", RANGE])
    counted = running_count(tokens, ["word"], ["arrived_at", "line_id", "pos"], F.col(RANGE),
                            out="counts", hot_rows=HOT_ROWS)
    assert_same(counted.select("line_id", "pos", "word", "counts"), duck_connection(data_dir),
                statement("word_occurrence_totals"))


def test_sessions_with_hot_words_split(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    marked = arrival_watermark(in_ranges(timed_words(spark, data_dir), FEED_ORDER), "event_ms", FEED_ORDER,
                               F.col(RANGE), 2000)
    kept = in_ranges(marked.drop(RANGE).where(on_time("watermark", F.col("event_ms") + F.lit(2000))), ["event_ms"])
    out = windows.sessions(kept, ["word"], "event_ms", "feed_offset", 2000, F.col(RANGE),
                           [F.count(F.lit(1)).alias("counts")], hot_rows=HOT_ROWS)
    assert_same(out, duck_connection(data_dir), statement("word_time_sessions"))


def test_count_windows_with_hot_words_split(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tokens = transforms.explode_words(in_ranges(table(spark, data_dir, "text_lines"), ["arrived_at", "line_id"]),
                                      keep=["line_id", "arrived_at", RANGE])
    out = windows.count_sliding(tokens, ["word"], ["arrived_at", "line_id", "pos"],
                                F.col(RANGE), 5, 2, hot_rows=HOT_ROWS)
    assert_same(out, duck_connection(data_dir), statement("word_sliding_count_sums"))
