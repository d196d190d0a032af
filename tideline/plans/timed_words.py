"""Jobs over the timed-word feed: running totals, labels, distinct words and event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import utf16_length
from tideline.operators import aggregates, transforms, windows
from tideline.operators.ordered import RANGE, cut_hot_keys, in_ranges, running_count
from tideline.operators.watermark import arrival_watermark, on_time
from tideline.operators.parsing import validate_word_feed
from tideline.plans import common
from tideline.plans.common import FEED_ORDER, table, timed_words
from tideline.session import materialize

WORD_DELAY_MS = 2000


def word_feed_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timed words of the raw feed, each record once; malformed ones are left out."""
    return timed_words(spark, data_dir).select("feed_offset", "arrived_at", "word", "event_ms")


def word_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed word records, once each, with the reason they were set aside."""
    return validate_word_feed(table(spark, data_dir, "word_feed"))[1]


def write_word_validation(spark: SparkSession, data_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid timed words and the quarantine as two Parquet tables."""
    common.write_validated(validate_word_feed(common.parse_input(spark, data_dir, "word_feed")), valid_path, quarantine_path)


def running_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its word's running total in arrival order."""
    words, chunk = cut_hot_keys(materialize(timed_words(spark, data_dir)), ["word"], FEED_ORDER, common.HOT_ROWS)
    counted = running_count(words, ["word"], FEED_ORDER, chunk, out="total")
    return counted.select("feed_offset", "word", "total")


def split_select_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed word labelled 'max' (longer than 5) or 'min', then both labels selected."""
    words = timed_words(spark, data_dir)
    n = utf16_length("word")
    labelled = transforms.label_rows(words, [("max", n > 5), ("min", n <= 5)])
    chosen = transforms.select_labels(labelled, ["max", "min"])
    return chosen.select("feed_offset", "word", F.explode("labels").alias("label"))


def stream_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct word once, with the position of its earliest arrival."""
    return aggregates.first_by_order(timed_words(spark, data_dir), ["word"], "feed_offset", FEED_ORDER,
                                     "first_offset")


def _marked_words(spark: SparkSession, data_dir: str, delay_ms: int = WORD_DELAY_MS) -> DataFrame:
    words = in_ranges(timed_words(spark, data_dir), FEED_ORDER)
    return arrival_watermark(words, "event_ms", FEED_ORDER, F.col(RANGE), delay_ms).drop(RANGE)


def word_event_tumbling_sets(spark: SparkSession, data_dir: str, size_ms: int = 2000) -> DataFrame:
    """Per word and 2 s event-time window, the distinct event times of on-time records."""
    marked = _marked_words(spark, data_dir)
    return windows.event_window_sets(marked, ["word"], "event_ms", size_ms)


def word_event_sliding_sets(spark: SparkSession, data_dir: str, size_ms: int = 4000,
                            slide_ms: int = 2000) -> DataFrame:
    """Per word and 4 s event-time window sliding by 2 s, the distinct event times of on-time records."""
    marked = _marked_words(spark, data_dir)
    return windows.event_window_sets(marked, ["word"], "event_ms", size_ms, slide_ms)


def word_event_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 2000) -> DataFrame:
    """Per word, record counts per event-time session (a gap over 2 s starts a new one)."""
    marked = _marked_words(spark, data_dir)
    kept = materialize(marked.where(on_time("watermark", F.try_add(F.col("event_ms"), F.lit(gap_ms)))))
    kept, chunk = cut_hot_keys(kept, ["word"], ["event_ms"], common.HOT_ROWS)
    return windows.sessions(kept, ["word"], "event_ms", "feed_offset", gap_ms, chunk, [F.count(F.lit(1)).alias("counts")])


def word_lateness_firings(spark: SparkSession, data_dir: str, size_ms: int = 2000,
                          allowed_ms: int = 3000) -> DataFrame:
    """Every emission of 2 s windows that accept late records for 3 s more."""
    marked = _marked_words(spark, data_dir)
    return windows.lateness_firings(marked, ["word"], "event_ms", FEED_ORDER, size_ms, allowed_ms)
