"""Word jobs over lines of text files: counts, splits, running totals, count and clock windows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import aggregates, changelog, keywords, transforms, windows
from tideline.operators.ordered import cut_hot_keys, running_count
from tideline.plans import common
from tideline.plans.common import LINE_ORDER, parse_input, table
from tideline.session import ensure_utc, shared_folder
from tideline.sinks.files import write_text_lines
from tideline.sources.files import text_scan
from tideline.sources.tables import read_table_stream
from tideline.streaming.jobs import ingestion_stamp
from tideline.streaming.runner import to_table



TOKEN_ORDER = [*LINE_ORDER, "pos"]


def _tokens(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column | None]:
    """The words of all lines, and where to cut the frequent ones in scans of ``TOKEN_ORDER``."""
    tokens = transforms.explode_words(parse_input(spark, data_dir, "text_lines"), keep=["line_id", "arrived_at"])
    return cut_hot_keys(tokens, ["word"], TOKEN_ORDER, common.HOT_ROWS)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines (case, tabs and Unicode kept)."""
    return aggregates.word_counts(parse_input(spark, data_dir, "text_lines"), out="counts")


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words of the text files under ``input_path`` and write '(word,count)' lines.

    Fails if ``output_path`` exists.  Returns the counts.
    """
    counts = aggregates.word_counts(text_scan(spark, input_path), out="counts")
    write_text_lines(counts.select(F.format_string("(%s,%d)", "word", "counts").alias("value")), output_path)
    return counts


def flat_map_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every line: line_id, 1-based position, word."""
    return transforms.explode_words(parse_input(spark, data_dir, "text_lines"), keep=["line_id"])


def map_partition_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same words, split by a function called once per partition on Arrow batches."""
    return transforms.words_by_partition(parse_input(spark, data_dir, "text_lines"))


def filter_long_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Lines longer than ``n`` characters (UTF-16 code units), unchanged."""
    return transforms.longer_than(table(spark, data_dir, "text_lines"), "value", n).select("line_id", "value")


def reduce_group_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: its number of lines and of words."""
    return aggregates.line_totals(table(spark, data_dir, "text_lines"))


def _occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its running count per word in (arrived_at, line_id, pos) order."""
    tokens, chunk = _tokens(spark, data_dir)
    return running_count(tokens, ["word"], TOKEN_ORDER, chunk, out="counts")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence with the word's new total, as a continuous count emits it."""
    return _occurrences(spark, data_dir).select("line_id", "pos", "word", "counts")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts as a retract changelog: retract the old total, add the new one."""
    occ = _occurrences(spark, data_dir)
    return changelog.retract_running(occ, "counts", ["line_id", "pos"], ["word"])


def word_count_hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final content of the 'word_counts' hash: each word's total as decimal text.

    The stream writes every new total; only the last write per field survives,
    so the batch form writes the final totals directly.
    """
    counts = batch_word_count(spark, data_dir)
    return counts.select(F.col("word").alias("field"), F.col("counts").cast("string").alias("value"))


def count_tumbling_word_sums(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Per word, the sum of every complete block of ``size`` occurrences."""
    tokens, chunk = _tokens(spark, data_dir)
    return windows.count_tumbling(tokens, ["word"], TOKEN_ORDER, chunk, size)


def count_sliding_word_sums(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per word, on every ``slide``-th occurrence, the sum over the last ``size`` occurrences."""
    tokens, chunk = _tokens(spark, data_dir)
    return windows.count_sliding(tokens, ["word"], TOKEN_ORDER, chunk, size, slide)


def _clock_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.explode_words(parse_input(spark, data_dir, "text_lines"), keep=["arrived_at"], pos=None)


def proc_tumbling_word_sums(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of the recorded processing clock."""
    return windows.clock_window_counts(_clock_tokens(spark, data_dir), ["word"], "arrived_at", size)


def proc_sliding_word_sums(spark: SparkSession, data_dir: str, size: str = "15 seconds",
                           slide: str = "5 seconds") -> DataFrame:
    """Word counts per sliding window of the recorded processing clock."""
    return windows.clock_window_counts(_clock_tokens(spark, data_dir), ["word"], "arrived_at", size, slide)


def incremental_window_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per window by an incremental pairwise reduction of (word, 1) pairs."""
    pairs = _clock_tokens(spark, data_dir).withColumn("n", F.lit(1).cast("bigint"))
    return windows.window_reduce(pairs, ["word"], "arrived_at", size, "n", aggregate=F.sum)


def window_process_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per window by a function that sees every row of the window (here: their number)."""
    tokens = _clock_tokens(spark, data_dir)
    return windows.window_process(tokens, ["word"], "arrived_at", size, lambda rows: F.size(rows).cast("bigint"),
                                  "counts", fields=["arrived_at"])


def ingestion_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line stamped with the time the job read it."""
    return table(spark, data_dir, "text_lines").select("line_id", "value",
                                                        F.current_timestamp().alias("ingested_at"))


def ingestion_time_word_sums(spark: SparkSession, data_dir: str, size: str = "5 seconds", files_per_batch: int = 100) -> DataFrame:
    """Word counts per window of the time at which lines entered a stream over the files of the table.

    The stream records each line's stamp, ``files_per_batch`` files at a time, so the counts can be taken again later.
    """
    ensure_utc(spark)
    folder = f"{shared_folder(spark)}/ingested-lines-{uuid.uuid4().hex}"
    to_table(ingestion_stamp(read_table_stream(spark, data_dir, "text_lines", files_per_batch)), f"{folder}/lines", f"{folder}/state")
    stamped = spark.read.schema("line_id bigint, value string, ingested_at timestamp").parquet(f"{folder}/lines")
    tokens = transforms.explode_words(stamped, keep=["ingested_at"], pos=None)
    return windows.clock_window_counts(tokens, ["word"], "ingested_at", size)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payloads of the sensor feed, the word feed and the text lines in one relation."""
    return transforms.union_all([table(spark, data_dir, t).select("value")
                                 for t in ("sensor_feed", "word_feed", "text_lines")])


def connect_co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login ids as decimal text merged with text lines unchanged, one function per side."""
    return transforms.connect(
        table(spark, data_dir, "login_events"), table(spark, data_dir, "text_lines"),
        lambda d: d.select(F.col("login_id").cast("string").alias("value")),
        lambda d: d.select("value"))


def text_folder_write(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write every line's value to a new text folder and return the lines read back from it."""
    write_text_lines(table(spark, data_dir, "text_lines").select("value"), output_path)
    return text_scan(spark, output_path)


def token_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Total number of words over all lines (one row)."""
    return lines.agg(F.sum(F.size(split_words(F.col(text)))).cast("bigint").alias("tokens"))


def file_keywords(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The ten words that set each text file apart from the others, for a catalog or a search page."""
    return keywords.keywords(table(spark, data_dir, "text_lines"), "path", "value", most)
