"""Text and delimited files, literal collections and number sequences."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (``value string``).

    Lines are split at ``\\n`` only, so carriage returns and other characters
    stay in the value, and an empty line is a row with an empty value.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path))


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The text files of a folder as a stream of lines; new files are picked up as they appear."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


ROSTER_CSV_SCHEMA = "id int, name string, age int, gender string, course string, score int"


def csv_scan(spark: SparkSession, path: str, schema: str = ROSTER_CSV_SCHEMA, sep: str = "|",
             header: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Typed rows of delimited files, skipping each file's header line.

    Quotes are not special: fields are taken as written.  ``mode`` follows
    Spark's CSV reader: by default fields that don't parse become null,
    ``DROPMALFORMED`` leaves their lines out, ``FAILFAST`` fails on the first.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("quote", "\u0000").option("mode", mode).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def collection_source(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Literal records as a DataFrame (small inputs and tests)."""
    return spark.createDataFrame(list(rows), schema)


def sequence_source(spark: SparkSession, lo: int, hi: int, name: str = "value") -> DataFrame:
    """Longs from ``lo`` to ``hi``, both ends included."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


def cycling_source(spark: SparkSession, rows_per_second: int = 1, period: int = 10) -> DataFrame:
    """An endless stream that repeats "1" to ``period`` as text, from Spark's rate source."""
    return (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
            .select((F.col("value") % period + 1).cast("string").alias("value"), "timestamp"))


def line_stream(spark: SparkSession, source: str = "files", **options) -> DataFrame:
    """A stream of text lines as ``value string``, from files, a topic or a socket.

    ``source="files"`` needs ``path``; ``"kafka"`` needs ``servers`` and
    ``topic``; ``"socket"`` needs ``host`` and ``port`` (a socket has no replay,
    so it suits trials only).
    """
    if source == "files":
        return text_stream(spark, options["path"], options.get("max_files_per_trigger"))
    if source == "kafka":
        from tideline.sources.kafka import topic_stream

        return topic_stream(spark, options["servers"], options["topic"],
                            options.get("starting_offsets", "latest")).select("value")
    if source == "socket":
        return (spark.readStream.format("socket").option("host", options["host"])
                .option("port", str(options["port"])).load())
    raise ValueError(f"unknown line source {source!r}")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (path, line_no, value), numbered from 1 per file.

    A large file is read in several splits, which may land in any partition;
    ordering by the split's start offset, then by Spark's monotonically
    increasing id (which follows the order inside a split), restores the
    file order.  All lines of one file meet in one task for the numbering.
    """
    from pyspark.sql import Window

    lines = text_scan(spark, path).select(
        F.col("_metadata.file_path").alias("path"), "value",
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"))
    w = Window.partitionBy("path").orderBy("_split", "_pos")
    return lines.select("path", F.row_number().over(w).cast("int").alias("line_no"), "value")
