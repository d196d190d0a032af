"""Shared inputs of the jobs: validated feeds and their arrival order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.parsing import (
    parse_login_events,
    parse_roster_lines,
    validate_browse_log,
    validate_sensor_feed,
    validate_word_feed,
)
from tideline.session import ensure_utc
from tideline.sources.tables import read_table, spread_narrow

# Keys with more rows than this are cut into ranges in ordered scans.
HOT_ROWS = 400_000

# Arrival order of the feeds: the arrival clock, ties broken by topic position.
FEED_ORDER = ["arrived_at", "feed_offset"]
LOGIN_ORDER = ["received_at", "login_id"]
LINE_ORDER = ["arrived_at", "line_id"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def parse_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table about to be parsed, spread over the cores if it has too few splits."""
    return spread_narrow(table(spark, data_dir, name))


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct sensor readings."""
    return validate_sensor_feed(parse_input(spark, data_dir, "sensor_feed"))[0]


def timed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct timed words."""
    return validate_word_feed(parse_input(spark, data_dir, "word_feed"))[0]


def browse_events(spark: SparkSession, data_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Valid, distinct browse events, with the text fields named in ``also``."""
    return validate_browse_log(parse_input(spark, data_dir, "browse_log"), also=also)[0]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid student rows of the roster files."""
    return parse_roster_lines(parse_input(spark, data_dir, "roster_lines"))[0]


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login rows once each, with event_ms where event_time is valid."""
    return parse_login_events(parse_input(spark, data_dir, "login_events"))


def write_validated(outputs: tuple[DataFrame, DataFrame], valid_path: str, quarantine_path: str) -> None:
    """Write the valid rows of a feed and its quarantine as two new Parquet tables."""
    for rows, path in zip(outputs, (valid_path, quarantine_path)):
        rows.write.mode("errorifexists").parquet(path)
