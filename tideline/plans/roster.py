"""Jobs over pipe-separated student roster files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.parsing import parse_roster_lines
from tideline.plans import common
from tideline.plans.common import students, table

# Students older than 20, through a named view.
AGE_FILTER_SQL = "SELECT name, age FROM {view} WHERE age > 20"


def roster_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed student rows of every roster file, header lines skipped."""
    return students(spark, data_dir)


def roster_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty roster lines that do not parse, with the reason."""
    return parse_roster_lines(table(spark, data_dir, "roster_lines"))[1]


def write_roster_validation(spark: SparkSession, data_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid student rows and the quarantine as two Parquet tables."""
    common.write_validated(parse_roster_lines(common.parse_input(spark, data_dir, "roster_lines")), valid_path, quarantine_path)


def student_age_filter(spark: SparkSession, data_dir: str, view: str = "students") -> DataFrame:
    """Name and age of students older than 20 (one row per valid line), via a named view."""
    students(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(AGE_FILTER_SQL.format(view=view))


def roster_files_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed student rows and quarantined lines of pipe-separated files under ``path``.

    Each file's first line is its header; the rules are those of
    :func:`roster_csv_scan`.
    """
    from tideline.sources.files import numbered_lines

    return parse_roster_lines(numbered_lines(spark, path))
