"""Database tables read in parallel ranges of a numeric column."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table; with a partition column, ``partitions`` parallel range queries.

    The bounds only shape the ranges: rows outside them are still read, by
    the first and last range.  Without bounds they are taken from the table
    with one ``min``/``max`` query.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).first()
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
        if lower is None:
            return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=partitions, properties=props)
