"""User-defined sources on Spark's Python data source API.

``CyclingNumbers`` is an endless stream of the texts "1" to "period" in
turn.  Its offsets are plain row counts, so a restarted query replays and
resumes exactly; each micro-batch is split into partitions read in parallel.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class CyclingNumbersReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.period = int(options.get("period", 10))
        self.rows_per_batch = int(options.get("rowsPerBatch", 10))
        self.partitions_per_batch = int(options.get("partitions", 2))
        self.position = 0

    def initialOffset(self) -> dict:
        return {"rows": 0}

    def latestOffset(self) -> dict:
        self.position += self.rows_per_batch
        return {"rows": self.position}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["rows"], end["rows"]
        step = max(1, -(-(hi - lo) // self.partitions_per_batch))
        return [_Range(a, min(hi, a + step)) for a in range(lo, hi, step)]

    def read(self, partition: _Range) -> Iterator[tuple]:
        for i in range(partition.start, partition.end):
            yield (str(i % self.period + 1), i)

    def commit(self, end: dict) -> None:
        pass


class CyclingNumbers(DataSource):
    """Endless "1".."period" texts; options: period, rowsPerBatch, partitions."""

    @classmethod
    def name(cls) -> str:
        return "cycling_numbers"

    def schema(self) -> str:
        return "value string, position bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return CyclingNumbersReader(self.options)


def register_sources(spark: SparkSession) -> None:
    """Make the custom sources available as ``spark.readStream.format(name)``."""
    spark.dataSource.register(CyclingNumbers)
