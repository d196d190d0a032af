"""Chunks of equal width in an order column, for tests that need to know where a scan is cut."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChunkPlan:
    width_us: int
    rows_per_chunk: int | None = None

    def of_timestamp(self, c: str) -> Column:
        return F.floor(F.unix_micros(F.col(c)) / self.width_us).cast("bigint")

    def of_millis(self, c: str) -> Column:
        return F.floor(F.col(c) * 1000 / self.width_us).cast("bigint")

    @property
    def hot_rows(self) -> int | None:
        return self.rows_per_chunk
