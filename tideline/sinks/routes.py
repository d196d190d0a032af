"""Several outputs from one read: route rows inside one micro-batch."""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_routes(batch: DataFrame, writers: Mapping[str, Callable[[DataFrame], None]],
                 route_col: str = "route") -> None:
    """Write each route of a routed batch with its own writer, reading the batch once.

    The batch is cached for the duration of the writes and released after.
    """
    cached = batch.persist()
    try:
        for name, write in writers.items():
            write(cached.where(F.col(route_col) == name).drop(route_col))
    finally:
        cached.unpersist()
