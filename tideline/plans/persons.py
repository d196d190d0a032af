"""Jobs over the writes of the person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import history
from tideline.plans import common
from tideline.plans.common import table


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's names and ages with the time from when to when they held, whichever job wrote them."""
    return history.versions(table(spark, data_dir, "person_rows"), ["id"], ["written_at", "write_id"], ["name", "age"],
                            clock="written_at", hot_rows=common.HOT_ROWS)
