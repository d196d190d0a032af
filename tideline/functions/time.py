"""Time expressions: lenient date-time text to epoch milliseconds, and millisecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The one accepted shape of a local date-time: yyyy-MM-dd HH:mm:ss.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def lenient_epoch_millis(c: Column | str) -> Column:
    """Epoch ms of 'yyyy-MM-dd HH:mm:ss' read in UTC, rolling overflowing fields over.

    Day 30 of February becomes 2 March, month 13 the next January and hour 24
    the next day, as a lenient calendar does.  Text of another shape gives null.
    """
    s = F.col(c) if isinstance(c, str) else c

    def part(i: int) -> Column:
        return F.regexp_extract(s, DATETIME_PATTERN, i).cast("int")

    year, month, day = part(1), part(2), part(3)
    hour, minute, second = part(4), part(5), part(6)
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(first_of_year, month - 1), day - 1)
    seconds = F.unix_date(date).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second
    ok = F.coalesce(s.rlike(DATETIME_PATTERN), F.lit(False))
    return F.when(ok, seconds * 1000).otherwise(F.lit(None).cast("bigint"))


EPOCH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS BIGINT
RETURN CASE
  WHEN s RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\\\z'
  THEN (CAST(unix_date(date_add(add_months(make_date(CAST(substr(s, 1, 4) AS INT), 1, 1),
                                           CAST(substr(s, 6, 2) AS INT) - 1),
                                CAST(substr(s, 9, 2) AS INT) - 1)) AS BIGINT) * 86400
        + CAST(substr(s, 12, 2) AS INT) * 3600
        + CAST(substr(s, 15, 2) AS INT) * 60
        + CAST(substr(s, 18, 2) AS INT)) * 1000
END
"""


def register_epoch_function(spark: SparkSession, name: str = "to_epoch_millis") -> str:
    """Register the lenient conversion as a SQL function.

    The body is SQL, so Spark inlines it into the calling query and no Python
    runs per row.
    """
    spark.sql(EPOCH_FUNCTION_SQL.format(name=name))
    return name


# Epoch milliseconds of the years 1 to 9999, which every reader of a timestamp can hold.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a Spark timestamp; null outside the years 1 to 9999."""
    ms = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), ms))


def seconds_text_to_timestamp(c: Column | str) -> Column:
    """Digits counting epoch seconds as a Spark timestamp; null for other text and outside the years 1 to 9999."""
    s = F.col(c) if isinstance(c, str) else c
    seconds = F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    return F.timestamp_seconds(F.when(seconds <= LAST_MILLIS // 1000, seconds))
