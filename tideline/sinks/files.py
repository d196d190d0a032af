"""Text folder output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as lines under ``path``; fails if it exists."""
    if len(df.columns) != 1:
        raise ValueError("write_text_lines needs exactly one string column")
    df.select(F.col(df.columns[0]).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def tuple_text(*cols: str) -> "F.Column":
    """Render columns as '(a,b,...)', the way tuples print."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
