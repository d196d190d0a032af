"""Console output: labelled taps of a table or a stream, for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """Prefix every row with a label column, so several taps can share one console."""
    return df.select(F.lit(label).alias(column), *df.columns)


def tap(df: DataFrame, label: str, rows: int = 20) -> DataFrame:
    """Print up to ``rows`` labelled rows of a table and return it unchanged."""
    labelled(df, label).show(rows, truncate=False)
    return df


def console_stream(df: DataFrame, label: str, checkpoint: str, output_mode: str = "append",
                   trigger: str = "1 second", rows: int = 2**31 - 1) -> StreamingQuery:
    """Print every micro-batch of a stream (up to ``rows`` rows of each), labelled; a tap is its own query reading the source again."""
    return (labelled(df, label).writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
            .option("checkpointLocation", checkpoint).outputMode(output_mode)
            .trigger(processingTime=trigger).start())
