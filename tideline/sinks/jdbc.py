"""Database writes: batched appends, per-partition connections and streaming inserts."""

from __future__ import annotations

from typing import Callable, Iterable, Mapping, Protocol, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.streaming.runner import for_each_batch, with_batch_id


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows to a database table in batched inserts; never truncates or drops it.

    ``partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    out.write.mode("append").jdbc(url, table, properties=props)


class Connection(Protocol):
    def insert(self, table: str, columns: Sequence[str], rows: Sequence[tuple]) -> None: ...

    def close(self) -> None: ...


def write_partitions(df: DataFrame, connect: Callable[[], Connection], table: str,
                     batch_rows: int = 1000) -> None:
    """Write each partition through one connection, opened before and closed after the partition.

    ``connect`` is called on the executors; rows are sent in batches of
    ``batch_rows``.
    """
    columns = df.columns

    def write(rows: Iterable) -> None:
        conn = connect()
        try:
            batch = []
            for r in rows:
                batch.append(tuple(r))
                if len(batch) >= batch_rows:
                    conn.insert(table, columns, batch)
                    batch = []
            if batch:
                conn.insert(table, columns, batch)
        finally:
            conn.close()

    df.foreachPartition(write)


def stream_to_table(stream: DataFrame, url: str, table: str, checkpoint: str,
                    properties: Mapping[str, str] | None = None, batch_id_column: str | None = "batch_id",
                    trigger: str | None = "availableNow", timeout_s: float | None = 600.0) -> StreamingQuery:
    """Insert every micro-batch into a database table (at least once).

    Each row carries the micro-batch id in ``batch_id_column`` so the target
    can discard a batch replayed after a failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_batch_id(batch, batch_id, batch_id_column) if batch_id_column else batch
        jdbc_append(rows, url, table, properties)

    return for_each_batch(stream, write, checkpoint, trigger=trigger, timeout_s=timeout_s)
