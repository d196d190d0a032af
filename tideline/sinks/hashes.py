"""Key-value hashes: last write per field wins, written idempotently.

Each batch is first reduced on Spark to the last write per (hash, field), so
a hot field costs one command per batch, not one per update.  Setting a field
is idempotent, so replaying a batch leaves the same content.
"""

from __future__ import annotations

from typing import Callable, Iterable, Mapping, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.streaming.runner import for_each_batch


class HashClient(Protocol):
    def hset_many(self, hash_name: str, mapping: Mapping[str, str]) -> None: ...

    def close(self) -> None: ...


def last_writes(df: DataFrame, hash_col: str, field: str, value: str, order_by: str) -> DataFrame:
    """Per (hash, field), the non-null value with the greatest ``order_by``."""
    return (df.where(F.col(value).isNotNull()).groupBy(hash_col, field)
            .agg(F.max_by(F.col(value), F.col(order_by)).alias(value)))


def write_hashes(df: DataFrame, connect: Callable[[], HashClient], hash_col: str = "hash_name",
                 field: str = "field", value: str = "value", chunk: int = 500) -> None:
    """Set fields of named hashes from (hash, field, value) rows, one client per partition."""

    def write(rows: Iterable) -> None:
        client = connect()
        try:
            pending: dict[str, dict[str, str]] = {}
            count = 0
            for r in rows:
                pending.setdefault(r[hash_col], {})[r[field]] = r[value]
                count += 1
                if count >= chunk:
                    _flush(client, pending)
                    pending, count = {}, 0
            _flush(client, pending)
        finally:
            client.close()

    df.select(hash_col, field, value).foreachPartition(write)


def _flush(client: HashClient, pending: Mapping[str, Mapping[str, str]]) -> None:
    for name, mapping in pending.items():
        if mapping:
            client.hset_many(name, mapping)


def stream_hash_upserts(stream: DataFrame, connect: Callable[[], HashClient], checkpoint: str,
                        order_by: str, hash_col: str = "hash_name", field: str = "field", value: str = "value",
                        trigger: str | None = "availableNow", timeout_s: float | None = 600.0) -> StreamingQuery:
    """Upsert a stream of writes into hashes, micro-batch by micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_hashes(last_writes(batch, hash_col, field, value, order_by), connect, hash_col, field, value)

    return for_each_batch(stream, write, checkpoint, trigger=trigger, timeout_s=timeout_s)


def redis_client_factory(host: str, port: int = 6379, db: int = 0,
                         extra: Mapping[str, object] | None = None) -> Callable[[], HashClient]:
    """A factory of hash clients backed by the ``redis`` package, if it is installed on the executors."""

    def connect() -> HashClient:
        import redis

        conn = redis.Redis(host=host, port=port, db=db, **dict(extra or {}))

        class _Client:
            def hset_many(self, hash_name: str, mapping: Mapping[str, str]) -> None:
                conn.hset(hash_name, mapping=dict(mapping))

            def close(self) -> None:
                conn.close()

        return _Client()

    return connect
