"""Split a table into Parquet files in arrival order, to replay it as a file stream."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_by_arrival(src: str, dest_dir: str, order: list[str], parts: int, start: int = 0,
                     stop: int | None = None) -> list[str]:
    """Write slices ``start..stop`` of ``parts`` arrival-ordered slices of ``src`` into ``dest_dir``.

    Files get increasing modification times, which is the order a file
    stream reads them in.
    """
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dest_dir, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    written = []
    for i in range(start, stop if stop is not None else parts):
        path = os.path.join(dest_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        written.append(path)
    return written
