"""Stand-ins for external stores, writing to local files (made up for the tests)."""

from __future__ import annotations

import json
import os
import uuid


class FileConnection:
    """Records inserted rows and its own opening, one file per connection."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"conn-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "w")

    def insert(self, table, columns, rows):
        for r in rows:
            self.handle.write(json.dumps({"table": table, **dict(zip(columns, r))}, default=str) + "\n")

    def close(self):
        self.handle.close()


class FileHashClient:
    """Appends every field set to a log; replaying the log in order gives the hash contents."""

    def __init__(self, folder: str, batch: str):
        self.path = os.path.join(folder, f"hset-{batch}-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "w")

    def hset_many(self, hash_name, mapping):
        for k, v in mapping.items():
            self.handle.write(json.dumps([hash_name, k, v]) + "\n")

    def close(self):
        self.handle.close()


def read_jsonl(folder: str, prefix: str) -> list:
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(prefix):
            with open(os.path.join(folder, name)) as fh:
                rows.extend(json.loads(line) for line in fh)
    return rows
