"""Writers: text folders, topics, database tables, key-value hashes and per-partition clients."""
