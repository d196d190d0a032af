"""Named jobs over the event tables.

Each ``<name>(spark, data_dir)`` reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame; jobs
that also write somewhere take the output location as an argument.
"""
