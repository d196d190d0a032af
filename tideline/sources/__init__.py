"""Readers: Parquet tables with explicit schemas, text and CSV files, streams, Kafka and JDBC."""
