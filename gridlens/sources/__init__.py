"""Readers and writers for CSV, Avro, Parquet and document collections."""
