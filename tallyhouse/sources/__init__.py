"""Readers and writers: Parquet tables, CSV, ZIP archives, JDBC and stored table layouts."""
