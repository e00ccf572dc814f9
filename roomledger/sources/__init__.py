"""Readers and writers: Parquet tables, request logs, JSON export, JDBC."""
