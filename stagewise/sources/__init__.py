"""Readers and writers: Parquet tables, landed CSV lines, CSV and JSON exports."""
