"""Readers for the source feeds: CSV directories, uploaded files, JSON and XML documents, and Parquet snapshots."""
