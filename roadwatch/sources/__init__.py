"""Readers and writers for report files, alert files and Parquet tables."""
