"""Batch jobs that read and write files: alert publishing and backfills."""
