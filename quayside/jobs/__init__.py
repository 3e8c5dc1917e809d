"""Batch jobs that write data: loads, end-to-end ingestion, redrives and backfills."""
