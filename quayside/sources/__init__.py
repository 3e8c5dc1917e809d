"""Readers and writers for CSV files and uploads, stored tables, the catalog and the landing zone."""
