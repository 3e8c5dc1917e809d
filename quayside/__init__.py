"""Quayside turns landed CSV files into validated, deduplicated and queryable tables on Spark."""
