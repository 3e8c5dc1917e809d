"""Helpers for excluding NaN and infinity from reports. Monetary columns are doubles, and loads accept both values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def finite_or_null(amount: Column | str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def finite_sum(amount: Column | str) -> Column:
    """Return an aggregate expression that sums the finite amounts, or 0 if there are none."""
    return coalesce(F.sum(finite_or_null(amount)), lit(0.0))
