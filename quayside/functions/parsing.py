"""SQL expressions for strict string parsing that return null instead of failing the job.

Spark's casts tolerate padding, single-digit fields, fractions and time zones. Loads must reject these, so the
exact format is validated first; the cast then rejects invalid values such as 30 February.
No conversion depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Layouts for yyyy-MM-dd and yyyy-MM-ddTHH:mm:ss (9 stands for any digit), and regexes for numbers.
DATE_LAYOUT = "9999-99-99"
TIMESTAMP_LAYOUT = "9999-99-99T99:99:99"
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|NaN"


def strict_cast(text: str, data_type: DataType) -> str:
    """Return SQL that casts the expression `text` to `data_type`, yielding null for invalid input."""
    if isinstance(data_type, StringType):
        return text
    return f"if({_format_check_sql(text, data_type)}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def strict_timestamp(text: str) -> str:
    """Return SQL that parses a timestamp in exact yyyy-MM-ddTHH:mm:ss format, yielding null for invalid input."""
    return strict_cast(text, TimestampNTZType())


def strict_date(text: str) -> str:
    """Return SQL that parses a date in exact yyyy-MM-dd format, yielding null for invalid input."""
    return strict_cast(text, DateType())


def _format_check_sql(text: str, data_type: DataType) -> str:
    """Return a SQL predicate for the format constraints that the cast doesn't enforce."""
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return _layout_check_sql(
            text, DATE_LAYOUT if isinstance(data_type, DateType) else TIMESTAMP_LAYOUT
        )
    if isinstance(data_type, (IntegralType, FractionalType)):
        pattern = (
            INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
        )
        return rf"{text} RLIKE r'\A(?:{pattern})\z'"
    return "true"


def _layout_check_sql(text: str, layout: str) -> str:
    """Return a SQL predicate that checks the length, separators and leading and trailing digits of `text`.

    Once these match, the cast accepts only digits in the remaining positions. This runs on every raw row,
    and checking a few bytes is several times faster than a regex.
    """

    def byte_at(position: int) -> str:
        return f"substr(binary({text}), {position}, 1)"

    separator_checks = [
        f"{byte_at(pos)} = binary('{char}')"
        for pos, char in enumerate(layout, 1)
        if char != "9"
    ]
    boundary_checks = [
        f"{text} >= '0001'",
        f"{byte_at(-1)} >= binary('0')",
        f"{byte_at(-1)} <= binary('9')",
    ]
    return " AND ".join(
        [f"octet_length({text}) = {len(layout)}", *separator_checks, *boundary_checks]
    )
