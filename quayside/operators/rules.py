"""Row-level validation rules: named conditions that a valid row must satisfy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.functions.parsing import strict_date, strict_timestamp
from quayside.functions.sql_text import literal, quoted

REJECT_REASONS = "reject_reasons"


@dataclass(frozen=True)
class Rule:
    """A validation rule. Rows where the SQL predicate `passes` is false or null get the reject reason `name`."""

    name: str
    passes: str

    @property
    def broken(self) -> str:
        """A SQL predicate that is true for rows that fail the rule and false for all others."""
        return f"({self.passes}) IS NOT TRUE"


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"null_{column}", f"{quoted(column)} IS NOT NULL")


def not_blank(column: str) -> Rule:
    """Require a non-empty string after trimming spaces. Tabs and no-break spaces aren't trimmed."""
    return Rule(f"blank_{column}", f"trim({quoted(column)}) != ''")


def valid_timestamp(column: str) -> Rule:
    """Require a valid timestamp in the exact format yyyy-MM-ddTHH:mm:ss."""
    return Rule(f"invalid_{column}", f"{strict_timestamp(quoted(column))} IS NOT NULL")


def valid_date(column: str) -> Rule:
    """Require a valid date in the exact format yyyy-MM-dd."""
    return Rule(f"invalid_{column}", f"{strict_date(quoted(column))} IS NOT NULL")


def all_rules_pass_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true for rows that pass every rule and false for all others."""
    return (
        f"({' AND '.join(['true', *(f'({rule.passes})' for rule in rules)])}) IS TRUE"
    )


def failed_rules_sql(rules: Sequence[Rule]) -> str:
    """Return SQL for a row's failed rule names, comma-separated in declaration order; null for a valid row."""
    reason_exprs = [
        "NULL",
        *(f"if({rule.broken}, {literal(rule.name)}, NULL)" for rule in rules),
    ]
    return f"nullif(concat_ws(',', {', '.join(reason_exprs)}), '')"


def mark_rejected(df: DataFrame, reasons_sql: str) -> DataFrame:
    """Set `reject_reasons` to the expression `reasons_sql` for rows that no earlier check has rejected."""
    return df.withColumn(
        REJECT_REASONS,
        expr(
            f"coalesce({REJECT_REASONS}, {reasons_sql})"
            if REJECT_REASONS in df.columns
            else reasons_sql
        ),
    )


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Record each row's failed rules in `reject_reasons`, keeping all rows."""
    return mark_rejected(df, failed_rules_sql(rules))


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return validated_df.filter(f"{REJECT_REASONS} IS NULL").drop(REJECT_REASONS)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return validated_df.filter(f"{REJECT_REASONS} IS NOT NULL")
