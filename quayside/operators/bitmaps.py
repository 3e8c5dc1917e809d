"""Key sets encoded as bitmap rows of `_word` and `_bits`.

Integer keys are packed 64 consecutive values per word. Other key types use one word per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from quayside.functions.sql_text import quoted


def is_integral_column(df: DataFrame, column: str) -> bool:
    """Return whether the column has an integral type, so its keys can be bit-packed."""
    return isinstance(df.schema[column].dataType, IntegralType)


def word_and_bit(column: str, packed: bool) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bit mask within that word."""
    key = quoted(column)
    return (
        (f"shiftright(bigint({key}), 6)", f"shiftleft(1L, int({key} & 63))")
        if packed
        else (key, "1L")
    )


def build_bitmap(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of the keys in `column`, one per group if `group_cols` are given."""
    word, bit = word_and_bit(column, is_integral_column(df, column))
    return df.groupBy(expr(f"{word} AS _word"), *group_cols).agg(
        expr(f"bit_or({bit}) AS _bits")
    )
