r"""SQL expressions that split a column of CSV text into lines and cells.

`from_csv` can't distinguish a missing cell from an empty one or report a line's cell count, and strict
parsing needs both. Lines end with LF or CRLF. Double-quoted cells may contain commas, and \" escapes
a quote inside them. The regexes use possessive quantifiers to avoid stack overflows on very long cells.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StringType, StructType

from quayside.functions.parsing import strict_cast
from quayside.functions.sql_text import quoted

_LEADING_BLANK_LINES = r"\A(?: *+\r?\n)*+"
_CELL_AND_COMMA = r'("(?:[^"]++|(?<=\\)")*+"|[^,]*+),'


def lines(content: str) -> str:
    """Return SQL that splits `content` into an array of lines, without line endings."""
    return rf"split({content}, r'\r?\n')"


def header_index(content: str) -> str:
    """Return SQL for the zero-based index of the first line that isn't empty or all spaces."""
    return (
        rf"regexp_count(regexp_extract({content}, r'{_LEADING_BLANK_LINES}', 0), r'\n')"
    )


def header_line(content: str) -> str:
    """Return SQL for the first non-blank line, ignoring a byte order mark, or null if there is no such line."""
    line = rf"regexp_extract({content}, r'\A\x{{FEFF}}?+(?: *+\r?\n)*+([^\n]*?)(?:\r?\n|\z)', 1)"
    return f"CASE WHEN trim({line}) != '' THEN {line} END"


def cells(line: str) -> str:
    """Return SQL that splits a line into an array of unquoted, untrimmed cells."""
    unquote = r"""
        cell -> CASE WHEN length(cell) > 1 AND startswith(cell, '"') AND endswith(cell, '"')
                     THEN replace(substring(cell, 2, length(cell) - 2), r'\"', '"')
                     ELSE cell END"""
    return f"""
        CASE WHEN contains({line}, '"')
             THEN transform(regexp_extract_all(concat({line}, ','), r'{_CELL_AND_COMMA}', 1), {unquote})
             ELSE split({line}, ',') END"""


def value(cells: str, index: int | str, data_type: DataType) -> str:
    """Return SQL that casts the cell at `index` to `data_type`, yielding null if it is empty or invalid."""
    cell = f"get({cells}, {index})"
    return (
        f"nullif({cell}, '')"
        if isinstance(data_type, StringType)
        else strict_cast(cell, data_type)
    )


def columns(cells: str, schema: StructType) -> list[str]:
    """Return one SQL select expression per schema field, mapping cells to fields by position."""
    return [
        f"{value(cells, index, field.dataType)} AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    ]
