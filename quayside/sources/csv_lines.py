"""Parse CSV files line by line, with the same rules as small uploads, so strict loads can report malformed lines.

Files are split across tasks as usual. Each task assigns sequential IDs to its lines, and one summary row per split
is enough to locate the header and convert those IDs to line numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from quayside.functions import csv_text
from quayside.functions.sql_text import literal, quoted
from quayside.scratch import materialize
from quayside.sources.run_log import BAD_HEADER, MALFORMED
from quayside.sources.storage import literal_path


class SchemaMismatchError(ValueError):
    """Raised when a file's header or data lines don't match the schema. `status` distinguishes the two cases."""

    def __init__(
        self,
        status: str,
        message: str,
        bad_lines: int | None = None,
        first_bad_line: int | None = None,
    ):
        super().__init__(message)
        self.status = status
        self.bad_lines = bad_lines
        self.first_bad_line = first_bad_line


def parse_lines(
    spark: SparkSession, path: str, schema: StructType, strict: bool
) -> DataFrame:
    """Return one row per non-blank line after the header. If `strict`, raise `SchemaMismatchError` on any mismatch."""
    lines_df = materialize(_read_parsed_lines(spark, path, schema), dense=True)
    first_non_blank_id = F.min(when(col("_filled"), col("_number"))).alias(
        "first_filled"
    )
    line_count = count("*").alias("lines")
    split_stats_df = lines_df.groupBy("_part", "_split").agg(
        F.min("_number").alias("first"), line_count, first_non_blank_id
    )
    splits = sorted(split_stats_df.collect())
    header_ids = {
        split["_part"]: split.first_filled
        for split in reversed(splits)
        if split.first_filled is not None
    }
    is_header = col("_number").isin(list(header_ids.values()))
    if strict:
        _validate_lines(lines_df.withColumn("_is_header", is_header), splits)
    return lines_df.filter(col("_filled") & ~is_header).select(
        *map(quoted, schema.names)
    )


def _read_parsed_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return each line's parsed values, position and validation flags.

    The flags are `_filled` (not blank), `_fits` (matches the schema) and `_names` (matches the expected header).
    """
    position_exprs = [
        "_metadata.file_name AS _part",
        "_metadata.file_block_start AS _split",
    ]
    line_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    field_exprs = {
        name: f"get(_cells, {index})" for index, name in enumerate(schema.names)
    }
    has_cast_failure = " OR ".join(
        f"{expr} != '' AND {quoted(name)} IS NULL" for name, expr in field_exprs.items()
    )
    matches_header = " AND ".join(
        f"lower({expr}) = {literal(name.lower())}" for name, expr in field_exprs.items()
    )
    return (
        spark.read.text(literal_path(path), lineSep="\n")
        .selectExpr(
            *position_exprs,
            "monotonically_increasing_id() AS _number",
            f"{line_expr} AS _line",
        )
        .selectExpr("*", f"{csv_text.cells('_line')} AS _cells")
        .selectExpr("*", *csv_text.columns("_cells", schema))
        .selectExpr(
            "* EXCEPT (_line, _cells)",
            "trim(_line) != '' AS _filled",
            f"size(_cells) = {len(field_exprs)} AND NOT ({has_cast_failure}) AS _fits",
            f"size(_cells) = {len(field_exprs)} AND {matches_header} AS _names",
        )
    )


def _validate_lines(lines_df: DataFrame, splits: Sequence[Row]) -> None:
    is_malformed = "_filled AND NOT _is_header AND NOT _fits"
    bad_header_count, bad_line_count, first_bad_position = lines_df.selectExpr(
        "count_if(_is_header AND NOT _names)",
        f"count_if({is_malformed})",
        f"min(if({is_malformed}, struct(_part, _split, _number), NULL))",
    ).first()
    if bad_header_count:
        raise SchemaMismatchError(
            BAD_HEADER, "the header doesn't name the declared columns in their order"
        )
    if bad_line_count:
        file_name, split_offset, line_id = first_bad_position
        *preceding_splits, bad_split = [
            split
            for split in splits
            if split["_part"] == file_name and split["_split"] <= split_offset
        ]
        line_number = (
            sum(split.lines for split in preceding_splits)
            + line_id
            - bad_split.first
            + 1
        )
        raise SchemaMismatchError(
            MALFORMED,
            f"unfit lines: {bad_line_count}, the first is line {line_number}",
            bad_line_count,
            line_number,
        )
