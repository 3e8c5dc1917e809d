"""Parse and validate small CSV uploads, stored one per table row with the file text in `content`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, octet_length

from quayside.functions import csv_text
from quayside.functions.object_keys import extract_dataset, raw_prefix
from quayside.functions.sql_text import literal
from quayside.plans.dataset import Dataset

LARGE_UPLOAD_BYTES = 2**20
BLOCK_LINES = 2_000


def route_uploads(uploads_df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Add a `dataset` column derived from each upload's object key, or null for an unknown prefix."""
    return uploads_df.withColumn(
        "dataset", extract_dataset("object_key", [dataset.name for dataset in datasets])
    )


def read_uploads(uploads_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's uploads into one row per data line, including its `upload_id`.

    Fields map to schema columns by position. Missing, empty and unparseable fields become null;
    extra fields are dropped.
    """
    dataset_df = uploads_df.filter(
        col("object_key").startswith(raw_prefix(dataset.name))
    )
    return _extract_data_lines(dataset_df, "upload_id").selectExpr(
        "upload_id", *csv_text.columns("cells", dataset.schema)
    )


def find_malformed_lines(
    uploads_df: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Return the lines whose fields `read_uploads` would silently pad, drop or set to null, with the reason."""
    types = {
        column.dataType.simpleString(): column.dataType
        for ds in datasets
        for column in ds.schema
    }
    null_checks = " ".join(
        f"WHEN {literal(name)} THEN {csv_text.value('cells', 'i', dtype)} IS NULL"
        for name, dtype in types.items()
    )
    invalid_columns = f"filter(names, (name, i) -> get(cells, i) != '' AND CASE types[i] {null_checks} END)"
    schema_columns = {
        "names": _lookup_by_dataset({ds.name: ds.columns for ds in datasets}),
        "types": _lookup_by_dataset(
            {ds.name: [c.dataType.simpleString() for c in ds.schema] for ds in datasets}
        ),
    }
    return (
        _extract_data_lines(
            route_uploads(uploads_df, datasets).filter("dataset IS NOT NULL"),
            "upload_id",
            "dataset",
        )
        .withColumns(schema_columns)
        .withColumn(
            "bad_column",
            expr(f"if(size(cells) = size(names), get({invalid_columns}, 0), NULL)"),
        )
        .selectExpr(
            "upload_id",
            "line_no",
            "dataset",
            """CASE WHEN size(cells) < size(names) THEN 'too_few_cells'
                    WHEN size(cells) > size(names) THEN 'too_many_cells'
                    WHEN bad_column IS NOT NULL THEN 'bad_type' END AS problem""",
            "bad_column",
            "line",
        )
        .filter("problem IS NOT NULL")
    )


def check_headers(uploads_df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Compare each upload's header with its dataset's columns, ignoring ASCII case.

    Reports reordered, missing and extra columns, which positional parsing silently accepts.
    """
    header = f"translate({csv_text.header_line('content')}, '{ascii_uppercase}', '{ascii_lowercase}')"
    expected = _lookup_by_dataset(
        {ds.name: [name.lower() for name in ds.columns] for ds in datasets}
    )
    return (
        route_uploads(uploads_df, datasets)
        .filter("dataset IS NOT NULL")
        .select(
            "upload_id",
            "dataset",
            expr(header).alias("header"),
            expected.alias("expected"),
        )
        .withColumn("names", expr(csv_text.cells("header")))
        .selectExpr(
            "upload_id",
            "dataset",
            """CASE WHEN names IS NULL THEN 'empty'
                    WHEN names = expected THEN 'match'
                    WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
                    ELSE 'mismatch' END AS verdict""",
            "array_join(array_except(expected, names), ',') AS missing_columns",
            "array_size(filter(names, name -> NOT array_contains(expected, name))) AS extra_cells",
        )
    )


def _extract_data_lines(uploads_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the non-blank lines after the header as `line_no` (1-based), `line` and `cells`.

    `cells` is produced by a generator because Spark would otherwise inline its expression into a
    downstream filter and split the line again for every field the filter references.
    """
    cells = f"explode(array({csv_text.cells('line')})) AS cells"
    return (
        _split_into_blocks(uploads_df, *passthrough_cols)
        .selectExpr(
            *passthrough_cols, "header", "start", "posexplode(lines) AS (offset, line)"
        )
        .filter("start + offset > header AND trim(line) != ''")
        .selectExpr(*passthrough_cols, "start + offset + 1L AS line_no", "line", cells)
    )


def _split_into_blocks(uploads_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split uploads into blocks of `lines`, each with its `start` offset and the upload's `header` line index.

    A typical upload is a single block and is not shuffled. The occasional large upload is split and
    repartitioned so that no single task has to parse all of it.
    """
    header = f"{csv_text.header_index('content')} AS header"
    lines = csv_text.lines("content")
    is_large = octet_length("content") > LARGE_UPLOAD_BYTES
    blocks = f"""transform(sequence(0, size(lines) - 1, {BLOCK_LINES}),
                         start -> struct(start, slice(lines, start + 1, {BLOCK_LINES}) AS lines))"""
    repartitioned_df = (
        uploads_df.filter(is_large)
        .selectExpr(*passthrough_cols, header, f"explode(array({lines})) AS lines")
        .selectExpr(*passthrough_cols, "header", f"inline({blocks})")
        .repartition(
            uploads_df.sparkSession.sparkContext.defaultParallelism,
            "upload_id",
            "start",
        )
    )
    return (
        uploads_df.filter(~is_large)
        .selectExpr(*passthrough_cols, header, "0 AS start", f"{lines} AS lines")
        .union(repartitioned_df)
    )


def _lookup_by_dataset(mapping: Mapping[str, Sequence[str]]) -> Column:
    """Build a CASE expression that maps each row's `dataset` to an array of strings."""
    cases = [
        f"WHEN {literal(name)} THEN array({', '.join(map(literal, values))})"
        for name, values in mapping.items()
    ]
    return expr(f"CASE dataset {' '.join(cases)} END")
