"""Boilerplate removal by per-site line frequency.

Menus, footers and notices repeat across many pages of a site. Lines are counted and matched by hash, with
partial aggregation in every task, so neither a huge site nor a line on every page causes partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from quayside.llm.selection import row_key, split_by_bloom_filter
from quayside.operators.joins import unique_column_name, lookup_join
from quayside.scratch import materialize


def remove_boilerplate(
    docs: DataFrame,
    *,
    ratio: float = 0.01,
    min_pages: int = 5,
    site_column: str = "source",
    text_column: str = "text",
    count_column: str = "removed_lines",
) -> DataFrame:
    """Return every row of `docs` with its site's boilerplate lines removed and their count in `count_column`.

    A line is boilerplate if it appears on more than `ratio` of the site's pages and on at least `min_pages`
    pages; the minimum protects small sites. Lines are split on line feeds and compared in full, ignoring
    surrounding spaces, tabs and carriage returns. Blank lines and null or empty texts are preserved. A page
    containing only boilerplate becomes empty. Rows with a null site are treated as one site.

    Rows with the same site and text count as one page and are cleaned identically. Otherwise an article
    fetched many times would be classified as boilerplate, and every copy of it would be emptied.
    """
    site_hash = xxhash64(site_column)
    page_key = row_key(site_hash, text_column)
    line_hashes = transform(split(text_column, "\n"), _line_hash)
    pages = materialize(
        docs.select(
            page_key.alias("page"), site_hash.alias("site"), line_hashes.alias("lines")
        ).distinct()
    )
    boilerplate = materialize(_find_frequent_lines(pages, ratio, min_pages))

    key_column, removals_column, lines_column = (
        unique_column_name(docs, name) for name in ("_page", "_unwanted", "_lines")
    )
    removals = materialize(
        pages.select("page", "site", posexplode("lines").alias("position", "line"))
        .join(boilerplate, ["site", "line"], "left_semi")
        .groupBy(col("page").alias(key_column))
        .agg(collect_set("position").alias(removals_column))
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, page_key, removals.select(key_column)
    )
    retained_positions = array_except(
        sequence(lit(0), array_size(lines_column) - 1), removals_column
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col(lines_column)[position]),
        "\n",
    )
    cleaned = (
        lookup_join(
            candidates.withColumn(key_column, page_key), removals, key_column, "left"
        )
        .withColumn(lines_column, split(text_column, "\n"))
        .withColumn(text_column, coalesce(cleaned_text, text_column))
        .withColumn(
            count_column, coalesce(array_size(removals_column), lit(0)).cast("long")
        )
        .drop(key_column, removals_column, lines_column)
    )
    return unaffected.withColumn(count_column, lit(0).cast("long")).unionByName(cleaned)


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return when(line.rlike(r"[^ \t\r]"), xxhash64(btrim(line, lit(" \t\r"))))


def _find_frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    site_page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    repeated_lines = (
        pages.select(
            "site", explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    line_frequencies = lookup_join(repeated_lines, site_page_counts, "site")
    return line_frequencies.filter(col("pages") / col("site_pages") > ratio).select(
        "site", "line"
    )
