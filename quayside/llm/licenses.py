"""Licence scanning by canonical digest lookup, using only built-in Spark functions.

Documents and known licences are reduced to the same canonical form, based on the SPDX matching guidelines,
and hash-joined on its SHA-256 digest. One small row per document is shuffled; text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from quayside.llm.known_licenses import TERMS, known_licenses
from quayside.scratch import materialize

BROADCAST_DIGESTS = 500_000

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}©(\n]*+(?:copyright:? *+(?:\(c\)|[©\d\[<{])|©|\(c\) *+\d{4}).*"
)


def scan_licenses(
    docs: DataFrame,
    reference_licenses: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the sorted `licenses` found for each id, their strictest `terms`, and an `is_license` flag.

    `is_license` is true if the whole text matches. Whole paragraphs and lines are also looked up, to find
    embedded headers and notices. Matching is exact, so a single different word prevents a match.
    `reference_licenses` defaults to `known_licenses` and must have the same columns. Null and empty texts
    have no licences and null `terms`. Rows with the same id, including null, are aggregated together.
    """
    reference_licenses = (
        known_licenses(docs.sparkSession)
        if reference_licenses is None
        else reference_licenses
    )
    digests = materialize(
        reference_licenses.select(
            "license",
            "terms",
            replace(canonicalize_lines(col("text")), lit("\n")).alias("form"),
        )
        .filter("form != ''")
        .select("license", "terms", _digest(col("form")).alias("digest"))
    )
    if digests.count() <= BROADCAST_DIGESTS:
        digests = broadcast(digests)

    paragraphs = when(col("form").contains("\n\n"), split("form", "\n\n")).otherwise(
        array()
    )
    segments = (
        docs.select(
            col(id_column).alias("id"),
            canonicalize_lines(col(text_column)).alias("form"),
        )
        .select(
            "id",
            posexplode(concat(array("form"), paragraphs, split("form", "\n"))).alias(
                "place", "unit"
            ),
        )
        .select("id", "place", _digest(replace("unit", lit("\n"))).alias("digest"))
    )
    strictness = array_position(lit(list(TERMS)), col("terms"))
    return (
        segments.join(digests, "digest", "left")
        .filter("place = 0 OR license IS NOT NULL")
        .groupBy(col("id").alias(id_column))
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            max_by("terms", strictness).alias("terms"),
            expr("bool_or(place = 0 AND license IS NOT NULL)").alias("is_license"),
        )
    )


def canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, normalise spellings and keep only letters, digits and newlines."""
    canonical_text = regexp_replace(lower(coalesce(text, lit(""))), _COPYRIGHT_LINE, "")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical_text = replace(canonical_text, lit(variant), lit(replacement))
    return regexp_replace(canonical_text, r"[^\p{L}\p{N}\n]+", "")


def _digest(canonical_text: Column) -> Column:
    return sha2(canonical_text, 256)
