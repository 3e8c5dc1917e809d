"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

SCHEMA = "doc_id long, text string"

# Names that collide with the operators' temporary and output columns.
CLASHING_NAMES = (
    *(
        "id",
        "count",
        "length",
        "size",
        "hub",
        "value",
        "word",
        "site",
        "line",
        "page",
        "row",
        "position",
        "name",
    ),
    *(
        "kept",
        "keep_id",
        "score",
        "shard",
        "slot",
        "spans",
        "verdict",
        "rule",
        "start",
        "offset",
        "a.b",
    ),
    *(
        "_digest",
        "_word",
        "_BITS",
        "_maybe",
        "_page",
        "_lines",
        "_row",
        "_rows",
        "_tie",
        "_local",
        "_url",
        "_match",
    ),
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text whose word sequences do not overlap with those of other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, SCHEMA, rows).repartition(num_partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    return documents(spark, enumerate(texts), num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns in `CLASHING_NAMES` that are still present with their original values."""
    rows = [row.asDict() for row in df.collect()]
    return {
        name for name in CLASHING_NAMES if all(row.get(name) == "mine" for row in rows)
    }
