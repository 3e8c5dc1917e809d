"""Word segmentation of concatenated names such as `freecasinobonus`, using a unigram model and Viterbi search.

The vocabulary remains a DataFrame. Substring probabilities for each distinct name are looked up with a
join, so the vocabulary never has to be pruned to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    struct,
    when,
)

from quayside.llm.tasks import prepare_for_python, ship_library
from quayside.llm.words import ALPHABETIC, blocks, split_words
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

MAX_WORD_LENGTH = 24

_KNOWN_WORD_PROBABILITY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)


def count_words(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Return each lower-cased `word` (letters a to z only) with its `count` across all documents."""
    partial_df = prepare_for_python(docs.select(text_column)).mapInArrow(
        _count_in_blocks, "word string, count long"
    )
    words_df = partial_df.filter(
        col("word").rlike(rf"\A[a-z]{{1,{MAX_WORD_LENGTH}}}\z")
    )
    return words_df.groupBy("word").agg(F.sum("count").alias("count"))


def segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct `name` into its most likely `words`. Names must be non-null and non-empty.

    `word_counts` is the output of `count_words`. `known_words` get a minimum probability even if absent from it.
    """
    ship_library(names.sparkSession)
    word_counts = materialize(word_counts)
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    min_probs = dict.fromkeys(known_words, _KNOWN_WORD_PROBABILITY)
    unknown_cost = -math.log(min(1 / total, _KNOWN_WORD_PROBABILITY))

    def segment_batch(names: pa.Array, matches: pa.Array) -> pa.Array:
        segmentations = []
        for name, entries in zip(names.to_pylist(), matches.to_pylist()):
            probs = {
                entry["word"]: max(
                    entry["count"] / total, min_probs.get(entry["word"], 0)
                )
                for entry in entries
            }
            segmentations.append(
                find_best_segmentation(name, min_probs | probs, unknown_cost)
            )
        return pa.array(segmentations, pa.list_(pa.string()))

    substrings = expr(
        "array_distinct(flatten(transform(sequence(1, length(name)), start -> transform("
        f"sequence(1, least({MAX_WORD_LENGTH}, length(name) - start + 1)), size -> substring(name, start, size)))))"
    )
    substrings_df = (
        names.select("name")
        .distinct()
        .select("name", explode(substrings).alias("word"))
    )
    matches = collect_list(when(col("count").isNotNull(), struct("word", "count")))
    lattices_df = (
        lookup_join(substrings_df, word_counts, "word", "left")
        .groupBy("name")
        .agg(matches.alias("found"))
    )
    return lattices_df.select(
        "name",
        arrow_udf(segment_batch, "array<string>")("name", "found").alias("words"),
    )


def find_best_segmentation(
    name: str, probabilities: Mapping[str, float], unknown_cost: float
) -> list[str]:
    """Return the segmentation with the highest product of word probabilities. Unknown words are penalised by length."""

    def word_cost(word: str) -> float:
        probability = probabilities.get(word)
        return (
            -math.log(probability)
            if probability
            else unknown_cost + _UNKNOWN_LETTER_COST * len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch[0], 2**23):
            words = split_words(batch[0][block], ALPHABETIC)
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.string()),
                    "count": np.bincount(words.ids),
                }
            )
