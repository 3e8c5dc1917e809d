"""An interpretable text quality classifier based on an additive model of lookup tables.

The features measure text composition and repetition, so they apply to any language that separates
words with spaces. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from quayside.llm.boosting import AdditiveModel
from quayside.llm.tasks import prepare_for_python, ship_library
from quayside.llm.words import Words, blocks, byte_table, flatten_to_bytes, split_words

THRESHOLD = 0.7

_CHARACTER_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digit": rb"[0-9]",
    "space": rb"[\x20\x09-\x0D]",
    "full_stop": rb"[.]",
    "exclamation": rb"[!?]",
    "punctuation": rb"[,;:'\"()-]",
    "beyond_ascii": rb"[\x80-\xFF]",
}


@dataclass(frozen=True)
class QualityModel:
    """Scores documents from 0 (low quality) to 1 (high quality) using only their text."""

    tables: AdditiveModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 50_000,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train on up to `max_examples` documents labelled 1 (high quality) or 0 in `labels`, sampled by id hash.

        Null labels and ids are ignored, and conflicting labels resolve to the minimum. With no negative
        examples, every text scores 1; with only negative examples, every text scores 0.
        """
        ship_library(docs.sparkSession)
        valid_df = labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        ).dropna()
        sample_df = (
            valid_df.groupBy("id")
            .agg(F.min("label").alias("label"))
            .orderBy(xxhash64("id"))
            .limit(max_examples)
        )
        examples = (
            docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
            .join(broadcast(sample_df), "id")
            .select(
                "id",
                "label",
                arrow_udf(_feature_lists, "array<double>")("text").alias("features"),
            )
            .orderBy(xxhash64("id"), "features")
            .limit(max_examples)
            .toArrow()
        )
        is_positive = examples["label"].to_numpy() == 1
        if is_positive.all() or not is_positive.any():
            return cls(AdditiveModel(np.inf if is_positive.all() else -np.inf, []))
        features = (
            pc.list_flatten(examples["features"])
            .to_numpy()
            .reshape(len(is_positive), -1)
        )
        return cls(AdditiveModel.fit(features, is_positive.astype(float)))

    def score(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Add the columns `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0).

        Rows are scored independently on their full text, so duplicates get the same score. Null is treated as empty.
        """
        scored_df = prepare_for_python(docs).withColumn(
            "score", self._score(text_column)
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def accepted(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return prepare_for_python(docs).filter(self._score(text_column) >= threshold)

    def explain(self, text: str | None) -> dict[tuple[str, ...], float]:
        """Return the log-odds contribution of each feature and feature pair for `text`."""
        texts = pa.array([text], pa.string())
        names = list(text_features(texts))
        features = feature_matrix(texts)
        return {
            tuple(names[column] for column in term.columns): float(
                term.table.ravel()[term.cells(features)[0]]
            )
            for term in self.tables.terms
        }

    def _score(self, text_column: str) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.tables.probabilities(feature_matrix(texts)))

        # Mark the UDF as nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
        return arrow_udf(score_batch, "double").asNondeterministic()(text_column)


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row per text and one column per feature from `text_features`."""
    return np.concatenate(
        [
            np.column_stack(list(text_features(texts[block]).values()))
            for block in blocks(texts)
        ]
    )


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the features for a block of texts, keyed by feature name."""
    lines = split_words(texts, rb"[^\r\n]", fold_case=False)
    return (
        _character_features(texts)
        | _word_features(split_words(texts))
        | _line_features(lines)
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    matrix = feature_matrix(texts)
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    names = ["symbol", *_CHARACTER_CLASSES]
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * len(names), sizes)
    bin_indices += np.frombuffer(
        data.tobytes().translate(byte_table(*_CHARACTER_CLASSES.values())), np.uint8
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * len(names)).reshape(
        len(texts), len(names)
    )
    return {
        f"{name}_share": count / np.maximum(sizes, 1)
        for name, count in zip(names, counts.T)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    text_ids = words.owners
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = (words.ids[:-1].astype(np.int64) << 32 | words.ids[1:])[same_text]
    repeats, max_repeats = _count_repeats(text_ids, words.ids, num_texts)
    bigram_repeats, _ = _count_repeats(
        text_ids[1:][same_text],
        pa.array(bigrams).dictionary_encode().indices.to_numpy(),
        num_texts,
    )
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            np.bincount(text_ids, lengths, num_texts) / word_counts
        ),
        "short_word_share": np.bincount(text_ids, lengths <= 3, num_texts)
        / word_counts,
        "long_word_share": np.bincount(text_ids, lengths > 20, num_texts) / word_counts,
        "repeated_word_share": repeats / word_counts,
        "top_word_share": max_repeats / word_counts,
        "repeated_pair_share": bigram_repeats / word_counts,
    }


def _line_features(lines: Words) -> dict[str, np.ndarray]:
    text_ids = lines.owners
    num_texts = len(lines.counts)
    line_counts = np.maximum(lines.counts, 1)
    data, offsets = flatten_to_bytes(lines.vocabulary)
    has_end_punctuation = np.isin(data[offsets[1:] - 1], list(b".!?\"'"))[lines.ids]
    return {
        "log_line_length": np.log1p(
            np.bincount(text_ids, np.diff(offsets)[lines.ids], num_texts) / line_counts
        ),
        "unfinished_line_share": np.bincount(text_ids, ~has_end_punctuation, num_texts)
        / line_counts,
        "repeated_line_share": _count_repeats(text_ids, lines.ids, num_texts)[0]
        / line_counts,
    }


def _count_repeats(
    text_ids: np.ndarray, ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats (occurrences after the first) per text: the total over all ids and the maximum for one id."""
    keys, counts = np.unique(text_ids << 32 | ids, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return np.bincount(keys >> 32, counts - 1, num_texts), max_repeats
