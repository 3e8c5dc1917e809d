"""PII detection and redaction using rules and a gradient-boosted candidate classifier.

Strict rules match plain e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
High-recall generators produce many more candidates, and boosted trees score each one by its format and the
preceding words. The model adds `contact` (spelled-out e-mail addresses, national phone numbers), `device`
(IPv6 and MAC addresses), `account`, `identity` and `secret` spans. Detection runs in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from quayside.llm.boosting import BoostedTrees, sigmoid
from quayside.llm.pii_candidates import (
    KINDS,
    LEARNED_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidates,
    find_rule_spans,
)
from quayside.llm.tasks import prepare_for_python, ship_library

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PiiModel:
    """A PII classifier: boosted trees, their calibration slope and intercept, and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        *,
        max_candidates: int = 50_000,
        precision: float = 0.98,
    ) -> PiiModel:
        """Train on labelled examples, each with a `text` and its PII `spans` (`kind`, `start`, `end`).

        At most `max_candidates` candidates are sampled by hash. Candidates from a quarter of the texts are held
        out to calibrate the scores and to find, for each kind, the lowest threshold of at least 0.5 that reaches
        `precision`. A kind with no such threshold, for example one with no training examples, is never reported.
        """
        ship_library(examples.sparkSession)
        sample = (
            examples.select("text", "spans", xxhash64("text").alias("draw"))
            .mapInArrow(
                _label_candidates,
                "draw long, kind string, features array<double>, label double",
            )
            .orderBy("draw", "features")
            .limit(max_candidates)
            .toArrow()
        )
        return cls._fit(sample, precision)

    @classmethod
    def _fit(cls, sample: pa.Table, precision: float) -> PiiModel:
        is_holdout = sample["draw"].to_numpy() % 4 == 0
        if is_holdout.all() or not is_holdout.any():
            return cls(
                BoostedTrees([]), (0.0, 0.0), dict.fromkeys(LEARNED_KINDS, np.inf)
            )
        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
        )
        labels = sample["label"].to_numpy()
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        log_odds, labels = trees.log_odds(features[is_holdout]), labels[is_holdout]
        slope, intercept = _fit_platt_scaling(log_odds, labels)
        probabilities = sigmoid(slope * log_odds + intercept)
        kinds = sample["kind"].to_numpy()[is_holdout]
        thresholds = {
            kind: _threshold_for_precision(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in LEARNED_KINDS
        }
        return cls(trees, (slope, intercept), thresholds)

    def redact(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add `spans` (`kind`, `start`, `end`, `probability`), ordered by start and kind, and the `redacted` text.

        Offsets are in code points. Rule-based spans are always included, with probability 1. Each row is scored
        independently on its full text, so duplicate rows get the same result. Null and empty texts have no spans
        and are left unchanged.
        """

        def detect_spans(texts: pa.Array) -> pa.Array:
            return self.find_spans(texts)

        def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
            has_spans = pc.greater(pc.list_value_length(spans), 0)
            masked = map(
                _mask_spans,
                texts.filter(has_spans).to_pylist(),
                spans.filter(has_spans).to_pylist(),
            )
            return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))

        spans_udf = arrow_udf(
            detect_spans,
            "array<struct<kind: string, start: long, end: long, probability: double>>",
        )
        # Mark the UDF as nondeterministic, or Spark re-evaluates it for every expression that uses the column.
        annotated = prepare_for_python(docs).withColumn(
            "spans", spans_udf.asNondeterministic()(text_column)
        )
        return annotated.withColumn(
            "redacted", arrow_udf(mask_texts, "string")(text_column, "spans")
        )

    def find_spans(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans for each text in a batch."""
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist()
        accepted = {row: [] for row in row_indices}
        candidates = (
            (row, *candidate)
            for row in row_indices
            for candidate in find_candidates(texts[row].as_py())
        )
        slope, intercept = self.calibration
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            log_odds = self.trees.log_odds(
                np.array([features for _, _, features in batch], float)
            )
            for (row, span, _), probability in zip(
                batch, sigmoid(slope * log_odds + intercept).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((span, probability))
        selected = {
            row: _select_spans(texts[row].as_py(), accepted[row]) for row in row_indices
        }
        return pa.array(
            [selected.get(row, ()) for row in range(len(texts))], pa.list_(_SPAN)
        )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in example["spans"] or ()
            }
            for span, features in find_candidates(example["text"] or ""):
                values = (
                    example["draw"],
                    span.kind,
                    np.array(features, float),
                    float(span in true_spans),
                )
                rows.append(dict(zip(("draw", "kind", "features", "label"), values)))
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the scores and return its slope and intercept.

    Platt's smoothed targets keep the weights finite when the classes are perfectly separable.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    weights = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(inputs @ weights)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return float(weights[0]), float(weights[1])


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _select_spans(
    text: str, model_spans: Iterable[tuple[Span, float]]
) -> list[tuple[str, int, int, float]]:
    """Return all rule-based spans, plus the model spans that they don't fully cover.

    Where model spans overlap, the longest is kept.
    """
    selected = dict.fromkeys(find_rule_spans(text), 1.0)
    rule_mask = np.zeros(len(text), bool)
    model_mask = np.zeros(len(text), bool)
    for span in selected:
        rule_mask[span.start : span.end] = True
    for span, probability in sorted(
        model_spans, key=lambda item: (item[0].start - item[0].end, -item[1])
    ):
        if (
            not rule_mask[span.start : span.end].all()
            and not model_mask[span.start : span.end].any()
        ):
            model_mask[span.start : span.end] = True
            selected[span] = probability
    return [
        (*span, selected[span])
        for span in sorted(
            selected, key=lambda span: (span.start, KINDS.index(span.kind))
        )
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    """Replace each span with a tag such as `<EMAIL>`. Overlapping spans are merged under the first span's tag."""
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
