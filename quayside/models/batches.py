"""Detect files whose volume, reject rates or value distributions are anomalous compared with earlier files.

Each file is summarized by a few metrics. Each metric gets a robust z-score based on the median and median absolute
deviation (MAD) of earlier files, so one bad file doesn't shift the baseline. A feed may mix large exports with
small corrections, so a volume close to that of two earlier files is also considered normal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, sort_array
from pyspark.sql.types import NumericType

from quayside.functions.sql_text import literal, quoted
from quayside.operators.dedupe import duplicate_reason
from quayside.operators.rules import REJECT_REASONS
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID

# Noise floors: the minimum spread assumed for a metric, however similar the earlier files were.
_SHARE_NOISE = 0.01
_LOG_NOISE = 0.25
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def batch_metrics(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Aggregate `validate_rows` output to one row per file and `metric`, with its `value` and expected `noise`.

    Volume and numeric values are log-scaled. ID columns are excluded because they increase by design.
    Values from duplicate rows are also excluded.
    """
    is_duplicate = f"{REJECT_REASONS} <=> {literal(duplicate_reason(dataset.key))}"
    rate_noise = f"greatest({_SHARE_NOISE}, 0.5 / sqrt(count(*)))"
    metrics = {
        "volume": ("ln(count(*))", _LOG_NOISE),
        "duplicates": (f"count_if({is_duplicate}) / count(*)", rate_noise),
    }
    for reason in [
        *(rule.name for rule in dataset.rules),
        *(foreign_key.reason for foreign_key in dataset.parents),
    ]:
        metrics[reason] = (
            f"count_if(find_in_set({literal(reason)}, {REJECT_REASONS}) > 0) / count(*)",
            rate_noise,
        )
    for column in dataset.schema:
        if (
            isinstance(column.dataType, NumericType)
            and column.name.rpartition("_")[2] != "id"
        ):
            value = f"double({quoted(column.name)})"
            scaled_value = f"if(abs({value}) < double('inf') AND NOT {is_duplicate}, asinh({value}), NULL)"
            metrics[f"level_of_{column.name}"] = (f"avg({scaled_value})", _LOG_NOISE)
            metrics[f"spread_of_{column.name}"] = (
                f"stddev_pop({scaled_value})",
                _LOG_NOISE,
            )
    metric_structs = ", ".join(
        f"struct({literal(name)} AS metric, double({value}) AS value, double({noise}) AS noise)"
        for name, (value, noise) in metrics.items()
    )
    file_metrics = validated.groupBy(FILE_ID).agg(
        expr(f"array({metric_structs}) AS metrics")
    )
    return file_metrics.selectExpr(FILE_ID, "inline(metrics)")


def detect_anomalous_batches(
    metrics: DataFrame,
    max_history: int | None = None,
    min_history: int = 2,
    threshold: float = 4.0,
) -> DataFrame:
    """Return each file's largest deviation (`score`), anomaly flag (`unusual`) and anomalous metrics (`findings`).

    Each file is compared with all earlier files and is not scored if there are fewer than `min_history`. For a
    feed that drifts, `max_history` limits the baseline to a rolling window of that many files.
    """
    window_start = Window.unboundedPreceding if max_history is None else -max_history
    history_window = (
        Window.partitionBy("metric").orderBy(FILE_ID).rowsBetween(window_start, -1)
    )
    spread = f"greatest({_MAD_SCALE_FACTOR} * {_median_sql('deviations')}, noise)"
    second_nearest = (
        "get(sort_array(transform(history, earlier -> abs(earlier - value))), 1)"
    )
    deviation = f"sign(value - usual) * least(abs(value - usual), if(metric = 'volume', {second_nearest}, NULL))"
    finding = f"if(abs(score) > {threshold}, concat(metric, if(score > 0, ':high', ':low')), NULL)"
    return (
        metrics.withColumn(
            "history", sort_array(collect_list("value").over(history_window))
        )
        .withColumn("usual", expr(_median_sql("history")))
        .withColumn(
            "deviations",
            expr("sort_array(transform(history, earlier -> abs(earlier - usual)))"),
        )
        .withColumn(
            "score",
            expr(f"if(size(history) >= {min_history}, {deviation} / {spread}, NULL)"),
        )
        .groupBy(FILE_ID)
        .agg(
            expr("max(size(history)) AS earlier_files"),
            expr("round(max(abs(score)), 2) AS score"),
            expr(f"count({finding}) > 0 AS unusual"),
            expr(f"array_join(sort_array(collect_list({finding})), ',') AS findings"),
        )
    )


def _median_sql(array: str) -> str:
    """Return a SQL expression for the median of a sorted array, which is null if the array is empty."""
    return f"(get({array}, int((size({array}) - 1) / 2)) + get({array}, int(size({array}) / 2))) / 2"
