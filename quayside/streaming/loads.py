"""Update the curated tables as files arrive. Each trigger runs the same load logic as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.ingest import Alert, log_failure
from quayside.jobs.sweep import sweep_raw_zone
from quayside.jobs.uploads import ingest_uploads
from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset
from quayside.streaming.triggers import start_polling, start_stream


def stream_files(
    lake: Lakehouse,
    *datasets: Dataset,
    interval: str | None = None,
    alert: Alert = log_failure,
    after_load: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Load, register, count and archive each new file under `raw/<dataset>/` (all datasets by default).

    Spark's file source tracks files by path alone and ignores some file names, so it would miss a reused
    object key. Instead, each trigger scans the raw zone and identifies files by key and modification time,
    using the run log as its checkpoint. A failed file stays in place and alerts once without stopping the stream.
    """

    def load_new_files() -> None:
        sweep_raw_zone(lake, alert=alert, datasets=datasets or lake.datasets)
        if after_load:
            after_load()

    return start_polling(lake, load_new_files, interval)


def stream_uploads(
    lake: Lakehouse, uploads_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of small uploads, arriving in ascending `upload_id` order, into all curated tables.

    Results are independent of micro-batch boundaries. Failed and unrecognized uploads are recorded in `upload_log`.
    """

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        ingest_uploads(lake, batch_df, load_id)

    return start_stream(lake, "uploads", uploads_df, ingest_batch, interval)
