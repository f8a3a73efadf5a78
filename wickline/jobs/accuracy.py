"""Jobs that write accuracy snapshots from stored predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from wickline.functions.times import as_utc
from wickline.operators.evaluation import (
    POLL_SIZE,
    candle_order,
    evaluate_backward,
    evaluate_recent,
    extract_observations,
    running_accuracy,
)
from wickline.schemas import CANDLE_KEY
from wickline.sources.bulk import STATISTICS_INDEX, write_statistics
from wickline.sources.table import Table


def append_snapshots(
    evaluated_df: DataFrame, snapshot_table: Table, tag: str = ""
) -> int:
    """Append evaluated rows to a `stores.SNAPSHOTS` table with a `written_at` timestamp."""
    return snapshot_table.append(
        evaluated_df.withColumn("written_at", current_timestamp()), tag
    )


def poll_once(
    predictions: DataFrame, snapshot_table: Table, size: int = POLL_SIZE
) -> int:
    """Spot-check the latest predictions, with counters starting at zero, and append a snapshot for each."""
    return append_snapshots(evaluate_recent(predictions, size), snapshot_table)


def _compute_snapshots(predictions: DataFrame) -> DataFrame:
    evaluated_df = evaluate_backward(
        extract_observations(predictions, "ingest_ts")
    ).select(*CANDLE_KEY, "ingest_ts", "hit")
    return running_accuracy(evaluated_df, candle_order())


def rebuild_snapshots(predictions: DataFrame, table: Table) -> int:
    """Overwrite a `stores.RUNNING_ACCURACY` table with the running accuracy per evaluated row, in candle order."""
    return table.replace(_compute_snapshots(predictions))


def export_snapshots(
    predictions: DataFrame,
    output_dir: str,
    index: str = STATISTICS_INDEX,
    now: datetime | None = None,
) -> bool:
    """Export the running accuracy per evaluated row as bulk files in a subfolder of `output_dir` named after `now`.

    `now` is the document timestamp and defaults to the current time. Returns whether anything was written.
    """
    now = as_utc(now)
    return write_statistics(
        _compute_snapshots(predictions),
        output_dir,
        f"{now:%Y%m%dT%H%M%S%f}",
        now,
        index,
    )
