"""Accuracy jobs and reports for stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.accuracy import export_snapshots, poll_once, rebuild_snapshots
from wickline.operators import evaluation
from wickline.operators.predictions import DOCUMENT_COLUMNS
from wickline.plans import CAPTURED_AT
from wickline.plans.history import read_current_candles
from wickline.schemas import CANDLE_KEY
from wickline.sources import stores
from wickline.sources.bulk import STATISTICS_DOCUMENT_SCHEMA, read_bulk_files
from wickline.sources.inputs import read_input
from wickline.sources.scratch import create_scratch_folder


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.extract_observations(read_input(spark, data_dir, "predictions"))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 predictions by ingestion time, with their rank by candle time."""
    recent = evaluation.recent_predictions(read_input(spark, data_dir, "predictions"))
    return recent.select("doc_id", "recency_no", "candle_no", *DOCUMENT_COLUMNS)


def evaluator_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest 200 predictions in candle order and return the accuracy snapshots written."""
    snapshots = stores.SNAPSHOTS.at(spark, create_scratch_folder(spark, "snapshots"))
    poll_once(read_input(spark, data_dir, "predictions"), snapshots)
    return snapshots.read().drop("written_at")


def direction_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prediction against the price move since its symbol's previous observation."""
    return evaluation.evaluate_backward(_read_observations(spark, data_dir))


def forward_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prediction as a forecast against the close five observations later."""
    return evaluation.evaluate_forward(_read_observations(spark, data_dir)).drop(
        "doc_id", "future_doc_id"
    )


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot table from the full prediction store, with cumulative counts across all symbols."""
    table = stores.RUNNING_ACCURACY.at(
        spark, create_scratch_folder(spark, "running-accuracy")
    )
    rebuild_snapshots(read_input(spark, data_dir, "predictions"), table)
    return table.read()


def accuracy_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accuracy snapshots as bulk-index files with stable document IDs, and read the files back."""
    outbox = f"{create_scratch_folder(spark, 'accuracy-export')}/outbox"
    export_snapshots(
        read_input(spark, data_dir, "predictions"), outbox, now=CAPTURED_AT
    )
    return read_bulk_files(spark, outbox, STATISTICS_DOCUMENT_SCHEMA)


def running_accuracy_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative accuracy over time for each symbol."""
    evaluated = direction_hits(spark, data_dir).select(*CANDLE_KEY, "hit")
    return evaluation.running_accuracy_by_symbol(evaluated)


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per symbol and hour to show where and when the model underperforms."""
    return evaluation.hourly_accuracy(direction_hits(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted labels against the actual price direction five observations later."""
    return evaluation.confusion_matrix(_read_observations(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy and an always-UP baseline for horizons of one to ten observations."""
    return evaluation.accuracy_by_horizon(_read_observations(spark, data_dir))


def settled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per symbol against finalized historical candles instead of live samples."""
    return evaluation.final_close_accuracy(
        read_input(spark, data_dir, "predictions"),
        read_current_candles(spark, data_dir),
    )
