"""Queries that read, export and compact the prediction store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.cleaning import compact_predictions
from wickline.operators import dashboard, watchlists
from wickline.operators.predictions import (
    format_report,
    filter_lookback,
    with_ingest_date,
)
from wickline.plans import CAPTURED_AT
from wickline.sources import stores
from wickline.sources.bulk import read_bulk_files, write_bulk_files
from wickline.sources.inputs import read_input
from wickline.sources.scratch import create_scratch_folder


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "predictions")


def prediction_counts(
    spark: SparkSession, data_dir: str, minutes: int = 15, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return the five most frequent labels in the lookback window (15 minutes by default)."""
    return dashboard.label_counts(_read_predictions(spark, data_dir), minutes, as_of)


def prediction_timeseries(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 60,
    interval: str = "1m",
    as_of: datetime = CAPTURED_AT,
) -> DataFrame:
    """Count predictions by time bucket and label (per minute over the last hour by default)."""
    return dashboard.build_label_timeseries(
        _read_predictions(spark, data_dir), minutes, interval, as_of
    )


def series_by_label(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Collect the last hour's per-minute counts into one array per label, as the chart expects."""
    return dashboard.nest_series_by_label(
        prediction_timeseries(spark, data_dir, as_of=as_of)
    )


def dense_series(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Zero-fill each label's counts across the last day's observed minutes for the area chart."""
    return dashboard.zero_fill_series(
        prediction_timeseries(spark, data_dir, dashboard.MAX_LOOKBACK, as_of=as_of)
    )


def top_symbols(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Return the ten symbols with the most predictions in the last hour."""
    return dashboard.top_symbols(_read_predictions(spark, data_dir), as_of=as_of)


def latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each of the 50 most frequent symbols, newest first."""
    return dashboard.latest_board(_read_predictions(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, minutes: int = 60, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Compute label counts, their time series, top symbols and latest predictions from one snapshot of the store."""
    return dashboard.refresh(_read_predictions(spark, data_dir), minutes, as_of)


def dashboard_responses(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Serialize one refresh into the four JSON response bodies that the dashboard fetches."""
    return dashboard.build_response_bodies(
        dashboard_refresh(spark, data_dir, as_of=as_of)
    )


def dashboard_all_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Compute label counts and top symbols for each of the dashboard's four lookback windows."""
    return dashboard.aggregate_lookbacks(
        _read_predictions(spark, data_dir), as_of=as_of
    )


def feed_health(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Report feed status (live, stale or never seen) and last-hour coverage for each configured live symbol."""
    return watchlists.feed_health(
        read_input(spark, data_dir, "watchlists"),
        _read_predictions(spark, data_dir),
        as_of,
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all predictions for display in the dashboard table."""
    return format_report(_read_predictions(spark, data_dir))


def prediction_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Write predictions partitioned by date and read back the last day, pruning older partitions."""
    store = stores.PREDICTIONS.at(spark, create_scratch_folder(spark, "predictions"))
    store.append(with_ingest_date(_read_predictions(spark, data_dir)))
    return filter_lookback(store.read(), dashboard.MAX_LOOKBACK, as_of)


def prediction_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to remove duplicates from replayed batches, and read it back."""
    store = stores.COMPACTED_PREDICTIONS.at(
        spark, create_scratch_folder(spark, "compacted")
    )
    compact_predictions(_read_predictions(spark, data_dir), store)
    return store.read().drop("ingest_date")


def prediction_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the predictions as bulk-index files with stable document ids, and read the files back."""
    export_dir = create_scratch_folder(spark, "outbox")
    write_bulk_files(_read_predictions(spark, data_dir), export_dir, "all")
    return read_bulk_files(spark, export_dir)
