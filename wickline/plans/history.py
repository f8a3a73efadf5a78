"""Queries that maintain and serve the stored candle history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.backfill import advance_cursors, catch_up, read_next_page
from wickline.jobs.cleaning import validate_history
from wickline.jobs.crawl import merge_pages
from wickline.jobs.refresh import rebuild_rollups, refresh_rollup
from wickline.operators.candles import current_candles, find_gaps, latest_candles
from wickline.operators.serving import (
    rollup_with_live_samples,
    live_candles,
    reconcile_live_candles,
)
from wickline.plans import PREVIOUS_RUN_AT
from wickline.schemas import CANDLE_KEY, OHLCV
from wickline.sources import stores
from wickline.sources.inputs import read_input
from wickline.sources.scratch import create_scratch_folder
from wickline.sources.table import Table


def read_current_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current version of every candle in the history."""
    return current_candles(read_input(spark, data_dir, "candle_history"))


def _init_cursor_table(spark: SparkSession, data_dir: str) -> Table:
    cursors = stores.CURSORS.at(spark, create_scratch_folder(spark, "cursors"))
    advance_cursors(cursors, read_input(spark, data_dir, "crawl_cursors"))
    return cursors


def _with_change_kind(table: Table, changes: DataFrame) -> DataFrame:
    change_kinds = changes.select(*table.keys, "change_kind")
    return (
        table.read()
        .join(change_kinds, table.keys, "left")
        .fillna({"change_kind": "kept"})
    )


def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest candle for each symbol."""
    return latest_candles(read_input(spark, data_dir, "candle_history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's minute history and return them as crawl requests."""
    return find_gaps(read_input(spark, data_dir, "candle_history"))


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw history into clean and quarantine tables, and return each row's validation result."""
    output_dir = create_scratch_folder(spark, "validation")
    clean = stores.CLEAN_HISTORY.at(spark, f"{output_dir}/clean")
    quarantine = stores.BAD_CANDLES.at(spark, f"{output_dir}/bad")
    validated_df = validate_history(
        read_input(spark, data_dir, "candle_history"), clean, quarantine
    )
    return validated_df.select("row_id", "symbol", "open_time", "copies", "verdict")


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next 1,000 candles from each symbol's saved cursor and advance the cursor past them."""
    page = read_next_page(
        read_input(spark, data_dir, "candle_history"),
        _init_cursor_table(spark, data_dir),
    )
    return page.select(*CANDLE_KEY, "row_no", *OHLCV, "next_start_ms", "finished")


def paged_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each symbol's unread candles into a target table and return a log of the 1,000-candle pages."""
    target = stores.CANDLES.at(spark, create_scratch_folder(spark, "backfill"))
    return catch_up(
        read_input(spark, data_dir, "candle_history"),
        _init_cursor_table(spark, data_dir),
        target,
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current candles, upsert the crawled minute candles, and return each row with its `change_kind`."""
    output_dir = create_scratch_folder(spark, "upsert")
    table = stores.CANDLES.at(spark, f"{output_dir}/candles")
    table.replace(read_current_candles(spark, data_dir))
    return _with_change_kind(
        table,
        merge_pages(
            read_input(spark, data_dir, "kline_pages"), table, f"{output_dir}/bad_pages"
        ),
    )


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily candles, partitioned by interval and year, and read them back."""
    rollups = stores.ROLLUPS.at(spark, create_scratch_folder(spark, "rollups"))
    rebuild_rollups(read_input(spark, data_dir, "candle_history"), rollups)
    return rollups.read().select(
        "symbol", "candle_interval", "bucket_ms", *OHLCV, "candles"
    )


def rollup_refresh(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN_AT
) -> DataFrame:
    """Write hourly candles as of the previous run, refresh the affected hours, and flag them in `change_kind`."""
    history = read_input(spark, data_dir, "candle_history")
    hourly_table = stores.ROLLUP.at(spark, create_scratch_folder(spark, "hourly"))
    refresh_rollup(history, hourly_table, loaded_before=previous_run)
    return _with_change_kind(hourly_table, refresh_rollup(history, hourly_table))


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history into hourly candles, filling missing minutes with live samples."""
    return rollup_with_live_samples(
        read_current_candles(spark, data_dir),
        live_candles(read_input(spark, data_dir, "predictions")),
    )


def live_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deviation between the live feed's partial candles and the final candles for each symbol."""
    return reconcile_live_candles(
        read_current_candles(spark, data_dir),
        live_candles(read_input(spark, data_dir, "predictions")),
    )
