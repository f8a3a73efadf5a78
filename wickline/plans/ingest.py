"""Candle ingestion queries for exchange responses, CSV histories, watchlists and the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wickline.jobs.cleaning import decode_archive
from wickline.jobs.crawl import crawl_to_histories, crawl_watchlists
from wickline.jobs.publish import publish_polls
from wickline.operators.klines import KLINE_FIELDS, crawl_outcomes, decode_pages
from wickline.operators.messages import decode_messages
from wickline.operators.watchlists import expand_watchlists, build_next_requests
from wickline.schemas import OHLCV
from wickline.sources import stores
from wickline.sources.history_csv import HistoryLoader
from wickline.sources.history_folder import read_histories, restore_folder
from wickline.sources.inputs import read_input
from wickline.sources.kafka import KafkaTopic
from wickline.sources.scratch import create_scratch_folder


def restore_history_dir(spark: SparkSession, data_dir: str) -> str:
    """Restore the captured history directory from its archive table and return its path."""
    history_dir = f"{create_scratch_folder(spark, 'restored')}/histories"
    restore_folder(read_input(spark, data_dir, "history_files"), history_dir)
    return history_dir


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the klines of all valid pages into typed columns, keeping every version of each candle."""
    klines = decode_pages(read_input(spark, data_dir, "kline_pages"))
    return klines.select(
        "page_id", "kline_no", "symbol", "candle_interval", *KLINE_FIELDS
    ).drop("ignore")


def crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's outcome (complete, failed or unfinished) and the cursor to resume from."""
    return crawl_outcomes(read_input(spark, data_dir, "kline_pages"))


def crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next request for each configured history, resuming from the cursors of non-failed crawls."""
    non_failed_crawls = crawl_report(spark, data_dir).filter(col("outcome") != "failed")
    return build_next_requests(
        read_input(spark, data_dir, "watchlists"), non_failed_crawls
    )


def history_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV history per symbol and interval from the successful crawls, and read the histories back."""
    output_dir = create_scratch_folder(spark, "crawl")
    crawl_to_histories(
        read_input(spark, data_dir, "kline_pages"),
        f"{output_dir}/histories",
        f"{output_dir}/failed_crawls",
    )
    return (
        read_histories(spark, f"{output_dir}/histories")
        .select("symbol", "candle_interval", *KLINE_FIELDS)
        .drop("ignore")
    )


def watchlist_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save histories for the configured symbols only, and report each as saved, failed or missing."""
    output_dir = create_scratch_folder(spark, "crawl")
    pages, watchlists = (
        read_input(spark, data_dir, name) for name in ("kline_pages", "watchlists")
    )
    return crawl_watchlists(
        pages, watchlists, f"{output_dir}/histories", f"{output_dir}/failed_crawls"
    )


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid CSV histories into one candle table, normalizing headers and timestamp formats."""
    loader = HistoryLoader(spark, restore_history_dir(spark, data_dir))
    return loader.load(create_scratch_folder(spark, "skipped-files")).candles


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome, missing columns and row counts for each file in the history directory."""
    return HistoryLoader(spark, restore_history_dir(spark, data_dir)).audit()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history load in one row: CSV files found and skipped, and rows loaded and dropped."""
    return (
        history_file_audit(spark, data_dir)
        .filter(col("outcome") != "ignored")
        .agg(
            count("*").alias("files_found"),
            count_if(col("outcome") != "loaded").alias("files_skipped"),
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("rows_loaded", "rows_dropped")
            ],
        )
    )


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the comma-separated watchlists into symbols with their exchange pair codes and history file names."""
    entries = expand_watchlists(read_input(spark, data_dir, "watchlists"))
    return entries.select(
        "list_id", "entry_no", "service", "symbol", "pair", "file_name"
    )


def candle_publish(
    spark: SparkSession, data_dir: str, broker: KafkaTopic | None = None
) -> DataFrame:
    """Publish a JSON message per successful poll to a topic directory, and read the messages back."""
    output_dir = create_scratch_folder(spark, "publish")
    topic = stores.TOPIC.at(spark, f"{output_dir}/topic")
    failures = stores.FAILED_POLLS.at(spark, f"{output_dir}/failed_polls")
    publish_polls(read_input(spark, data_dir, "kline_polls"), topic, failures, broker)
    return decode_messages(topic.read()).select(
        "symbol", "exchange", "ts_iso", "timestamp_ms", *OHLCV
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all archived topic records into typed columns with a quality status. Bad records are also quarantined."""
    quarantine = stores.BAD_MESSAGES.at(
        spark, create_scratch_folder(spark, "bad-messages")
    )
    decoded = decode_archive(read_input(spark, data_dir, "candle_messages"), quarantine)
    return decoded.select(
        "message_id",
        "quality",
        "symbol",
        "exchange",
        "ingest_ts",
        "timestamp_ms",
        *OHLCV,
    )
