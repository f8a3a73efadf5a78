"""Partition dates, lookback filters, deduplication and report formatting for the prediction store."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wickline.functions.numbers import format_display_number
from wickline.functions.times import as_utc, timestamp_literal, utc_date
from wickline.schemas import DOWN, OHLCV, PRICES, UP

DOCUMENT_COLUMNS = (
    "symbol",
    "exchange",
    "ingest_ts",
    "timestamp_ms",
    *OHLCV,
    "prediction",
)
PRICE_DECIMALS = 6
VOLUME_DECIMALS = 2


def with_ingest_date(predictions: DataFrame) -> DataFrame:
    """Add `ingest_date`, the UTC date by which the store is partitioned."""
    return predictions.withColumn("ingest_date", utc_date(col("ingest_ts")))


def filter_lookback(
    predictions: DataFrame, minutes: int, as_of: datetime | None = None
) -> DataFrame:
    """Return rows ingested in the `minutes` up to `as_of`, both bounds inclusive. Other date partitions are pruned."""
    if minutes < 1:
        raise ValueError(f"a lookback is at least one minute, not {minutes}")
    end = as_utc(as_of)
    start = end - timedelta(minutes=minutes)
    if "ingest_date" in predictions.columns:
        predictions = predictions.filter(
            col("ingest_date").between(start.date(), end.date())
        )
    return predictions.filter(
        col("ingest_ts").between(timestamp_literal(start), timestamp_literal(end))
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping the lowest `doc_id`. `copies` counts occurrences, including any earlier counts."""
    copy_count = (
        coalesce("copies", lit(1)) if "copies" in predictions.columns else lit(1)
    )
    content_columns = [
        name for name in predictions.columns if name not in ("doc_id", "copies")
    ]
    deduplicated = predictions.groupBy(*content_columns).agg(
        F.min("doc_id").alias("doc_id"), F.sum(copy_count).alias("copies")
    )
    return deduplicated.select("doc_id", *content_columns, "copies")


def format_report(predictions: DataFrame) -> DataFrame:
    """Format rows for the dashboard table with thousands separators, limited decimals and a `style` for the label."""
    label = col("prediction")
    return predictions.select(
        "doc_id",
        "ingest_ts",
        "symbol",
        coalesce("exchange", lit("")).alias("exchange"),
        *[
            format_display_number(col(name), PRICE_DECIMALS).alias(f"{name}_text")
            for name in PRICES
        ],
        format_display_number(col("volume"), VOLUME_DECIMALS).alias("volume_text"),
        label,
        when(label == UP, "up")
        .when(label == DOWN, "down")
        .otherwise("")
        .alias("style"),
    )
