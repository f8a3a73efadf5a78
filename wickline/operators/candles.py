"""Deduplication, rollups, gap detection and validation for the stored candle history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    unix_micros,
    unix_millis,
    when,
)

from wickline.functions.numbers import all_finite, finite_or_null
from wickline.functions.times import (
    MINUTE_MS,
    bucket_start,
    interval_ms,
    nearest_instant,
)
from wickline.operators.cursors import PAGE_LIMIT
from wickline.operators.keys import deduplicate_by_max
from wickline.operators.lookups import ALL_TIME, TimeSpan, build_span_filter
from wickline.operators.series import apply_series_window
from wickline.schemas import CANDLE_KEY, OHLCV, PRICES


def candle_versions(
    history: DataFrame, time_spans: Sequence[TimeSpan] = ALL_TIME
) -> DataFrame:
    """Select `symbol`, `timestamp_ms`, `row_id` and finite-or-null OHLCV values from rows with a non-null key."""
    keyed_df = history.filter("symbol is not null and open_time is not null")
    return keyed_df.filter(
        build_span_filter(time_spans, "open_time", nearest_instant)
    ).select(
        "symbol",
        unix_millis("open_time").alias("timestamp_ms"),
        "row_id",
        *[finite_or_null(col(name)).alias(name) for name in OHLCV],
    )


def keep_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate candles by symbol and timestamp, keeping the most recently loaded version."""
    return deduplicate_by_max(versions, CANDLE_KEY, ["row_id"]).drop("row_id")


def current_candles(history: DataFrame) -> DataFrame:
    """Return the history with duplicate and superseded rows removed."""
    return keep_latest_versions(candle_versions(history))


def latest_candles(history: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each symbol's latest candle."""
    return deduplicate_by_max(
        candle_versions(history), ["symbol"], ["timestamp_ms", "row_id"]
    )


def roll_up(
    df: DataFrame, interval: str, time: str = "timestamp_ms", **extra_aggs: Column
) -> DataFrame:
    """Resample candles per symbol and `bucket_ms`: first open, max high, min low, last close and total volume.

    Nulls are ignored. `extra_aggs` are additional aggregates; by default `candles` counts the input rows.
    """

    def time_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col(time))

    return df.groupBy(
        "symbol", bucket_start(col(time), interval_ms(interval)).alias("bucket_ms")
    ).agg(
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        *[
            agg_expr.alias(name)
            for name, agg_expr in (extra_aggs or {"candles": count("*")}).items()
        ],
    )


def hourly_and_daily(candles: DataFrame) -> DataFrame:
    """Return hourly and daily candles, tagged by `candle_interval`. Daily candles are rolled up from hourly ones."""
    hourly_df = roll_up(candles, "1h")
    daily_df = roll_up(hourly_df, "1d", time="bucket_ms", candles=F.sum("candles"))
    return hourly_df.withColumn("candle_interval", lit("1h")).unionByName(
        daily_df.withColumn("candle_interval", lit("1d"))
    )


def find_gaps(history: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return the ranges of missing minutes within each symbol's history and the page count needed to backfill each."""
    minute = bucket_start(col("timestamp_ms"), MINUTE_MS).alias("timestamp_ms")
    minutes_df = candle_versions(history).select("symbol", minute).distinct()

    def add_gap_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("start_ms", lag("timestamp_ms").over(window) + MINUTE_MS)

    missing_minutes = ((col("timestamp_ms") - col("start_ms")) / MINUTE_MS).cast(
        "bigint"
    )
    return (
        apply_series_window(minutes_df, add_gap_start, preceding=1)
        .filter("start_ms < timestamp_ms")
        .select(
            "symbol",
            "start_ms",
            (col("timestamp_ms") - MINUTE_MS).alias("end_ms"),
            missing_minutes.alias("missing_minutes"),
            ceil(missing_minutes / page_limit).alias("pages_needed"),
        )
    )


def validate_rows(history: DataFrame) -> DataFrame:
    """Return each distinct history row with its number of `copies` and a `verdict` from the first matching rule.

    - no_key: the symbol or open time is missing.
    - superseded: a later load contains the same candle.
    - off_minute: the open time is not on a minute boundary.
    - incomplete: a value is null or not finite.
    - bad_sign: a price is not positive or the volume is negative.
    - bad_range: open or close is outside the low-high range.
    - ok: none of the above.
    """
    key_cols = ["row_id", "symbol", "open_time"]
    value_aggs = [
        first(name).alias(name) for name in history.columns if name not in key_cols
    ]
    distinct_df = history.groupBy(*key_cols).agg(
        *value_aggs, count("*").alias("copies")
    )
    revised_keys_df = (
        history.groupBy("symbol", "open_time")
        .agg(
            F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id")
        )
        .filter("first_row_id < last_row_id")
    )
    verdict = (
        when(
            col("symbol").isNull() | (col("symbol") == "") | col("open_time").isNull(),
            "no_key",
        )
        .when(col("row_id") < col("last_row_id"), "superseded")
        .when(unix_micros("open_time") % (MINUTE_MS * 1_000) != 0, "off_minute")
        .when(~all_finite(OHLCV).eqNullSafe(True), "incomplete")
        .when((least(*PRICES) <= 0) | (col("volume") < 0), "bad_sign")
        .when(
            (col("high") < greatest("open", "close"))
            | (col("low") > least("open", "close")),
            "bad_range",
        )
        .otherwise("ok")
    )
    return distinct_df.join(revised_keys_df, ["symbol", "open_time"], "left").select(
        *distinct_df.columns, verdict.alias("verdict")
    )
