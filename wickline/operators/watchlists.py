"""Watchlist parsing, crawl request planning and feed health checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    split,
    upper,
    when,
)

from wickline.functions.symbols import history_file_name, pair_code, strip_space
from wickline.functions.times import MINUTE_MS, as_utc, timestamp_literal
from wickline.operators.cursors import PAGE_LIMIT

DEFAULT_INTERVAL = "1m"
HISTORY_KEY = ["symbol", "candle_interval"]


def explode_symbols(watchlists: DataFrame) -> DataFrame:
    """Explode comma-separated lists into trimmed, non-empty `symbol` rows. `entry_no` also counts empty entries."""
    entries = watchlists.select(
        "*", posexplode(split("symbols", ",")).alias("place", "entry")
    )
    trimmed = entries.withColumns(
        {"entry_no": col("place") + 1, "symbol": strip_space(col("entry"))}
    )
    return trimmed.filter(col("symbol") != "").drop("symbols", "place", "entry")


def expand_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return each entry with its exchange `pair`. Crawler entries are upper-cased and get a history `file_name`."""
    is_crawler = col("service") == "crawler"
    normalized = explode_symbols(watchlists).withColumns(
        {
            "symbol": when(is_crawler, upper("symbol")).otherwise(col("symbol")),
            "candle_interval": coalesce("candle_interval", lit(DEFAULT_INTERVAL)),
        }
    )
    return normalized.withColumns(
        {
            "pair": pair_code(col("symbol")),
            "file_name": when(
                is_crawler, history_file_name(col("symbol"), col("candle_interval"))
            ),
        }
    )


def get_configured_histories(watchlists: DataFrame) -> DataFrame:
    """Return each distinct symbol and interval configured for a crawler, with its `pair` and `file_name`."""
    entries = expand_watchlists(watchlists.filter(col("service") == "crawler"))
    return entries.select(*HISTORY_KEY, "pair", "file_name").distinct()


def build_next_requests(
    watchlists: DataFrame, crawls: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Build the next exchange request for each symbol and interval configured for a crawler.

    `crawls` may have several `next_start_ms` cursors per symbol and interval. `start_ms` is their maximum, or
    null if the history must be backfilled from the beginning.
    """
    latest_cursors = crawls.groupBy(*HISTORY_KEY).agg(
        F.max("next_start_ms").alias("start_ms")
    )
    requests = get_configured_histories(watchlists).join(
        latest_cursors, HISTORY_KEY, "left"
    )
    return requests.withColumn("page_limit", lit(page_limit))


def feed_health(
    watchlists: DataFrame,
    predictions: DataFrame,
    as_of: datetime | None = None,
    stale_minutes: int = 15,
) -> DataFrame:
    """Report when each symbol configured for a producer was last seen, and how many of the last 60 minutes have data.

    `feed_state` is 'never', 'live' or, after more than `stale_minutes` without data, 'stale'.
    """
    now = as_utc(as_of)
    configured_symbols = (
        explode_symbols(watchlists.filter(col("service") == "producer"))
        .groupBy("symbol")
        .agg(count_distinct("list_id").alias("lists"))
    )
    ingest_ts = col("ingest_ts")
    in_last_hour = (ingest_ts >= timestamp_literal(now - timedelta(hours=1))) & (
        ingest_ts < timestamp_literal(now)
    )
    # An hour overlaps fewer than 64 minute buckets, so a 64-bit mask avoids a distinct count.
    minute_bit = expr(
        f"shiftleft(1L, int(pmod(floor(unix_millis(ingest_ts) / {MINUTE_MS}), 64)))"
    )
    feed_stats = (
        predictions.filter(ingest_ts <= timestamp_literal(now))
        .groupBy("symbol")
        .agg(
            F.max(ingest_ts).alias("last_seen"),
            bit_count(bit_or(when(in_last_hour, minute_bit)))
            .cast("bigint")
            .alias("minutes_covered"),
        )
    )
    feed_state = (
        when(col("last_seen").isNull(), "never")
        .when(
            col("last_seen")
            >= timestamp_literal(now - timedelta(minutes=stale_minutes)),
            "live",
        )
        .otherwise("stale")
    )
    return (
        configured_symbols.join(feed_stats, "symbol", "left")
        .fillna({"minutes_covered": 0})
        .withColumn("feed_state", feed_state)
    )
