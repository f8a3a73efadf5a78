"""Cursor-based pagination of candle history. A symbol's cursor, `next_start_ms`, is its first unread timestamp."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, row_number, try_add

from wickline.operators.lookups import join_lookup_by_symbol
from wickline.operators.series import (
    DAY_COLUMN,
    SYMBOL_DAY_KEY,
    with_running_sums,
    sum_prior_days,
    with_day,
)

PAGE_LIMIT = 1_000


def _check_limit(page_limit: int) -> None:
    if page_limit < 1:
        raise ValueError(f"a page holds at least one candle, not {page_limit}")


def get_max_cursors(*logs: DataFrame) -> DataFrame:
    """Return the maximum cursor for each symbol across all logs."""
    cursors_df = reduce(
        DataFrame.unionByName, [log.select("symbol", "next_start_ms") for log in logs]
    )
    return (
        cursors_df.dropna()
        .groupBy("symbol")
        .agg(F.max("next_start_ms").alias("next_start_ms"))
    )


def cursors_after(candles: DataFrame, *keys: str) -> DataFrame:
    """Return the cursor 1 ms after the latest candle, grouped by symbol and any additional `keys`."""
    return candles.groupBy("symbol", *keys).agg(
        try_add(F.max("timestamp_ms"), lit(1)).alias("next_start_ms")
    )


def filter_unread(candles: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the candles at or after their symbol's cursor. Symbols without a cursor keep all their candles."""
    joined_df = join_lookup_by_symbol(candles, cursors)
    return joined_df.filter(
        "next_start_ms is null or timestamp_ms >= next_start_ms"
    ).drop("next_start_ms")


def first_page(candles: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return each symbol's first page of candles with `row_no`, `next_start_ms` and a `finished` flag.

    Daily row counts are used to prune the days beyond the page before sorting.
    """
    _check_limit(page_limit)
    day_offsets_df = sum_prior_days(candles, row_no=lit(1)).filter(
        col("row_no") < page_limit
    )
    intraday_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("timestamp_ms")
    page_df = (
        with_day(candles)
        .join(day_offsets_df, SYMBOL_DAY_KEY)
        .withColumn(
            "row_no", (col("row_no") + row_number().over(intraday_window)).cast("int")
        )
        .filter(col("row_no") <= page_limit)
    )
    symbol_window = Window.partitionBy("symbol")
    return page_df.drop(DAY_COLUMN).withColumns(
        {
            "next_start_ms": F.max("timestamp_ms").over(symbol_window) + 1,
            "finished": F.max("row_no").over(symbol_window) < page_limit,
        }
    )


def page_log(
    candles: DataFrame, start_cursors: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return one row per page needed to fetch the unread `candles`, ending with a partial or empty page per symbol.

    `start_cursors` holds every symbol's initial cursor, which may be null. Page numbers are derived from row
    numbers, so all pages are computed at once rather than sequentially.
    """
    _check_limit(page_limit)
    numbered_df = with_running_sums(
        candles.select("symbol", "timestamp_ms"), row_no=lit(1)
    )
    pages_df = numbered_df.groupBy(
        "symbol", ceil(col("row_no") / page_limit).cast("int").alias("page_no")
    ).agg(
        count("*").cast("int").alias("candles"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )
    first_requests_df = start_cursors.selectExpr(
        "symbol", "1 as page_no", "next_start_ms as start_ms"
    )
    full_pages_df = pages_df.filter(col("candles") == page_limit)
    next_requests_df = full_pages_df.selectExpr(
        "symbol", "page_no + 1 as page_no", "last_ms + 1 as start_ms"
    )
    return (
        first_requests_df.unionByName(next_requests_df)
        .join(pages_df, ["symbol", "page_no"], "left")
        .fillna({"candles": 0})
        .withColumn("next_start_ms", coalesce(col("last_ms") + 1, "start_ms"))
    )
