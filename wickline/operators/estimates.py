"""Approximate aggregates from mergeable sketches. Tasks shuffle a small summary per group, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_millis,
    xxhash64,
)

from wickline.functions.times import DAY_MS, HOUR_MS, bucket_start
from wickline.operators.keys import top_rows_by
from wickline.operators.predictions import with_ingest_date
from wickline.operators.splits import TEST_SHARE, exact_share
from wickline.sources.scratch import materialize

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2_000
CUTOFF_ACCURACY = 10_000
# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The count error for frequent symbols is less than 0.04% of the day's rows.
MAX_TRACKED_SYMBOLS = 10_000


def _approx_percentile_map(column: str, percentiles: Sequence[int]) -> Column:
    values = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return map_from_arrays(lit(list(percentiles)), values).alias("percentiles")


def estimate_feature_quantiles(
    df: DataFrame,
    feature_cols: Sequence[str] = ("returns", "volatility"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Return an `estimate` of each percentile per symbol and feature, with the exact `value_count`."""
    unpivoted_df = df.unpivot("symbol", list(feature_cols), "feature", "value").filter(
        "value is not null"
    )
    summary_df = unpivoted_df.groupBy("symbol", "feature").agg(
        count("*").alias("value_count"), _approx_percentile_map("value", percentiles)
    )
    exploded_df = summary_df.select(
        "*", explode("percentiles").alias("percent", "estimate")
    )
    return exploded_df.select("symbol", "feature", "percent", "value_count", "estimate")


def estimate_split_cutoff(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Estimate the train/test cutoff timestamp without sorting, and return it with exact train and test row counts.

    Approximately `test_share` of the rows fall after the cutoff.
    """
    train_share = float(1 - exact_share(test_share))
    timestamps_df = materialize(df.select("timestamp_ms"))
    cutoff_ms = timestamps_df.agg(
        percentile_approx("timestamp_ms", train_share, CUTOFF_ACCURACY)
    ).first()[0]
    cutoff = lit(cutoff_ms).cast("bigint")
    return timestamps_df.agg(
        cutoff.alias("cutoff_ms"),
        count("*").alias("total_rows"),
        count_if(col("timestamp_ms") <= cutoff).alias("train_rows"),
        count_if(col("timestamp_ms") > cutoff).alias("test_rows"),
    )


def estimate_daily_top_symbols(
    predictions: DataFrame, size: int = 10, tracked: int = MAX_TRACKED_SYMBOLS
) -> DataFrame:
    """Return each day's most frequent symbols with a row count `estimate` from a frequent-items sketch.

    The sketch omits symbols whose counts are within its error bound. Days for which it returns too few symbols
    fall back to exact counts.
    """
    valid_df = with_ingest_date(
        predictions.filter("symbol is not null and ingest_ts is not null")
    )
    daily_df = materialize(
        valid_df.groupBy("ingest_date").agg(
            count("*").alias("day_rows"),
            call_function("approx_top_k", col("symbol"), lit(size), lit(tracked)).alias(
                "leaders"
            ),
        )
    )
    top_k_total = expr(
        "aggregate(leaders, 0L, (total, leader) -> total + leader.count)"
    )
    is_complete = (F.size("leaders") == size) | (
        (top_k_total == col("day_rows")) & (col("day_rows") <= tracked)
    )
    counts_df = daily_df.filter(is_complete).select(
        "ingest_date", "day_rows", inline("leaders").alias("symbol", "estimate")
    )
    incomplete_days_df = daily_df.filter(~is_complete).drop("leaders")
    if not incomplete_days_df.isEmpty():
        fallback_groups = valid_df.join(incomplete_days_df, "ingest_date").groupBy(
            "ingest_date", "day_rows", "symbol"
        )
        counts_df = counts_df.unionByName(
            fallback_groups.agg(count("*").alias("estimate"))
        )
    ranked_df = top_rows_by(
        counts_df, ["ingest_date"], [desc("estimate"), "symbol"], size
    )
    return ranked_df.select("ingest_date", "symbol", "row_no", "estimate", "day_rows")


def estimate_active_symbols(predictions: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct counts of `symbols` and `candles` per hour and day.

    Daily HyperLogLog sketches are merged from the hourly ones, so the table is scanned once.
    """
    valid_df = predictions.filter(
        "symbol is not null and timestamp_ms is not null and ingest_ts is not null"
    )
    hourly_df = valid_df.groupBy(
        bucket_start(unix_millis("ingest_ts"), HOUR_MS).alias("1h")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), HLL_LG_CONFIG_K).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "timestamp_ms"), HLL_LG_CONFIG_K).alias(
            "candles"
        ),
    )
    buckets_df = hourly_df.withColumn("1d", bucket_start(col("1h"), DAY_MS)).unpivot(
        ["row_count", "symbols", "candles"], ["1h", "1d"], "bucket_width", "bucket_ms"
    )
    return buckets_df.groupBy("bucket_width", "bucket_ms").agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("symbols", "candles")
        ],
    )


def estimate_delivery_lag(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate producer-to-broker latency percentiles for decoded messages, per hour of arrival."""
    arrival_ms = unix_millis("broker_ts")
    lag_df = messages.select(
        bucket_start(arrival_ms, HOUR_MS).alias("hour_ms"),
        (arrival_ms - unix_millis("ingest_ts")).alias("lag"),
    )
    summary_df = lag_df.groupBy("hour_ms").agg(
        count("lag").alias("messages"),
        F.max("lag").alias("max_lag_ms"),
        _approx_percentile_map("lag", percentiles),
    )
    exploded_df = summary_df.filter("messages > 0").select(
        "*", explode("percentiles").alias("percent", "lag_ms")
    )
    return exploded_df.select("hour_ms", "percent", "messages", "max_lag_ms", "lag_ms")
