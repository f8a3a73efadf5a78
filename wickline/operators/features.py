"""Rolling features and direction labels. Batch training and live scoring share these definitions."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from wickline.functions.numbers import nan_to_null
from wickline.operators.series import apply_series_window
from wickline.schemas import FEATURES, OHLCV

HORIZON = 5
# Number of preceding candles required by the longest window frame (ma_20).
WARM_UP_ROWS = 19


def validate_horizon(horizon: int) -> None:
    """Raise ValueError if the horizon is less than one candle."""
    if horizon < 1:
        raise ValueError(f"the horizon is at least one candle, not {horizon}")


def _rolling(
    agg_func: Callable[[Column], Column], column: str, size: int, window: WindowSpec
) -> Column:
    """Aggregate the last `size` values. Spark skips nulls, so they are converted to NaN to make them propagate."""
    values = coalesce(column, lit(math.nan))
    result = agg_func(values).over(window.rowsBetween(1 - size, 0))
    return when(row_number().over(window) >= size, nan_to_null(result))


def _add_features(candles: DataFrame, window: WindowSpec) -> DataFrame:
    returns = try_divide("close", lag("close").over(window)) - 1
    return candles.withColumn("returns", returns).withColumns(
        {
            "ma_5": _rolling(F.sum, "close", 5, window) / 5,
            "ma_20": _rolling(F.sum, "close", 20, window) / 20,
            "volatility": _rolling(stddev_samp, "returns", 10, window),
        }
    )


def with_features(candles: DataFrame) -> DataFrame:
    """Add the four feature columns. Timestamps must be unique per symbol.

    `returns` is the relative change from the previous close, `ma_5` and `ma_20` are moving averages of the close, and
    `volatility` is the sample standard deviation of the last ten returns. Window frames are row-based, not
    time-based, and yield null if they are incomplete or contain a null.
    """
    return apply_series_window(candles, _add_features, preceding=WARM_UP_ROWS)


def complete_rows(features: DataFrame) -> DataFrame:
    """Drop candles with a missing OHLCV or feature value."""
    return features.dropna(subset=[*OHLCV, *FEATURES])


def with_future_close(candles: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add `future_close`, the symbol's close `horizon` rows later, or null."""
    validate_horizon(horizon)

    def add_future_close(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("future_close", lead("close", horizon).over(window))

    return apply_series_window(candles, add_future_close, following=horizon)


def training_rows(candles: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return complete feature rows with a `target`: 1 if the close is higher `horizon` complete rows later, else 0."""
    labelled = with_future_close(complete_rows(with_features(candles)), horizon).filter(
        "future_close is not null"
    )
    return labelled.withColumn(
        "target", (col("future_close") > col("close")).cast("int")
    )


def label_balance(candles: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute training row counts, the price direction distribution and majority-class accuracy per symbol."""
    future_close = col("future_close")
    close = col("close")
    direction_counts = (
        with_future_close(complete_rows(with_features(candles)), horizon)
        .groupBy("symbol")
        .agg(
            count("*").alias("complete_rows"),
            count(future_close).alias("labelled_rows"),
            count_if(future_close > close).alias("up_rows"),
            count_if(future_close == close).alias("flat_rows"),
            count_if(future_close < close).alias("down_rows"),
        )
    )
    majority_count = greatest("up_rows", col("flat_rows") + col("down_rows"))
    return (
        candles.groupBy("symbol")
        .agg(count("*").alias("candles"))
        .join(direction_counts, "symbol", "left")
        .fillna(0)
        .withColumn("majority_accuracy", try_divide(majority_count, "labelled_rows"))
    )
