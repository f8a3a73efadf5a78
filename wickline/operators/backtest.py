"""Backtest the returns and drawdown of trading on a model's predictions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    ln,
    timestamp_millis,
    when,
)

from wickline.functions.numbers import is_finite
from wickline.functions.times import utc_date
from wickline.operators.series import apply_series_window
from wickline.schemas import CANDLE_KEY, UP


def _compute_log_returns(predictions: DataFrame) -> DataFrame:
    """Return the date, log return and `held` flag for each pair of consecutive candles with a valid close.

    `traded` marks the steps that open or close a position. Each symbol starts with no position.
    """

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        held, prev_held = (
            lag("says_up", offset, False).over(window) for offset in (1, 2)
        )
        prev_log_close = lag("log_close").over(window)
        return df.withColumns(
            {"log_before": prev_log_close, "held": held, "traded": held != prev_held}
        )

    prices_df = predictions.filter(is_finite("close") & (col("close") > 0)).select(
        *CANDLE_KEY,
        ln("close").alias("log_close"),
        col("prediction").eqNullSafe(UP).alias("says_up"),
    )
    lagged_df = apply_series_window(prices_df, add_lag_columns, preceding=2).filter(
        "log_before is not null"
    )
    date = utc_date(timestamp_millis("timestamp_ms")).alias("candle_date")
    return lagged_df.select(
        *CANDLE_KEY, date, "held", "traded", expr("log_close - log_before as change")
    )


def backtest(predictions: DataFrame, fee: float | None = None) -> DataFrame:
    """Return cumulative performance per symbol and date, holding from each candle labelled UP until the next one.

    The strategy is long-only and `equity` starts at 1. `always_up_equity` is the buy-and-hold baseline without fees.
    `worst_ratio` is the lowest ratio to date of equity to its running peak. Candles without a positive close are
    skipped. If `fee` is set, each buy and sell costs that fraction of equity, and `trades` is the daily trade
    count. Equity is measured at candle close, before the trade triggered by that candle's label.

    Returns are compounded by summing logs. Each day is aggregated to its return, high, low and maximum drawdown,
    which is all that later days depend on, so the per-symbol window processes only one row per day.
    """
    if fee is not None and not 0 <= fee < 1:
        raise ValueError("the fee must be a share from 0 to below 1")
    log_fee_factor = when(col("traded"), math.log1p(-(fee or 0))).otherwise(0)
    cumulative_frame = Window.unboundedPreceding, Window.currentRow
    intraday_window = (
        Window.partitionBy("symbol", "candle_date")
        .orderBy("timestamp_ms")
        .rowsBetween(*cumulative_frame)
    )
    daily_df = (
        _compute_log_returns(predictions)
        .withColumn("earned", expr("if(held, change, 0)") + log_fee_factor)
        .withColumn("level", F.sum("earned").over(intraday_window))
        .withColumn("fall", col("level") - F.max("level").over(intraday_window))
        .groupBy("symbol", "candle_date")
        .agg(
            count("*").alias("moves"),
            count_if("held").alias("held_moves"),
            count_if("traded").alias("trades"),
            *[F.sum(name).alias(name) for name in ("earned", "change")],
            F.max("level").alias("highest"),
            F.min("level").alias("lowest"),
            F.min("fall").alias("fall"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("candle_date")
    prior_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = symbol_window.rowsBetween(*cumulative_frame)
    opening = col("opening")
    cumulative_df = daily_df.withColumn(
        "opening", coalesce(F.sum("earned").over(prior_window), lit(0.0))
    ).withColumn(
        "peak", greatest(F.max(opening + col("highest")).over(prior_window), lit(0.0))
    )
    return cumulative_df.select(
        "symbol",
        "candle_date",
        "moves",
        "held_moves",
        *([] if fee is None else ["trades"]),
        exp(opening + col("earned")).alias("equity"),
        exp(F.sum("change").over(cumulative_window)).alias("always_up_equity"),
        exp(
            F.min(least("fall", opening + col("lowest") - col("peak"))).over(
                cumulative_window
            )
        ).alias("worst_ratio"),
    )
