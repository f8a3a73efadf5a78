"""Merging and reconciliation of finalized historical candles with in-progress samples from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, struct, when

from wickline.functions.numbers import all_finite
from wickline.operators.candles import roll_up
from wickline.operators.keys import deduplicate_by_max
from wickline.schemas import CANDLE_KEY, OHLCV


def live_candles(predictions: DataFrame) -> DataFrame:
    """Return the latest valid sample of each candle in the prediction store."""
    valid_predictions = predictions.filter(
        col("symbol").isNotNull() & (col("timestamp_ms") > 0) & all_finite(OHLCV)
    )
    samples = valid_predictions.select(*CANDLE_KEY, *OHLCV, "ingest_ts", "doc_id")
    return deduplicate_by_max(samples, CANDLE_KEY, ["ingest_ts", "doc_id"]).select(
        *CANDLE_KEY, *OHLCV
    )


def rollup_with_live_samples(
    history: DataFrame, live: DataFrame, interval: str = "1h"
) -> DataFrame:
    """Roll up historical candles to `interval`, falling back to live samples for missing candles."""

    def nest_ohlcv(candles: DataFrame, name: str) -> DataFrame:
        return candles.select(*CANDLE_KEY, struct(*OHLCV).alias(name))

    joined = nest_ohlcv(history, "finished").join(
        nest_ohlcv(live, "live"), list(CANDLE_KEY), "full"
    )
    merged = joined.select(
        *CANDLE_KEY,
        col("finished").isNull().alias("is_live"),
        *[coalesce("finished", "live")[name].alias(name) for name in OHLCV],
    )
    return roll_up(
        merged,
        interval,
        history_candles=count_if(~col("is_live")),
        live_candles=count_if("is_live"),
    )


def reconcile_live_candles(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare live and final candles per symbol, reporting the relative close error and the share of volume captured."""
    final_candles = history.filter("close > 0 and volume > 0").selectExpr(
        *CANDLE_KEY, "close as final_close", "volume as final_volume"
    )
    relative_error = F.abs(col("close") - col("final_close")) / col("final_close")
    matched_volume = when(col("final_volume").isNotNull(), col("volume"))
    return (
        live.join(final_candles, list(CANDLE_KEY), "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("live_candles"),
            count("final_close").alias("matched_candles"),
            count_if(col("close") == col("final_close")).alias("equal_closes"),
            avg(relative_error).alias("mean_close_error"),
            F.max(relative_error).alias("max_close_error"),
            (F.sum(matched_volume) / F.sum("final_volume")).alias("volume_seen"),
        )
    )
