"""Approximate reports that trade a small, known error for much less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import estimates
from wickline.operators.messages import decode_messages
from wickline.plans.features import rolling_features, training_table
from wickline.sources.inputs import read_input


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each symbol's returns and volatility over its full history."""
    return estimates.estimate_feature_quantiles(rolling_features(spark, data_dir))


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for an 80/20 train/test split without numbering the rows."""
    return estimates.estimate_split_cutoff(training_table(spark, data_dir))


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent symbols per day without keeping a count for every symbol."""
    return estimates.estimate_daily_top_symbols(
        read_input(spark, data_dir, "predictions")
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct counts of symbols and candles in the live feed."""
    return estimates.estimate_active_symbols(read_input(spark, data_dir, "predictions"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of producer-to-topic latency, to help choose a stream's watermark delay."""
    return estimates.estimate_delivery_lag(
        decode_messages(read_input(spark, data_dir, "candle_messages"))
    )
