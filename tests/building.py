"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tests.awkward_market import datetime_from_millis
from tests.comparing import records
from wickline import schemas
from wickline.functions.times import MINUTE_MS
from wickline.models.ensemble import LEAF, DirectionModel
from wickline.models.scaler import Scaler
from wickline.sources.scratch import create_local_df


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str
) -> list:
    """Evaluate the expression for each value, supplied as column `x`."""
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [
        record["result"] for record in records(df.select(expression.alias("result")))
    ]


def candles(
    spark: SparkSession, step_ms: int = MINUTE_MS, **closes: Sequence[float | None]
) -> DataFrame:
    """Build one candle series per keyword argument, which maps a symbol to its close prices."""
    rows = [
        (symbol, index * step_ms, 1.0, 1.0, 1.0, close, 1.0)
        for symbol, series in closes.items()
        for index, close in enumerate(series)
    ]
    return create_local_df(spark, rows, schemas.CANDLE_SCHEMA)


def history(
    spark: SparkSession, entries: Sequence[tuple[str, int, float | None, int]]
) -> DataFrame:
    """Build candle history, in load order, from (symbol, open minute, close, load time in ms) tuples."""
    rows = [
        (
            row_id,
            symbol,
            datetime_from_millis(minute * MINUTE_MS),
            *[close] * 4,
            1.0,
            None,
            None,
            None,
            None,
            None,
            datetime_from_millis(loaded_ms),
        )
        for row_id, (symbol, minute, close, loaded_ms) in enumerate(entries)
    ]
    return create_local_df(spark, rows, schemas.CANDLE_HISTORY_SCHEMA)


def pages(
    spark: SparkSession, responses: Sequence[tuple[int, str, list | None]]
) -> DataFrame:
    """Build 1m pages, in fetch order, from (crawl id, symbol, klines) tuples. `None` klines mark a failed request."""
    rows = [
        (
            page_id,
            crawl_id,
            symbol,
            "1m",
            1000,
            None,
            datetime_from_millis(0),
            502 if klines is None else 200,
            json.dumps(klines),
        )
        for page_id, (crawl_id, symbol, klines) in enumerate(responses)
    ]
    return create_local_df(spark, rows, schemas.KLINE_PAGES_SCHEMA)


def kline(millis: int, close: float = 101.0) -> list:
    return [
        millis,
        "100.0",
        "102.0",
        "99.0",
        str(close),
        "5.0",
        millis + 59_999,
        "505.0",
        7,
        "2.0",
        "202.0",
        "0",
    ]


def predictions(
    spark: SparkSession, documents: Sequence[tuple[str, int, float, str]]
) -> DataFrame:
    """Build predictions, in arrival order, from (symbol, time in ms, close, label) tuples.

    The time is used as both the event time and the candle's open time.
    """
    rows = [
        (
            doc_id,
            symbol,
            "east",
            datetime_from_millis(millis),
            millis,
            *[float(close)] * 4,
            1.0,
            label,
        )
        for doc_id, (symbol, millis, close, label) in enumerate(documents, 1)
    ]
    return create_local_df(spark, rows, schemas.PREDICTIONS_SCHEMA)


def make_topic_records(
    spark: SparkSession, payloads: Sequence[bytes | dict | None]
) -> DataFrame:
    """Build topic records, in arrival order, from raw payloads or message dicts."""
    encoded = [
        json.dumps(payload).encode() if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    rows = [
        (offset, 0, offset, datetime_from_millis(offset), payload)
        for offset, payload in enumerate(encoded)
    ]
    return create_local_df(spark, rows, schemas.CANDLE_MESSAGES_SCHEMA)


def make_threshold_model(
    features: tuple[str, ...], feature: str, threshold: float
) -> DirectionModel:
    """Build a model that predicts UP if and only if `feature` is at or above the threshold."""
    tree = {0: (features.index(feature), threshold), 1: (LEAF, -1.0), 2: (LEAF, 1.0)}
    return DirectionModel(Scaler(features, (0.0,) * 4, (1.0,) * 4), (tree,))
