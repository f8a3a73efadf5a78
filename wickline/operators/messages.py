"""Serialization of polled candles to JSON messages, and deserialization of those messages to typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    regexp_replace,
    struct,
    try_validate_utf8,
    when,
)

from wickline.functions.numbers import nan_to_null
from wickline.functions.payloads import (
    evaluate_once,
    has_parse_error,
    json_object,
    json_value,
    parse_json,
)
from wickline.functions.times import iso_text, parse_iso
from wickline.operators.klines import kline_field, open_millis, response_fault
from wickline.schemas import OHLCV, OHLCV_FIELDS

MESSAGE_TYPE = f"struct<symbol string, exchange string, `@timestamp` string, timestamp_ms bigint, {OHLCV_FIELDS}>"

# Spark rejects quoted numbers except "NaN" and the spellings of infinity. Prefixing those with "?" rejects them too.
_QUOTED_NON_FINITE = rf'"(?:{"|".join(OHLCV)})"\s*:\s*"(?=[NI+-])'


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse the first kline of each poll's payload into candle columns. `fault` is null if the candle is complete."""
    starts_with_kline = (col("http_status") == 200) & col("payload").rlike(
        r"\A\s*\[\s*\["
    )
    kline = json_value(col("kline"))
    candle = struct(
        open_millis(kline).alias("timestamp_ms"),
        *[kline_field(kline, name) for name in OHLCV],
    )
    has_missing_fields = expr(
        " or ".join(f"candle.{name} is null" for name in ("timestamp_ms", *OHLCV))
    )
    return (
        polls.withColumn(
            "elements",
            parse_json(when(starts_with_kline, col("payload")), "array<string>"),
        )
        .withColumn(
            "kline", parse_json(get(json_value(col("elements")), 0), "array<string>")
        )
        .withColumn("candle", evaluate_once(candle))
        .withColumn("fault", when(has_missing_fields, response_fault()))
        .select("poll_id", "symbol", "exchange", "polled_at", "candle.*", "fault")
    )


def encode_messages(parsed_polls: DataFrame) -> DataFrame:
    """Encode successful polls from `parse_polls` as topic records: the poll ID, the symbol as key, and UTF-8 JSON."""
    producer_timestamp = iso_text(col("polled_at")).alias("@timestamp")
    return parsed_polls.filter("fault is null").select(
        col("poll_id").alias("message_id"),
        col("symbol").alias("key"),
        json_object("symbol", "exchange", producer_timestamp, "timestamp_ms", *OHLCV)
        .cast("binary")
        .alias("payload"),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Add the message fields parsed from `payload` without dropping any records. Supports streaming DataFrames.

    `quality` is 'unreadable' if the payload isn't a single UTF-8 JSON object, which leaves all fields null; 'damaged'
    if a number has the wrong type, which nulls only that field; otherwise 'ok'. NaN becomes null and infinity is
    preserved. The producer timestamp is returned as a string in `ts_iso` and as a timestamp in `ingest_ts`.
    """
    json_text = regexp_replace(
        try_validate_utf8(col("payload").cast("string")), _QUOTED_NON_FINITE, "$0?"
    )
    parsed = col("_parsed")
    message = json_value(parsed)
    producer_timestamp = message["@timestamp"]
    return records.withColumn("_parsed", parse_json(json_text, MESSAGE_TYPE)).select(
        *records.columns,
        when(message.isNull(), "unreadable")
        .when(has_parse_error(parsed), "damaged")
        .otherwise("ok")
        .alias("quality"),
        *[message[name].alias(name) for name in ("symbol", "exchange", "timestamp_ms")],
        when(producer_timestamp != "", producer_timestamp).alias("ts_iso"),
        parse_iso(producer_timestamp).alias("ingest_ts"),
        *[nan_to_null(message[name]).alias(name) for name in OHLCV],
    )


def has_candle_key() -> Column:
    """Return a filter for rows with a non-empty symbol and a non-zero candle timestamp."""
    return (col("symbol") != "") & (col("timestamp_ms") != 0)
