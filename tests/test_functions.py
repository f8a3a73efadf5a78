"""Edge case tests for column expressions."""

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from tests.building import evaluate
from wickline.functions.numbers import format_display_number, parse_number, parse_whole
from wickline.functions.times import (
    bucket_start,
    interval_ms,
    iso_text,
    millis_to_timestamp,
    parse_epoch_millis,
    parse_iso,
    utc_date,
)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def assert_maps(spark, column_fn, data_type: str, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, column_fn(col("x")), list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, "-.5": -0.5, "1e3": 1000.0, " 2 ": 2.0}
    invalid = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", None]
    )
    assert_maps(spark, parse_number, "string", valid | invalid)


def test_parse_whole_accepts_integers_in_decimal_notation(spark):
    valid = {
        "12": 12,
        "-12": -12,
        "12.0": 12,
        "1.75128414E12": 1751284140000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = dict.fromkeys(
        ["12.5", str(2**63), "1e400", "1e-999999999", "", "x", None]
    )
    assert_maps(spark, parse_whole, "string", valid | invalid)


def test_format_display_number_examples(spark):
    cases = {
        1234.5: "1,234.5",
        0.0001245: "0.000125",
        -0.0000005: "-0.000001",
        1e6: "1,000,000",
    }
    zero_cases = dict.fromkeys([None, math.nan, math.inf, -0.0000004, -0.0], "0")
    assert_maps(
        spark,
        lambda value: format_display_number(value, 6),
        "double",
        cases | zero_cases,
    )


@pytest.mark.parametrize("decimals", [0, 2, 6])
def test_format_display_number_rounds_shortest_decimal_representation(spark, decimals):
    rng = random.Random(decimals)
    values = [
        2e23,
        2.82879384806159e17,
        -1.7976931348623157e308,
        2.0**53,
        2.0**63,
        999.9999995,
        1.005,
        2.675,
    ]
    values += [round(rng.uniform(-1e4, 1e4), decimals + 1) for _ in range(500)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 30) for _ in range(500)]

    def format_expected(value: float) -> str:
        rounded = Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-decimals), ROUND_HALF_UP, Context(prec=400)
        )
        integer_part, _, fractional_part = f"{rounded:,f}".partition(".")
        return (
            f"{integer_part}.{fractional_part}".rstrip("0").rstrip(".")
            if rounded
            else "0"
        )

    assert evaluate(
        spark, format_display_number(col("x"), decimals), values, "double"
    ) == list(map(format_expected, values))


def test_parse_epoch_millis_accepts_history_timestamp_formats(spark):
    midnight_ms = 1741478400000
    valid = {
        "1741478400000": midnight_ms,
        "2025-03-09": midnight_ms,
        "2025-03-09 02:30:00": midnight_ms + 9_000_000,
        "2025-03-09T02:30:00.9996Z": midnight_ms + 9_000_999,
        "1969-12-31 23:59:59.9995": -1,
    }
    invalid = [
        "",
        "soon",
        "-5",
        "2025-02-30",
        "2025-03-09 25:00:00",
        "2025-03-09 02:30",
        "17\n",
        "9" * 20,
        None,
    ]
    assert_maps(spark, parse_epoch_millis, "string", valid | dict.fromkeys(invalid))


def test_parse_iso_defaults_to_utc_without_offset(spark):
    valid = {
        "2025-03-09T02:30:07.250000Z": utc(2025, 3, 9, 2, 30, 7, 250_000),
        "2025-03-09T02:30:07": utc(2025, 3, 9, 2, 30, 7),
        "2025-03-09T02:30": utc(2025, 3, 9, 2, 30),
        "2025-03-09T02:30+02:00": utc(2025, 3, 9, 0, 30),
        "2025-03-09T02:30:07-0130": utc(2025, 3, 9, 4, 0, 7),
    }
    assert_maps(
        spark,
        parse_iso,
        "string",
        valid | dict.fromkeys(["", "now", "2025", "2025-13-01T00:00:00", None]),
    )


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    timestamp = utc(2025, 3, 9, 2, 30, 7)
    assert_maps(
        spark,
        iso_text,
        "timestamp",
        {timestamp: "2025-03-09T02:30:07.000000Z", None: None},
    )
    assert_maps(
        spark,
        utc_date,
        "timestamp",
        {timestamp: date(2025, 3, 9), utc(1969, 12, 31, 23): date(1969, 12, 31)},
    )


def test_epoch_millis_overflow_returns_null(spark):
    assert_maps(
        spark,
        millis_to_timestamp,
        "bigint",
        {1760970000000: utc(2025, 10, 20, 14, 20), 2**62: None},
    )
    assert_maps(
        spark,
        lambda ms: bucket_start(ms, 60_000),
        "bigint",
        {119_999: 60_000, -1: -60_000, -(2**63): None},
    )


def test_intervals_are_parsed_to_milliseconds():
    assert [interval_ms(text) for text in ("250ms", "30s", "5m", "1h", "1d")] == [
        250,
        30e3,
        300e3,
        3600e3,
        86400e3,
    ]


@pytest.mark.parametrize("text", ["", "0m", "-1m", "1.5h", "1w", "m", "1 m"])
def test_invalid_intervals_are_rejected(text):
    with pytest.raises(ValueError, match="interval"):
        interval_ms(text)
