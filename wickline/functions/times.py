"""Conversions between epoch milliseconds, UTC timestamps and strings."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    pmod,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    try_subtract,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_UNIT_MS = {"ms": 1, "s": 1_000, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1_000

_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def interval_ms(interval: str) -> int:
    """Convert an interval such as "30s", "5m", "1h" or "1d" to milliseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)(ms|s|m|h|d)", interval)
    if not match:
        raise ValueError(
            f"an interval is a positive number followed by ms, s, m, h or d, not {interval!r}"
        )
    return int(match[1]) * _UNIT_MS[match[2]]


def as_utc(moment: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, and None returns the current time."""
    if moment is None:
        return datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(moment)))


def bucket_start(millis: Column, width_ms: int) -> Column:
    """Return the start of the epoch-aligned bucket containing `millis`."""
    return try_subtract(millis, pmod(millis, lit(width_ms)))


def day_number(millis: Column) -> Column:
    """Return days since the epoch, truncated towards zero. Defined for every bigint and non-decreasing in time."""
    return call_function("div", millis, lit(DAY_MS))


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(
        when(millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), millis)
    )


def nearest_instant(millis: int) -> Column:
    """Convert epoch milliseconds to a timestamp literal, clamped to the supported range."""
    return timestamp_millis(
        lit(max(-_MAX_TIMESTAMP_MS, min(millis, _MAX_TIMESTAMP_MS)))
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))


def iso_text(moment: Column) -> Column:
    """Format a timestamp like 2025-06-30T11:59:07.250000Z. Avoids `date_format`, which uses the session time zone."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    return when(moment.isNotNull(), to_csv(struct(moment), options))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if no zone is given. Return null if invalid."""
    local_pattern = rf"\A{_DATE}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    with_zone = when(text.rlike(rf"{local_pattern}{_ZONE}\z"), with_seconds).when(
        text.rlike(rf"{local_pattern}\z"), concat(with_seconds, lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def parse_epoch_millis(text: Column) -> Column:
    """Parse a history file's time field (digits, or a UTC date with an optional time) as epoch milliseconds."""
    with_zone = when(
        text.rlike(rf"\A{_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?Z?\z"),
        concat(substring_index(text, "Z", 1), lit("Z")),
    ).when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    return when(text.rlike(r"\A\d+\z"), text.try_cast("bigint")).otherwise(
        unix_millis(with_zone.try_cast("timestamp"))
    )
