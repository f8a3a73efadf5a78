"""Narrowing and enriching a large table by a smaller one."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)

from wickline.functions.times import DAY_MS
from wickline.operators.series import DAY_COLUMN, SYMBOL_DAY_KEY, with_day

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# A pushed filter has at most so many ranges, and names at most so many symbols. More are merged into wider ranges.
MAX_TIME_SPANS = 64
MAX_FILTER_SYMBOLS = 255

_MAX_PERIODS = 4_096


class TimeSpan(NamedTuple):
    """A range of epoch milliseconds, both ends included, for some symbols. None leaves a part unrestricted."""

    first: int | None = None
    last: int | None = None
    symbols: tuple[str, ...] | None = None

    def in_days(self) -> TimeSpan:
        """The `day_number`s that it touches, for all symbols."""
        return TimeSpan(
            *(
                ms and (ms // DAY_MS if ms > 0 else -(-ms // DAY_MS))
                for ms in (self.first, self.last)
            )
        )


ALL_TIME = (TimeSpan(),)


def is_broadcastable(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure the rows, and tell whether they may be broadcast."""
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def join_lookup_by_symbol(
    rows: DataFrame, lookup: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Left-join a table with one row per symbol to a series.

    The lookup is measured and broadcast if it is small. A larger one is copied to each day on which its symbol has
    rows and joined by symbol and day, so a dominant symbol is still spread over many tasks.
    """
    if is_broadcastable(lookup, max_broadcast_bytes):
        return rows.join(broadcast(lookup), "symbol", "left")
    daily = with_day(rows).select(*SYMBOL_DAY_KEY).distinct().join(lookup, "symbol")
    return with_day(rows).join(daily, SYMBOL_DAY_KEY, "left").drop(DAY_COLUMN)


def build_span_filter(
    spans: Sequence[TimeSpan], column: str, bound: Callable[[int], Column] = lit
) -> Column:
    """A filter of literal ranges, by which a Parquet scan skips the rest of a long table ahead of an exact join.

    `bound` turns milliseconds into the column's type.
    """

    def condition(span: TimeSpan) -> Column:
        parts = [col("symbol").isin(*span.symbols)] if span.symbols else []
        parts += [col(column) >= bound(span.first)] if span.first is not None else []
        parts += [col(column) <= bound(span.last)] if span.last is not None else []
        return reduce(operator.and_, parts, lit(True))

    return reduce(operator.or_, map(condition, spans), lit(False))


def get_covering_spans(
    wanted: DataFrame, column: str, width_ms: int = 1
) -> list[TimeSpan]:
    """Spans that cover the `width_ms` from each time in the column: one per day, or fewer, split at the widest gaps."""
    times = wanted.select(col(column).alias("ms")).filter("ms is not null")
    period_ms = DAY_MS
    while True:
        periods = (
            times.groupBy(expr(f"ms div {period_ms}"))
            .agg(F.min("ms"), F.max("ms"))
            .take(_MAX_PERIODS + 1)
        )
        if len(periods) <= _MAX_PERIODS:
            break
        period_ms *= 256
    ranges = [
        (low, min(high + width_ms - 1, 2**63 - 1)) for _, low, high in sorted(periods)
    ]
    by_gap = sorted(
        range(1, len(ranges)), key=lambda place: ranges[place - 1][1] - ranges[place][0]
    )
    cuts = sorted({0, *by_gap[: MAX_TIME_SPANS - 1], len(ranges)})
    return [
        TimeSpan(ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(cuts)
    ]


def get_open_ended_spans(starts: DataFrame, column: str) -> list[TimeSpan]:
    """Spans that cover each `symbol` from its time in the column on, or wholly if that is null.

    The symbols that reach furthest back are named, in groups of doubling size, so that a few new or stale ones don't
    make a scan read everybody's past. All others share one bound.
    """
    earliest = (
        starts.select("symbol", column)
        .orderBy(column, "symbol")
        .take(MAX_FILTER_SYMBOLS + 1)
    )
    named = earliest[:MAX_FILTER_SYMBOLS]
    spans = [TimeSpan(start) for _, start in earliest[MAX_FILTER_SYMBOLS:]]
    unbounded = sum(start is None for _, start in named)
    cuts = sorted(
        {
            0,
            *(
                min(unbounded + 2**power - 1, len(named))
                for power in range(len(named).bit_length() + 1)
            ),
        }
    )
    groups = (named[start:stop] for start, stop in pairwise(cuts))
    return [
        *(
            TimeSpan(group[0][1], symbols=tuple(symbol for symbol, _ in group))
            for group in groups
        ),
        *spans,
    ]
