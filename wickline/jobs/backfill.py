"""Incremental readers of the candle history that track their progress in a `stores.CURSORS` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.operators.candles import candle_versions, keep_latest_versions
from wickline.operators.cursors import (
    PAGE_LIMIT,
    cursors_after,
    first_page,
    get_max_cursors,
    page_log,
    filter_unread,
)
from wickline.operators.lookups import get_open_ended_spans
from wickline.sources import stores
from wickline.sources.increment import IncrementalLoad
from wickline.sources.scratch import materialize
from wickline.sources.table import Table


def advance_cursors(cursor_table: Table, new_cursors: DataFrame) -> None:
    """Advance the saved cursors to `new_cursors`. Cursors for other symbols are unchanged."""
    cursor_table.replace(get_max_cursors(cursor_table.read(), new_cursors))


def _starts(history: DataFrame, cursor_table: Table) -> DataFrame:
    """Return each symbol in the history with its cursor, or null. Only newly loaded rows are scanned for new symbols."""
    symbol_table = stores.SYMBOLS.at(
        cursor_table.spark, f"{cursor_table.path}/_symbols/table"
    )
    increment = IncrementalLoad(history, symbol_table)
    if not increment.is_empty:
        symbol_table.append(
            candle_versions(increment.new)
            .select("symbol")
            .distinct()
            .subtract(symbol_table.read())
        )
        increment.finish()
    return materialize(symbol_table.read().join(cursor_table.read(), "symbol", "left"))


def _unread_candles(history: DataFrame, start_cursors: DataFrame) -> DataFrame:
    """Return unread candles. The scan prunes most previously read rows; the rest are filtered before the shuffle."""
    return keep_latest_versions(
        filter_unread(
            candle_versions(
                history, get_open_ended_spans(start_cursors, "next_start_ms")
            ),
            start_cursors,
        )
    )


def read_next_page(
    history: DataFrame, cursor_table: Table, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return the next page of candles for each symbol and advance the cursors past it."""
    page = materialize(
        first_page(_unread_candles(history, _starts(history, cursor_table)), page_limit)
    )
    advance_cursors(cursor_table, page)
    return page


def catch_up(
    history: DataFrame,
    cursor_table: Table,
    target_table: Table,
    page_limit: int = PAGE_LIMIT,
) -> DataFrame:
    """Append all unread candles to a `stores.CANDLES` table, save the final cursors, and return the page log.

    A run that fails after appending leaves stale cursors, so they are first advanced past the last append.
    """
    if target_table.exists():
        advance_cursors(cursor_table, cursors_after(target_table.last_write()))
    start_cursors = _starts(history, cursor_table)
    rows_written = target_table.append(_unread_candles(history, start_cursors))
    candles = (
        target_table.last_write()
        if rows_written
        else target_table.last_write().limit(0)
    )
    advance_cursors(cursor_table, cursors_after(candles))
    return page_log(candles, start_cursors, page_limit)
