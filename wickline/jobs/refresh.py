"""Incrementally refresh the tables derived from the candle history as new, late and corrected candles are loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, timestamp_millis, when, year

from wickline.functions.times import DAY_MS, bucket_start, interval_ms, utc_date
from wickline.operators.candles import (
    candle_versions,
    current_candles,
    hourly_and_daily,
    keep_latest_versions,
    roll_up,
)
from wickline.operators.features import HORIZON, WARM_UP_ROWS, training_rows
from wickline.operators.keys import top_rows_by
from wickline.operators.lookups import (
    join_lookup_by_symbol,
    get_open_ended_spans,
    get_covering_spans,
)
from wickline.schemas import CANDLE_KEY
from wickline.sources.increment import IncrementalLoad
from wickline.sources.scratch import materialize
from wickline.sources.table import Table


def _empty_changes(table: Table) -> DataFrame:
    return _all_keys_as_inserts(table).limit(0)


def _all_keys_as_inserts(table: Table) -> DataFrame:
    return table.read().select(*table.keys, lit("inserted").alias("change_kind"))


def rebuild_rollups(history: DataFrame, rollups: Table) -> None:
    """Overwrite a `stores.ROLLUPS` table with hourly and daily candles computed from the full history."""
    aggregated = hourly_and_daily(current_candles(history))
    with_year = aggregated.withColumn(
        "year", year(utc_date(timestamp_millis("bucket_ms")))
    )
    rollups.replace(with_year.hint("rebalance", *rollups.partition_by))


def refresh_rollup(
    history: DataFrame,
    rollup: Table,
    interval: str = "1h",
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Recompute and upsert the buckets of a `stores.ROLLUP` table that are affected by newly loaded rows.

    Returns their keys with a `change_kind` of inserted or updated. Rows loaded at or after `loaded_before` are
    deferred to a later run.
    """
    increment = IncrementalLoad(history, rollup, loaded_before)
    if increment.is_empty:
        return _empty_changes(rollup)
    if increment.is_first:
        rollup.replace(roll_up(current_candles(increment.history), interval))
        increment.finish()
        return _all_keys_as_inserts(rollup)

    width_ms = interval_ms(interval)
    bucket = bucket_start(col("timestamp_ms"), width_ms).alias("bucket_ms")
    affected_buckets = materialize(
        candle_versions(increment.new).select("symbol", bucket).distinct()
    )
    read_spans = get_covering_spans(affected_buckets, "bucket_ms", width_ms)
    versions = candle_versions(increment.history, read_spans).select("*", bucket)
    affected_versions = versions.join(affected_buckets, rollup.keys, "left_semi").drop(
        "bucket_ms"
    )
    existing = rollup.read(during=read_spans)
    existing_keys = existing.select(*rollup.keys, lit("updated").alias("change_kind"))
    rollup.upsert(roll_up(keep_latest_versions(affected_versions), interval))
    increment.finish()
    return affected_buckets.join(existing_keys, rollup.keys, "left").fillna(
        {"change_kind": "inserted"}
    )


def _rebuild_bounds(new_rows: DataFrame, table: Table, horizon: int) -> DataFrame:
    """Return the timestamps to rebuild training rows from and to read candles from, for each symbol with new rows.

    A new candle changes the features after it and the labels of the `horizon` complete rows before it. Those rows in
    turn need `WARM_UP_ROWS` earlier candles. Every stored row is a candle, so a lookback over them gives safe bounds.
    A bound is null if its lookback passes the start of the series. A one-day lookback is nearly always enough; only
    the remaining symbols fall back to an unbounded one.
    """

    def timestamp_at(age: int) -> Column:
        return F.max(when(col("age") == age, col("timestamp_ms")))

    def find_bounds(changed_symbols: DataFrame, since_expr: str) -> DataFrame:
        lookback = changed_symbols.selectExpr(
            "symbol", "changed_from", f"{since_expr} as since"
        )
        existing_keys = table.read(
            during=get_open_ended_spans(lookback, "since")
        ).select(*CANDLE_KEY)
        in_lookback = (
            "timestamp_ms < changed_from and (since is null or timestamp_ms >= since)"
        )
        preceding = join_lookup_by_symbol(existing_keys, lookback).filter(in_lookback)
        recent = top_rows_by(
            preceding, ["symbol"], [desc("timestamp_ms")], horizon + WARM_UP_ROWS, "age"
        )
        bounds = recent.groupBy("symbol").agg(
            timestamp_at(horizon).alias("rebuild_from"),
            timestamp_at(horizon + WARM_UP_ROWS).alias("read_from"),
        )
        return materialize(lookback.drop("since").join(bounds, "symbol", "left"))

    earliest = materialize(
        candle_versions(new_rows)
        .groupBy("symbol")
        .agg(F.min("timestamp_ms").alias("changed_from"))
    )
    initial = find_bounds(earliest, f"changed_from - {DAY_MS}")
    return initial.filter("read_from is not null").union(
        find_bounds(initial.filter("read_from is null"), "bigint(null)")
    )


def refresh_training_rows(
    history: DataFrame,
    table: Table,
    horizon: int = HORIZON,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Refresh a `stores.TRAINING_ROWS` table to match a full rebuild, recomputing only the affected series tails.

    Returns the changed keys with a `change_kind` of inserted, deleted, relabelled or retained (other values changed
    but the target did not). Rows loaded at or after `loaded_before` are deferred to a later run.
    """
    increment = IncrementalLoad(history, table, loaded_before)
    if increment.is_empty:
        return _empty_changes(table)
    if increment.is_first:
        table.replace(training_rows(current_candles(increment.history), horizon))
        increment.finish()
        return _all_keys_as_inserts(table)

    bounds = _rebuild_bounds(increment.new, table, horizon)
    existing = table.read(during=get_open_ended_spans(bounds, "rebuild_from"))
    versions = candle_versions(
        increment.history, get_open_ended_spans(bounds, "read_from")
    )
    value_cols = [name for name in existing.columns if name not in CANDLE_KEY]

    def filter_from(df: DataFrame, start_col: str) -> DataFrame:
        with_bounds = join_lookup_by_symbol(df, bounds).filter(
            "changed_from is not null"
        )
        return with_bounds.filter(
            f"{start_col} is null or timestamp_ms >= {start_col}"
        ).select(df.columns)

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return filter_from(df, "rebuild_from").select(
            *CANDLE_KEY, struct(*value_cols).alias(alias)
        )

    rebuilt = training_rows(
        keep_latest_versions(filter_from(versions, "read_from")), horizon
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old["target"] != new["target"], "relabelled")
        .otherwise("retained")
    )
    diff = (
        pack_values(existing, "old")
        .join(pack_values(rebuilt, "new"), table.keys, "full")
        .filter(~old.eqNullSafe(new))
    )
    changes = materialize(
        diff.select(*CANDLE_KEY, "new.*", change_kind.alias("change_kind"))
    )
    table.upsert(changes, deleted=col("change_kind") == "deleted")
    increment.finish()
    return changes.select(*CANDLE_KEY, "change_kind")
