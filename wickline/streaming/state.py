"""Table-backed state for streaming jobs.

A per-key state function would process all of a symbol's rows in a batch in a single task, and an aggregation that
accepts arbitrarily late rows could never evict its state. Storing state in tables avoids both problems: each batch
is merged into it with the same skew-resistant operators that the batch jobs use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, expr, inline, lit, struct

from wickline.operators.series import drop_out_of_order, get_latest_rows
from wickline.sources.scratch import materialize
from wickline.sources.table import Table

_MIN_ARRIVAL_ORDER = -(2**63)


def arrival_order(df: DataFrame, row_id: str) -> Column:
    """Return a numeric sort key that orders rows by `arrived_ms`, if present, and then by the `row_id` column."""
    if "arrived_ms" not in df.columns:
        return col(row_id)
    return expr(f"cast(greatest(arrived_ms, 0) as decimal(16, 0)) * {2**64} + {row_id}")


class SeriesState:
    """Stores the last `depth` accepted rows of each symbol, without expiry, in a table with one row per symbol.

    A row is accepted if its timestamp exceeds that of every row that arrived earlier for the same symbol. Late rows,
    repeated samples of a candle and replayed rows are dropped and leave the state unchanged.
    """

    def __init__(self, table: Table, depth: int, row_id: str):
        self.table = table
        self.depth = depth
        self.row_id = row_id

    def extend(self, df: DataFrame, tag: str) -> DataFrame:
        """Update the state and return the previously stored and newly accepted rows for the batch's symbols.

        Accepted rows are flagged `is_new`, and `turn` gives the arrival order, with stored rows first. State is
        written only for symbols with an accepted row.
        """
        fields = self.table.schema["recent"].dataType.elementType.names
        arrival_key = arrival_order(df, self.row_id).alias("turn")
        candidates = df.select(
            "symbol", *fields, lit(True).alias("is_new"), arrival_key
        )
        if self.table.exists(before=tag):
            prior_state = self.table.look_up(df.select("symbol").distinct(), before=tag)
            marker_cols = lit(False).alias("is_new"), lit(_MIN_ARRIVAL_ORDER).alias(
                "turn"
            )
            candidates = candidates.unionByName(
                prior_state.select("symbol", inline("recent"), *marker_cols)
            )
        series = materialize(drop_out_of_order(candidates, "turn"))
        aggs = collect_list(struct(*fields)).alias("recent"), bool_or("is_new").alias(
            "has_moved"
        )
        self.table.upsert(
            get_latest_rows(series, self.depth)
            .groupBy("symbol")
            .agg(*aggs)
            .filter("has_moved"),
            tag,
        )
        return series


def merge_into(
    table: Table,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    tag: str,
) -> int:
    """Combine a batch's partial result (one row per key) with the existing rows for those keys, then upsert it.

    `combine` reduces rows to one per key. If the table has a `time` column, only the days the batch covers are read.
    """
    if not table.exists(before=tag):
        return table.upsert(updates, tag)
    updates = materialize(updates)
    existing = table.look_up(updates, before=tag).select(updates.columns)
    return table.upsert(combine(existing.unionByName(updates)), tag)
