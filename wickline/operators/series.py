"""Skew-resistant window operations on per-symbol time series.

One symbol may hold a third of all rows, so `Window.partitionBy("symbol")` would be heavily skewed. These operators
partition by symbol and day, which gives at most 1,440 rows for unique minutes. Cross-day dependencies are resolved
from a few rows per day, so the per-symbol stage scales with the number of days rather than the number of rows: twenty
years of features need under 300,000 rows. Results are exact regardless of gaps in the series.

All operators require non-null `symbol` and `timestamp_ms` columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, least, lit

from wickline.functions.times import day_number
from wickline.operators.keys import deduplicate_by_min, top_rows_by
from wickline.schemas import CANDLE_KEY

DAY_COLUMN = "_day"
SYMBOL_DAY_KEY = ["symbol", DAY_COLUMN]


def with_day(rows: DataFrame) -> DataFrame:
    """Add `DAY_COLUMN`, which is used to partition each symbol's series."""
    return rows.withColumn(DAY_COLUMN, day_number(col("timestamp_ms")))


def apply_series_window(
    rows: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    preceding: int = 0,
    following: int = 0,
) -> DataFrame:
    """Apply window functions as if the window were partitioned by symbol and ordered by timestamp.

    `transform(rows, window)` adds columns whose frames extend at most `preceding` rows back and `following` rows
    ahead. Timestamps must be unique per symbol.

    Rows whose frames fit within one day are computed in that day's partition. The rest are computed in a per-symbol
    window over the first and last few rows of every day, where they have the same neighbours as in the full series.
    """
    boundary_size = preceding + following
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("timestamp_ms")

    def has_neighbours(lag_offset: int, lead_offset: int) -> Column:
        lag_timestamp = lag("timestamp_ms", lag_offset)
        lead_timestamp = lead("timestamp_ms", lead_offset)
        return (
            lag_timestamp.over(day_window).isNotNull()
            & lead_timestamp.over(day_window).isNotNull()
        )

    flagged = with_day(rows).withColumns(
        {
            "_inside": has_neighbours(preceding, following),
            "_at_edge": ~has_neighbours(boundary_size, boundary_size),
        }
    )
    interior_rows = transform(flagged, day_window).filter("_inside")
    boundary_rows = transform(
        flagged.filter("_at_edge"), Window.partitionBy("symbol").orderBy("timestamp_ms")
    )
    return interior_rows.unionByName(boundary_rows.filter("not _inside")).drop(
        DAY_COLUMN, "_inside", "_at_edge"
    )


def sum_prior_days(rows: DataFrame, **measures: Column) -> DataFrame:
    """For each symbol and day in the input, sum each measure over the symbol's earlier days."""
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy(DAY_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = (
        with_day(rows)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    return daily_totals.withColumns(
        {
            name: coalesce(F.sum(name).over(prior_days_window), lit(0))
            for name in measures
        }
    )


def with_running_sums(rows: DataFrame, **measures: Column) -> DataFrame:
    """Add each measure's running sum per symbol, including the current row. Timestamps must be unique per symbol."""
    cumulative_window = (
        Window.partitionBy(*SYMBOL_DAY_KEY)
        .orderBy("timestamp_ms")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_day(rows).join(sum_prior_days(rows, **measures), SYMBOL_DAY_KEY)
    running_sums = {
        name: col(name) + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return with_offsets.withColumns(running_sums).drop(DAY_COLUMN)


def drop_out_of_order(rows: DataFrame, arrival_column: str) -> DataFrame:
    """Keep rows whose timestamp exceeds that of every row of the same symbol with a lower `arrival_column` value.

    These are the rows a live consumer would append to its series: the first arrival for each timestamp, provided
    that no row with a later timestamp arrived before it.
    """
    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(desc(DAY_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rest_of_day_window = (
        Window.partitionBy(*SYMBOL_DAY_KEY)
        .orderBy(desc("timestamp_ms"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_min_arrivals = (
        with_day(rows)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.min(arrival_column).alias("_earliest"))
    )
    later_min_arrivals = daily_min_arrivals.withColumn(
        "_earliest", F.min("_earliest").over(later_days_window)
    )
    first_arrivals = with_day(
        deduplicate_by_min(rows, CANDLE_KEY, [arrival_column])
    ).join(later_min_arrivals, SYMBOL_DAY_KEY)
    with_min_arrival = first_arrivals.withColumn(
        "_earliest", least("_earliest", F.min(arrival_column).over(rest_of_day_window))
    )
    return with_min_arrival.filter(col(arrival_column) == col("_earliest")).select(
        rows.columns
    )


def get_latest_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows for each symbol."""
    return top_rows_by(rows, ["symbol"], [desc("timestamp_ms")], limit, "_age").drop(
        "_age"
    )
