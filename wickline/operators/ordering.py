"""Global row numbers and running sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wickline.sources.scratch import materialize


class NumberedRows(NamedTuple):
    """A DataFrame with a `row_no` column, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> NumberedRows:
    """Add a global 1-based `row_no` and the running sum of each integer measure. `order_by` must be a total order.

    The rows are range-partitioned into roughly equal sizes, sorted and materialized, which pins the sampled partition
    bounds. One summary row per partition then provides the offsets for its row numbers and running sums.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    partition_stats = materialized.groupBy("_range").agg(
        F.min("_place").alias("_first"), count("*").alias("row_no"), *sums
    )
    summaries = sorted(partition_stats.collect())

    def lookup_by_partition(values: dict[int, int]) -> Column:
        literals = ",".join(
            f"{values.get(partition_id, 0)}L"
            for partition_id in range(max(values, default=0) + 1)
        )
        return expr(f"array({literals})[_range]")

    def get_partition_offset(name: str) -> Column:
        offsets, total = {}, 0
        for summary in summaries:
            offsets[summary["_range"]] = total
            total += summary[name] or 0
        return lookup_by_partition(offsets)

    if measures and summaries:
        # Use one task per range partition. Hash partitioning would give some tasks several ranges and others none.
        materialized = materialized.repartitionById(
            summaries[-1]["_range"] + 1, "_range"
        )
    first_row_id = lookup_by_partition(
        {summary["_range"]: summary["_first"] for summary in summaries}
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        "row_no": get_partition_offset("row_no") + col("_place") - first_row_id + 1
    }
    columns |= {
        name: get_partition_offset(name) + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return NumberedRows(
        materialized.withColumns(columns).drop("_range", "_place"),
        sum(row["row_no"] for row in summaries),
    )
