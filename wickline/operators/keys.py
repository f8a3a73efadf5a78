"""Deduplication, null-safe semi and anti joins, and top-N selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

# Maximum size of a top-N result, which is ranked in a single task and may be broadcast.
MAX_TOP_ROWS = 65_536

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key. Nulls sort lowest; tied rows must be identical."""
    return _deduplicate(df, keys, order_by, max_by)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest `order_by` values per key. Nulls sort lowest; tied rows must be identical."""
    return _deduplicate(df, keys, order_by, min_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregation rather than a window, so hot keys are partially aggregated before the shuffle."""
    value_fields = [field for field in df.schema if field.name not in keys]
    value_columns = [field.name for field in value_fields]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width buffers allow a hash aggregation, whereas a struct would need a sort. The ordering column is an ID.
        return df.groupBy(*keys).agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_columns]
        )
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("kept")
    )
    return deduplicated.select(*keys, "kept.*")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key occurs in `right`, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key doesn't occur in `right`, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def validate_top_size(size: int) -> None:
    """Raise ValueError unless `size` is between 1 and `MAX_TOP_ROWS`."""
    if not 1 <= size <= MAX_TOP_ROWS:
        raise ValueError(
            f"the size of a top list must be from 1 to {MAX_TOP_ROWS}, not {size}"
        )


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "row_no",
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Each task emits only its local top `limit` rows."""
    validate_top_size(limit)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "row_no",
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1. Spark also applies limits up to 1,000 before the shuffle."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)
