"""Checkpointed intermediate results and skew-resistant joins."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, struct, to_json

from wickline.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


class Checkpoint(NamedTuple):
    """A DataFrame materialized in the shared checkpoint folder, with its row count."""

    rows: DataFrame
    size: int

    def as_lookup(self) -> DataFrame:
        """Return the rows for a join, broadcast if few enough. Intended for tables of a few numeric columns."""
        return broadcast(self.rows) if self.size <= MAX_BROADCAST_ROWS else self.rows


def store(rows: DataFrame) -> Checkpoint:
    """Materialize the rows to shared storage, truncating their lineage, and count them."""
    materialized_df = materialize(rows)
    return Checkpoint(materialized_df, materialized_df.count())


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files now. Its periodic cleanup only runs every 30 minutes."""
    spark.sparkContext._jvm.System.gc()


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def aggregate_groups(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group by `key` and compute the row count (`size`) and the given aggregates."""
    return rows.groupBy(key).agg(count("*").alias("size"), *aggregates)


def join_group_aggregates(
    rows: DataFrame, group_stats: Checkpoint, key: str
) -> DataFrame:
    """Inner-join rows to their group's aggregates, which must include `size`.

    If there are too many groups to broadcast, only hot keys with more than 1 / MAX_BROADCAST_ROWS of all rows are
    broadcast. Their number can't exceed the limit, and a skewed group is never shuffled into a single task.
    """
    if group_stats.size <= MAX_BROADCAST_ROWS:
        return rows.join(group_stats.as_lookup(), key)
    skew_threshold = group_stats.rows.agg(F.sum("size")).first()[0] / MAX_BROADCAST_ROWS
    hot_keys_df = broadcast(group_stats.rows.filter(col("size") > skew_threshold))
    return rows.join(hot_keys_df, key).unionByName(
        rows.join(hot_keys_df, key, "anti").join(group_stats.rows, key)
    )


def rows_with_duplicate_key(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return the rows whose key is duplicated, with their group's `size` and aggregates."""
    return join_group_aggregates(
        rows, store(aggregate_groups(rows, key, *aggregates).filter("size > 1")), key
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Rows with a null id are all kept.

    If the ids are already unique, this costs only a scan of that column.
    """
    duplicate_ids = (
        aggregate_groups(docs, "doc_id")
        .filter("size > 1 and doc_id is not null")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    id_lookup = store(duplicate_ids).as_lookup()
    duplicates = docs.join(id_lookup, "doc_id", "semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduped = duplicates.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return docs.join(id_lookup, "doc_id", "anti").union(
        materialize(deduped).select("row.*")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from the rows with a non-null id."""
    return docs.filter("doc_id is not null").select(col("doc_id").cast("long"), "text")
