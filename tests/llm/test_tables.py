"""Tests for the join and ID deduplication helpers shared by the operators."""

from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpora import make_docs_df
from wickline.llm.tables import deduplicate_by_id, rows_with_duplicate_key


def test_hot_key_is_joined_without_shuffle_even_if_aggregates_are_too_large_to_broadcast(
    scattered,
):
    df = scattered.range(0, 900, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) as key"
    )
    joined = rows_with_duplicate_key(df, "key", F.min("id").alias("first")).withColumn(
        "task", spark_partition_id()
    )
    expected = [
        (-1, n, 300, 0) if n % 3 == 0 else (n // 3, n, 2, n // 3 * 3 + 1)
        for n in range(900)
    ]
    assert_same_rows(joined.drop("task"), expected)
    assert {
        row["count"]
        for row in joined.filter("key = -1").groupBy("task").count().collect()
    } == {50}


def test_deduplicate_by_id_keeps_max_text_and_all_null_id_rows(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, None),
        (None, "d"),
        (None, "d"),
    ]
    docs = make_docs_df(spark, rows).select(
        create_map(lit("k"), "text").alias("row"), "text", "doc_id"
    )
    deduplicated = deduplicate_by_id(docs).select("doc_id", "text", "row.k")
    assert_same_rows(
        deduplicated,
        [
            (1, "b", "b"),
            (2, "c", "c"),
            (3, None, None),
            (None, "d", "d"),
            (None, "d", "d"),
        ],
    )
