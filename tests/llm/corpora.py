"""Small synthetic test corpora and simple helpers for checking results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import records
from wickline.sources.scratch import create_local_df

# Null, empty and blank texts, non-Latin scripts, non-ASCII whitespace, control characters and a 20 kB word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "  Leading and trailing  \n",
    "ÄÖÜ äöü İı ß 星の王子さま 🙂🙂 é",
    "no break em　wide\u0085next     x",
    "nul\x00byte \x1c\x1f separators ▁ mark",
    "it's <|endoftext|> 12,345.6 !!!\r\n\r\nwe'll",
    "w" * 20_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string")


def corpus(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame, using each text's index as its `doc_id`."""
    return make_docs_df(spark, enumerate(texts)).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some that may collide with an operator's internal ones. Each holds its own name."""
    return docs.withColumns(
        {name: lit(name) for name in (*names, "size", "count", "row", "label", "a b")}
    )


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples for multiple columns, ordered by `doc_id` with nulls last."""
    rows = records(df.select(*{"doc_id", *columns}))
    ordered = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in ordered
    ]
