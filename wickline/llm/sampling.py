"""Fit a classifier on a size-limited sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wickline.llm.tables import select_texts_with_id
from wickline.llm.tasks import Columns, map_partitions
from wickline.sources.scratch import create_local_df


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of labelled documents and total text bytes in a training sample."""

    rows: int
    text_bytes: int


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return the rows whose `label` is 0 or 1."""
    numeric_labels = labels.select(
        "doc_id", col("label").try_cast("double").alias("label")
    )
    return numeric_labels.filter("label in (0, 1)").withColumn(
        "label", col("label").cast("int")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return `doc_id`, `label` and the full `text` of as many labelled documents as fit within `limit`.

    Documents are sampled in order of their id hash, so the sample doesn't depend on partitioning. Rows with a null id,
    label or text are excluded, duplicate rows count once, and a document with two labels counts once per label.
    """
    texts = select_texts_with_id(docs).filter("text is not null")
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    sizes = (
        texts.groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("size"))
        .join(valid_labels, "doc_id")
    )
    sampled_rows = []
    remaining_bytes = limit.text_bytes
    for doc_id, size, label in sizes.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).take(limit.rows):
        if size <= remaining_bytes:
            sampled_rows.append((doc_id, label))
            remaining_bytes -= size
    sampled_labels = create_local_df(
        docs.sparkSession, sampled_rows, sizes.drop("size").schema
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def fit_on_sample[Model](
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    fit: Callable[[pa.Array, list], Model],
) -> Model:
    """Call `fit` with the sampled texts and labels on an executor, and collect only the model to the driver.

    `labels` must have `doc_id` and `label` columns. If there are no labelled texts, `fit` receives empty inputs.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered_batches := list(batches):
            sample = pa.concat_batches(buffered_batches).sort_by(
                [("doc_id", "ascending"), ("label", "ascending")]
            )
            buffered_batches.clear()
            yield [[pickle.dumps(fit(sample["text"], sample["label"].to_pylist()))]]

    sample = labelled_sample(docs, labels, limit).repartition(1)
    model_rows = map_partitions(sample, fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0]["model"])
        if model_rows
        else fit(pa.array([], pa.string()), [])
    )
