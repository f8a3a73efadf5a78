"""Queries that run each corpus operator with its default settings on the `documents` table of a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    replace,
    sha2,
    trim,
)

from wickline.llm.exact_dedup import exact_duplicates
from wickline.llm.language_id import train_language_identifier
from wickline.llm.line_dedup import remove_repeated_lines
from wickline.llm.near_dedup import near_duplicates
from wickline.llm.packing import tokenize_into_pieces, pack_pieces
from wickline.llm.piece_sampling import encode_pieces
from wickline.llm.quality_classifier import QualityClassifier, train_quality_classifier
from wickline.llm.quality_rules import rate_documents
from wickline.llm.substring_dedup import remove_copied_passages
from wickline.llm.tables import deduplicate_by_id
from wickline.llm.text import WHITESPACE
from wickline.llm.toxicity import ToxicityClassifier, train_toxicity_classifier


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, using a CRC32 of its id so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _classify(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, DataFrame], QualityClassifier | ToxicityClassifier],
    label: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    texts = _texts(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(label).alias("label")
    )
    scored = train(texts, labels.filter(~held_out)).score(texts)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels from training."""
    return _classify(
        spark,
        data_dir,
        train_quality_classifier,
        "quality",
        _in_fold(2, 4),
        threshold=0.7,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels from training."""
    return _classify(
        spark,
        data_dir,
        train_toxicity_classifier,
        "toxic",
        _in_fold(0, 5),
        threshold=0.5,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_language_identifier(
        docs, docs.filter(~held_out).select("doc_id", col("lang").alias("label"))
    )
    predictions = model.identify(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals and whether it passes the weighted vote of the quality rules."""
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rate_documents(_texts(spark, data_dir)).select(
        "doc_id", *signal_cols, "base_failed", "kept", "p_good"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text checksum, both ignoring whitespace."""
    texts = deduplicate_by_id(_texts(spark, data_dir))
    normalised_text = coalesce("text", lit(""))
    for character in WHITESPACE:
        normalised_text = replace(normalised_text, lit(character))
    checksums = texts.select("doc_id", sha2(normalised_text, 256).alias("text_sha256"))
    return exact_duplicates(texts).drop("identity").join(checksums, "doc_id", "left")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicates(_texts(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return remove_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document; return word counts and a checksum of the remaining words."""
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    cleaned = remove_copied_passages(_texts(spark, data_dir)).withColumn(
        "kept_sha256", sha2(single_spaced, 256)
    )
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check whether it round-trips losslessly."""
    encoded = encode_pieces(_texts(spark, data_dir), verify=True)
    return encoded.selectExpr(
        "doc_id", "nvl(array_size(ids), 0) as n_pieces", "lossless", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences; return each piece's position and token id checksum."""
    return pack_pieces(
        tokenize_into_pieces(_texts(spark, data_dir))
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
