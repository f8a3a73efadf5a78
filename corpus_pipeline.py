"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve their input columns, and those that shorten the text update `n_chars`.

The first stage drops null, empty and very short texts, and the second deduplicates rows by `doc_id`. Rows with a null
id are rated and packed, but excluded from deduplication. Other columns pass through regardless of their names and
values, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    btrim,
    col,
    crc32,
    length,
    lit,
    struct,
    xxhash64,
)

from wickline.llm.line_dedup import remove_repeated_lines
from wickline.llm.near_dedup import drop_near_duplicates
from wickline.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from wickline.llm.quality_rules import rate_documents
from wickline.llm.queries import read_documents
from wickline.llm.substring_dedup import remove_copied_passages
from wickline.llm.text import WHITESPACE
from wickline.session import build_session
from wickline.sources.files import exists, list_names
from wickline.sources.scratch import scratch_scope, create_scratch_folder

log = logging.getLogger(__name__)


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filtering and text edits without letting its output columns collide with the input's."""
    result = operator(docs.select("doc_id", "text", struct("*").alias("document")))
    return result.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def _apply_text_removal(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that removes text, drop blank documents and update `n_chars` if present."""
    non_blank_df = _apply_operator(docs, operator).filter(
        btrim("text", lit(WHITESPACE)) != ""
    )
    return (
        non_blank_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else non_blank_df
    )


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    return _apply_operator(docs, lambda df: rate_documents(df).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    return _apply_text_removal(docs, remove_repeated_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return _apply_operator(docs, drop_near_duplicates)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document."""
    return _apply_text_removal(docs, remove_copied_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token `ids`, to an offset in a 1,024-token sequence."""
    packed = pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def _input_fingerprint(docs: DataFrame) -> str:
    """Return a checksum of the input files' paths, sizes and modification times."""
    files = docs.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.hex(bit_xor(xxhash64(*files.columns)))).first()[0] or "empty"


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a successful attempt's output from `folder`. If there is none, compute it into a new attempt directory."""
    attempts = [f"{folder}/{name}" for name in list_names(spark, folder)]
    path = next(
        (attempt for attempt in attempts if exists(spark, f"{attempt}/_SUCCESS")), None
    )
    if path is None:
        path = f"{folder}/attempt-{uuid.uuid4().hex}"
        with scratch_scope():
            compute().write.parquet(path)
    log.info("the stage's result is in %s", path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, home: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output as Parquet.

    By default, checkpoints are stored under `spark.checkpoint.dir` until the application ends. If `home` is set, they
    persist there, and a later run on the same input files resumes after the last completed stage. Changing the input
    files triggers a full rerun; changing a stage requires a different `home`.
    """
    docs = read_documents(spark, sf_dir)
    folder = (
        f"{home}/input-{_input_fingerprint(docs)}"
        if home
        else create_scratch_folder(spark, "corpus")
    )
    for name, stage in STAGES:
        docs = _load_or_compute(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean, deduplicate and pack a corpus, and write a row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--home",
        help="folder that keeps each stage's result, so that a failed run can go on",
    )
    args = parser.parse_args(argv)
    logging.basicConfig()
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.data, args.home)).write.parquet(args.out)


if __name__ == "__main__":
    main()
