"""Read and write folders of CSV histories, which have the following layout.

    ABC_XYZ_1m.csv                      a history, from the crawler or any other tool
    ABC_XYZ_1m.2.csv                    a continuation file, if the history is too large for one task to write
    file_name=DEF_XYZ_1m.csv            a history restored from an archive, under its escaped name
    file_name=DEF_XYZ_1m.csv/part-*     a restored history, written by Spark as a partition folder

A crawl overwrites each of its files atomically and never deletes any. If a history shrinks, its stale
continuation files are truncated to the header row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    floor,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    translate,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from wickline import schemas
from wickline.functions.symbols import history_file_name
from wickline.operators.klines import KLINE_FIELDS
from wickline.operators.series import DAY_COLUMN, with_day
from wickline.session import get_shuffle_partitions, clone_session_with_defaults
from wickline.sources import files
from wickline.sources.scratch import create_local_df, create_scratch_folder

ROWS_PER_FILE = 1_000_000
SHORT_FILE_BYTES = 1024 * 1024
QUOTING = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT = {
    **QUOTING,
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}
_COLUMNS = f"{schemas.KLINE_SCHEMA}, ignore string, symbol string"
_HEADER = (*KLINE_FIELDS, "symbol")
_IN_PARTS = "file_name="
# File names are limited to 255 bytes. A restored folder maps shortened names to the originals in a lookup table.
_MAX_NAME_LENGTH = 200
_LONG_NAMES = "_long_names"
# Internal entries created by this library, Spark and Hadoop.
_OWN_ENTRY = rf"\A(_SUCCESS|{_LONG_NAMES}|_draft-[0-9a-f]{{32}}|\..*\.crc)\z"
# Spark's default file open cost of 4 MB would produce one task, and one output file, per 32 small histories.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def _escape(text: Column) -> Column:
    """Percent-encode a name, using ~ instead of %, so that it is valid on any file system."""
    return translate(replace(url_encode(text), lit("*"), lit("%2A")), "%", "~")


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(translate(text, "~", "%")), text)


def _shorten(escaped_name: Column) -> Column:
    hashed_name = concat(
        substring(escaped_name, 1, _MAX_NAME_LENGTH - 64), sha2(escaped_name, 256)
    )
    return when(length(escaped_name) > _MAX_NAME_LENGTH, hashed_name).otherwise(
        escaped_name
    )


def decode_file_name(entry: Column) -> Column:
    """Decode a folder entry to its original file name. Shortened names can't be recovered this way."""
    return when(
        entry.startswith(_IN_PARTS), _unescape(substr(entry, lit(len(_IN_PARTS) + 1)))
    ).otherwise(entry)


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `entry` of a folder with its original `file_name`. A missing folder yields no rows."""
    listing_path = f"{create_scratch_folder(spark, 'listing')}/paths"
    files.write_listing(spark, folder, listing_path)
    paths = spark.read.text(listing_path, lineSep="\0")
    entry = col("entry")
    entries = paths.select(substring_index("value", "/", -1).alias("entry")).filter(
        ~entry.rlike(_OWN_ENTRY)
    )
    decoded_name = decode_file_name(entry)
    if not files.exists(spark, f"{folder}/{_LONG_NAMES}"):
        return entries.withColumn("file_name", decoded_name)
    long_names = spark.read.parquet(f"{folder}/{_LONG_NAMES}/table")
    return entries.join(long_names, "entry", "left").withColumn(
        "file_name", coalesce("file_name", decoded_name)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty `line` of the candidate history files, with its file URI (`part`) and block offset (`block`).

    The text source splits large files across tasks and handles compression, but has a high per-file overhead. Small
    uncompressed files are therefore read whole as binary and split into equivalent lines.
    """
    # Unioning onto this empty DataFrame keeps the result in the caller's session, while the scans use their own config.
    lines = create_local_df(spark, [], "part string, block bigint, line string")
    if not files.exists(spark, folder):
        return lines
    reader = clone_session_with_defaults(spark, _SCAN_SETTINGS).read.option(
        "recursiveFileLookup", True
    )
    file_uri = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    is_candidate = file_uri.rlike(r"\.csv(/|\z)|/file_name=")
    is_small = col("_metadata.file_size") <= min(
        SHORT_FILE_BYTES, spark._jconf.filesMaxPartitionBytes()
    )
    is_uncompressed = file_uri.rlike(r"(\.csv|\.txt|/[^./]*)\z")
    read_as_binary = is_small & is_uncompressed
    candidates = reader.format("binaryFile").load(folder).filter(is_candidate)
    text = regexp_replace(col("content").cast("string"), "\\A\ufeff", "")
    lines = lines.union(
        candidates.filter(read_as_binary).select(
            file_uri, block_start, explode(split(text, r"[\r\n]"))
        )
    )
    if not candidates.filter(~read_as_binary).isEmpty():
        lines = lines.union(
            reader.text(folder)
            .filter(is_candidate & ~read_as_binary)
            .select(file_uri, block_start, "value")
        )
    return lines.filter(col("line") != "")


def extract_entry_name(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Extract the first path component below `folder` from a file URI."""
    encoded_path = replace(
        regexp_replace(file_uri, r"\A[^:/]+:(//[^/]*)?", ""), lit("+"), lit("%2B")
    )
    relative_path = substr(
        url_decode(encoded_path),
        lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2),
    )
    return substring_index(relative_path, "/", 1)


def _history_name() -> Column:
    """Build the history file name for a symbol and interval.

    Underscores are escaped so that A_B doesn't collide with A/B. A leading ~ stops Spark treating the file as hidden.
    """
    symbol, interval = (
        regexp_replace(regexp_replace(_escape(col(name)), "_", "~5F"), r"\.", "~2E")
        for name in ("symbol", "candle_interval")
    )
    return regexp_replace(
        history_file_name(_shorten(regexp_replace(symbol, "~2F", "/")), interval),
        r"\A_",
        "~_",
    )


def _assign_files(candles: DataFrame) -> DataFrame:
    """Add `file_name`, rolling over to a new file at the first day boundary after every `ROWS_PER_FILE` rows."""
    day_keys = ["symbol", "candle_interval", DAY_COLUMN]
    history_window = Window.partitionBy("symbol", "candle_interval")
    row_offset = F.sum("count").over(history_window.orderBy(DAY_COLUMN)) - col("count")
    daily_counts = (
        with_day(candles)
        .groupBy(day_keys)
        .count()
        .withColumn("stretch", floor(row_offset / ROWS_PER_FILE))
    )
    file_no = dense_rank().over(history_window.orderBy("stretch"))
    suffix = when(file_no > 1, format_string(".%d.csv", file_no)).otherwise(".csv")
    file_names = daily_counts.select(
        *day_keys,
        regexp_replace(_history_name(), lit(r"\.csv\z"), suffix).alias("file_name"),
    )
    return with_day(candles).join(file_names, day_keys)


def _truncate_stale_files(
    spark: SparkSession, draft: str, folder: str, stem: str, after: int
) -> None:
    """If the staged history ends at file number `after`, truncate any later existing files to the header row."""
    for file_no in count(after + 1):
        name = f"{stem}.{file_no}.csv"
        if not files.exists(spark, f"{folder}/{name}") or files.exists(
            spark, f"{draft}/{_IN_PARTS}{name}"
        ):
            return
        files.write_bytes(spark, f"{draft}/_header", f"{','.join(_HEADER)}\n".encode())
        files.overwrite_file(spark, f"{draft}/_header", f"{folder}/{name}")


def write_histories(candles: DataFrame, folder: str) -> int:
    """Write the crawled candles as one time-ordered CSV history per symbol and interval, and return the history count.

    All files are staged first, then overwrite the histories of the same name. Other histories are left unchanged.
    """
    spark = candles.sparkSession
    sorted_df = (
        _assign_files(candles)
        .repartition(get_shuffle_partitions(spark), "file_name")
        .sortWithinPartitions("file_name", "open_time")
        .select(*_HEADER, "file_name")
    )
    staging = files.ManagedFolder(spark, folder, "_draft")
    history_count = 0
    try:
        sorted_df.write.partitionBy("file_name").options(
            **_FORMAT, maxRecordsPerFile=0
        ).csv(staging.path, mode="append")
        for entry in files.iterate_names(spark, staging.path):
            if entry.startswith(_IN_PARTS):
                name = entry.removeprefix(_IN_PARTS)
                (part_file,) = files.list_names(spark, f"{staging.path}/{entry}")
                files.overwrite_file(
                    spark, f"{staging.path}/{entry}/{part_file}", f"{folder}/{name}"
                )
                stem, _, file_no = name.removesuffix(".csv").partition(".")
                _truncate_stale_files(
                    spark, staging.path, folder, stem, int(file_no or 1)
                )
                history_count += not file_no
    finally:
        staging.remove()
    return history_count


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the histories whose header matches the `write_histories` format, and add `candle_interval`."""
    if not files.exists(spark, folder):
        return create_local_df(spark, [], f"{_COLUMNS}, candle_interval string")
    options = {"pathGlobFilter": "*_*.csv", "recursiveFileLookup": True}
    path = col("_metadata.file_path").alias("path")
    matching_paths = (
        spark.read.text(folder, **options)
        .filter(col("value") == ",".join(_HEADER))
        .select(path)
    )
    rows = (
        spark.read.schema(_COLUMNS)
        .options(**_FORMAT, **options, multiLine=True)
        .csv(folder)
        .select("*", path)
    )
    interval = _unescape(regexp_extract("path", r"_([^_/.]*)(\.\d+)?\.csv\z", 1))
    return (
        rows.join(matching_paths, "path", "semi")
        .withColumn("candle_interval", interval)
        .drop("path")
        .fillna("", "symbol")
    )


def _write_plain_files(contents_df: DataFrame, folder: str) -> None:
    """Write the `content` of each `file_name` to a mounted folder from the executors. Task retries are idempotent."""

    def write_partition(rows: Iterator[Row]) -> None:
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        for name, parts in groupby(rows, lambda row: row.file_name or ""):
            with open(staging_path, "wb") as file:
                file.writelines((part.content or b"") + b"\n" for part in parts)
            os.replace(staging_path, f"{folder}/{_IN_PARTS}{name}")

    binary_df = contents_df.withColumn("content", col("content").cast("binary"))
    binary_df.sortWithinPartitions("file_name").foreachPartition(write_partition)


def restore_folder(archive: DataFrame, folder: str) -> None:
    """Restore an archive table of `file_name` and `content` to a history folder, which must not already exist.

    Spark's writer creates a subfolder per file and commits them sequentially, and readers must then list each one.
    That overhead dominates for small histories, so it is only used for file systems that tasks can't open directly.
    """
    spark = archive.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    # Escape every dot except that of a trailing .csv, since Spark may infer compression from other extensions.
    escaped_name = regexp_replace(_escape(col("file_name")), r"\.(?!csv\z)", "~2E")
    contents_df = archive.select(_shorten(escaped_name).alias("file_name"), "content")
    contents_df = contents_df.repartition(get_shuffle_partitions(spark), "file_name")
    if files.is_mounted(spark, folder):
        files.make_folder(spark, folder)
        _write_plain_files(contents_df, files.absolute_path(spark, folder))
    else:
        contents_df.write.partitionBy("file_name").text(folder)
    long_names = archive.filter(length(escaped_name) > _MAX_NAME_LENGTH)
    if not long_names.isEmpty():
        entry = concat(lit(_IN_PARTS), _shorten(escaped_name)).alias("entry")
        long_names.select(entry, "file_name").write.parquet(
            f"{folder}/{_LONG_NAMES}/table"
        )
