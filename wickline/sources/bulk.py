"""Export predictions and accuracy snapshots as NDJSON bulk requests for Elasticsearch or OpenSearch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get_json_object,
    lit,
    sha2,
    split_part,
    struct,
    unix_micros,
)

from wickline.functions.numbers import finite_or_null
from wickline.functions.payloads import evaluate_once, json_object
from wickline.functions.times import as_utc, iso_text
from wickline.schemas import OHLCV, OHLCV_FIELDS
from wickline.sources.files import ManagedFolder, exists
from wickline.sources.scratch import create_local_df

DEFAULT_INDEX = "candle_predictions"
STATISTICS_INDEX = "prediction_statistics"
# Produces files of about 15 MB, a good size for one bulk request.
DOCUMENTS_PER_FILE = 50_000

PREDICTION_DOCUMENT_SCHEMA = f"`@timestamp` string, timestamp_ms bigint, symbol string, exchange string, {OHLCV_FIELDS}, prediction string"
STATISTICS_DOCUMENT_SCHEMA = (
    "`@timestamp` string, symbol string, accuracy double, total bigint, correct bigint"
)
_ACTION_PREFIX = '{"index":'


def export_id() -> Column:
    """Hash the symbol, exchange, ingestion time and event time into a document ID, so reindexing is idempotent."""
    document_key = json_object(
        "symbol",
        "exchange",
        unix_micros("ingest_ts").alias("ingest_us"),
        "timestamp_ms",
    )
    return sha2(document_key, 256)


def write_bulk_files(
    predictions: DataFrame, outbox: str, export_name: str, index: str = DEFAULT_INDEX
) -> bool:
    """Write an action line and a document line per row to `outbox/export_name`, and return True if files were written.

    The directory is published only once it is complete. Nothing is written if it already exists or the input is empty.
    """
    document = json_object(
        iso_text(col("ingest_ts")).alias("@timestamp"),
        "timestamp_ms",
        "symbol",
        "exchange",
        *[finite_or_null(col(name)).alias(name) for name in OHLCV],
        "prediction",
    )
    return _write_bulk_actions(
        predictions, export_id(), document, outbox, export_name, index
    )


def write_statistics(
    snapshots: DataFrame, outbox: str, export_name: str, now: datetime, index: str
) -> bool:
    """Write accuracy snapshots like `write_bulk_files`, deriving document IDs only from the evaluated candle's key."""
    timestamp = lit(as_utc(now).replace(tzinfo=None).isoformat()).alias("@timestamp")
    document = json_object(timestamp, "symbol", "accuracy", "total", "correct")
    return _write_bulk_actions(
        snapshots,
        sha2(json_object("symbol", "timestamp_ms"), 256),
        document,
        outbox,
        export_name,
        index,
    )


def _write_bulk_actions(
    df: DataFrame,
    document_id: Column,
    document: Column,
    outbox: str,
    export_name: str,
    index: str,
) -> bool:
    spark = df.sparkSession
    if exists(spark, f"{outbox}/{export_name}") or df.isEmpty():
        return False
    action = json_object(
        struct(lit(index).alias("_index"), document_id.alias("_id")).alias("index")
    )
    # Write the action and document as a single value so the two lines always stay adjacent.
    bulk_entries = df.select(concat_ws("\n", action, document))
    staging_dir = ManagedFolder(spark, outbox, "_draft")
    bulk_entries.write.mode("append").option(
        "maxRecordsPerFile", DOCUMENTS_PER_FILE
    ).text(staging_dir.path)
    staging_dir.publish_as(f"{outbox}/{export_name}")
    return True


def read_bulk_files(
    spark: SparkSession, outbox: str, schema: str = PREDICTION_DOCUMENT_SCHEMA
) -> DataFrame:
    """Read each document in the outbox with its `export_id`, renaming `@timestamp` to `ts_iso`."""
    if exists(spark, outbox):
        # JSON escapes quotes inside strings, so this separator occurs only at the start of an action line.
        bulk_entries = spark.read.text(
            outbox, lineSep=_ACTION_PREFIX, recursiveFileLookup=True
        ).filter(col("value") != "")
    else:
        bulk_entries = create_local_df(spark, [], "value string")
    action, document = (
        split_part("value", lit("\n"), lit(line_no)) for line_no in (1, 2)
    )
    parsed = bulk_entries.select(
        get_json_object(concat(lit(_ACTION_PREFIX), action), "$.index._id").alias(
            "export_id"
        ),
        evaluate_once(from_json(document, schema)).alias("document"),
    )
    return parsed.select("export_id", "document.*").withColumnRenamed(
        "@timestamp", "ts_iso"
    )
