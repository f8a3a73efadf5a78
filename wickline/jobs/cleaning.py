"""Validation, quarantine and deduplication jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wickline.operators.candles import validate_rows
from wickline.operators.messages import decode_messages
from wickline.operators.predictions import deduplicate_predictions, with_ingest_date
from wickline.sources.scratch import materialize
from wickline.sources.table import Table


def validate_history(
    history: DataFrame, clean_table: Table, quarantine_table: Table
) -> DataFrame:
    """Overwrite the `stores.CLEAN_HISTORY` and `stores.BAD_CANDLES` tables, and return each row with its `verdict`.

    Superseded versions are outdated rather than invalid, so they are written to neither table.
    """
    validated_df = materialize(validate_rows(history))
    clean_table.replace(validated_df.filter(col("verdict") == "ok"))
    quarantine_table.replace(
        validated_df.filter(~col("verdict").isin("ok", "superseded"))
    )
    return validated_df


def decode_archive(records: DataFrame, quarantine_table: Table) -> DataFrame:
    """Decode all topic records, quarantining unparseable or invalid ones with their bytes in `stores.BAD_MESSAGES`."""
    is_invalid = col("quality") != "ok"
    decoded_df = materialize(
        decode_messages(records).withColumn("payload", when(is_invalid, col("payload")))
    )
    quarantine_table.replace(decoded_df.filter(is_invalid))
    return decoded_df.drop("payload")


def compact_predictions(predictions: DataFrame, target_table: Table) -> None:
    """Overwrite a `stores.COMPACTED_PREDICTIONS` table with the predictions, dropping duplicates from replays.

    The input may be read from the target table, which stays readable until the new data is fully written.
    """
    deduplicated_df = with_ingest_date(
        deduplicate_predictions(predictions.drop("ingest_date"))
    )
    target_table.replace(deduplicated_df.hint("rebalance", "ingest_date"))
