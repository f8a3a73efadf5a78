"""Incremental reads of the candle history loaded since a job's last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from wickline.functions.times import epoch_micros
from wickline.sources.files import load_document, save_document
from wickline.sources.table import Table


class IncrementalLoad:
    """Selects unprocessed history rows using a `loaded_at` high-water mark stored in the target table's folder.

    Rows must become visible in `loaded_at` order. If loads overlap, pass a `loaded_before` cutoff by which
    all of them have finished.
    """

    def __init__(
        self, history: DataFrame, table: Table, loaded_before: datetime | None = None
    ):
        self._spark = table.spark
        self._folder = f"{table.path}/_progress"
        start_us = (load_document(self._spark, self._folder) or {}).get(
            "loaded_before_us"
        )
        self.is_first = start_us is None
        unprocessed_df = (
            history
            if self.is_first
            else history.filter(col("loaded_at") >= timestamp_micros(lit(start_us)))
        )
        if loaded_before is None:
            self._end = (
                unprocessed_df.agg(unix_micros(F.max("loaded_at")) + 1).first()[0]
                or start_us
                or 0
            )
        else:
            self._end = epoch_micros(loaded_before)
        self.is_empty = not self.is_first and self._end <= start_us
        before_cutoff = col("loaded_at") < timestamp_micros(lit(self._end))
        self.history = history.filter(before_cutoff)
        self.new = unprocessed_df.filter(before_cutoff)

    def finish(self) -> None:
        """Save the high-water mark. Call after writing the table; a failure in between only causes reprocessing."""
        save_document(self._spark, self._folder, {"loaded_before_us": self._end})
