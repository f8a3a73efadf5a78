"""Export of the prediction stream for bulk loading into a search index."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wickline.sources.bulk import DEFAULT_INDEX, write_bulk_files
from wickline.streaming.runtime import MicroBatch, StreamJob


class BulkExporter(StreamJob):
    """Writes each micro-batch of predictions as bulk files to a separate directory under `outbox`."""

    def __init__(self, spark: SparkSession, home: str, index: str = DEFAULT_INDEX):
        super().__init__(spark, home)
        self.index = index
        self.outbox = f"{home}/outbox"

    def process(self, batch: MicroBatch) -> None:
        write_bulk_files(batch.rows, self.outbox, batch.tag, self.index)
