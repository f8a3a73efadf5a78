"""Small aggregate tables updated from the prediction stream, so the dashboard can avoid scanning all predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    desc,
    desc_nulls_last,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
    window,
)

from wickline.functions.times import MINUTE_MS, bucket_start, interval_ms
from wickline.operators.dashboard import (
    LATEST_PREDICTION_COLUMNS,
    count_by,
    union_panels,
)
from wickline.operators.keys import top_rows
from wickline.sources import stores
from wickline.streaming.runtime import AggregatingJob, MicroBatch, StreamJob
from wickline.streaming.state import merge_into


class MinuteCounter(StreamJob):
    """Maintains prediction `counts` per minute, symbol and label. Late rows are always counted."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.counts = self.table("counts", stores.MINUTE_COUNTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = bucket_start(unix_millis("ingest_ts"), MINUTE_MS).alias("bucket_ms")
        return stream.filter("ingest_ts is not null").select(
            minute, "symbol", "prediction"
        )

    def process(self, batch: MicroBatch) -> None:
        merge_into(self.counts, self._count(batch.rows), self._count, batch.tag)

    def _count(self, df: DataFrame) -> DataFrame:
        return count_by(df, *self.counts.keys)


class WindowCounter(AggregatingJob):
    """Counts labels per time window. A watermark bounds the state, so rows later than `lateness` may be dropped."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        interval: str = "5m",
        lateness: str = "10m",
    ):
        super().__init__(spark, home, stores.WINDOW_COUNTS, state_partitions=4)
        self.width_ms = interval_ms(interval)
        self.lateness_ms = interval_ms(lateness)

    def prepare(self, stream: DataFrame) -> DataFrame:
        labelled = stream.filter(
            "ingest_ts is not null and prediction is not null"
        ).select("ingest_ts", "prediction")
        watermarked = labelled.withWatermark(
            "ingest_ts", f"{self.lateness_ms} milliseconds"
        )
        counts = count_by(
            watermarked,
            window("ingest_ts", f"{self.width_ms} milliseconds"),
            "prediction",
        )
        return counts.select(
            unix_millis("window.start").alias("bucket_ms"), "prediction", "row_count"
        )


class LatestPredictionTracker(AggregatingJob):
    """Maintains the latest prediction and row count for each symbol. The state is one row per symbol."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(
            spark,
            home,
            stores.LATEST_PREDICTIONS,
            state_partitions=spark.sparkContext.defaultParallelism,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = max_by(
            struct("doc_id", *LATEST_PREDICTION_COLUMNS), struct("ingest_ts", "doc_id")
        )
        return (
            stream.filter("symbol is not null")
            .groupBy("symbol")
            .agg(count("*").alias("row_count"), latest.alias("newest"))
            .select("symbol", "row_count", "newest.*")
        )


def build_live_panels(
    counts: DataFrame,
    latest: DataFrame,
    minutes: int = 60,
    as_of: datetime | None = None,
    max_symbols: int = 100,
) -> DataFrame:
    """Build all dashboard panels from the tables of a `MinuteCounter` and a `LatestPredictionTracker`.

    The lookback window includes each minute bucket that starts within it, in full.
    """
    minute_counts = counts.withColumn("ingest_ts", timestamp_millis("bucket_ms"))
    top_symbols = top_rows(latest, [desc("row_count"), "symbol"], max_symbols)
    latest_first = top_rows(
        top_symbols, [desc_nulls_last("ingest_ts"), "symbol"], max_symbols
    )
    return union_panels(minute_counts, latest_first, minutes, as_of)
