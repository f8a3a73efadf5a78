"""Streaming ingestion jobs for topic records, live candles and exchange responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.numbers import all_finite
from wickline.functions.times import bucket_start, interval_ms
from wickline.jobs.publish import publish_polls
from wickline.operators.candles import roll_up
from wickline.operators.cursors import cursors_after
from wickline.operators.keys import deduplicate_by_max, deduplicate_by_min
from wickline.operators.klines import bad_pages, crawled_candles, last_fetched
from wickline.operators.lookups import get_covering_spans
from wickline.operators.messages import decode_messages, has_candle_key
from wickline.schemas import CANDLE_KEY, OHLCV
from wickline.sources import stores
from wickline.sources.files import save_document
from wickline.sources.kafka import KafkaTopic
from wickline.sources.scratch import materialize
from wickline.streaming.runtime import MicroBatch, StreamJob
from wickline.streaming.state import merge_into


class Publisher(StreamJob):
    """Publishes incoming polls to `topic`, and to a broker if one is given.

    Messages are published in `poll_id` order. A poll that arrives after a later one was published is ignored if it
    is a duplicate, and recorded in `failures` otherwise.
    """

    def __init__(
        self, spark: SparkSession, home: str, broker: KafkaTopic | None = None
    ):
        super().__init__(spark, home)
        self.broker = broker
        self.topic = self.table("topic", stores.TOPIC)
        self.failures = self.table("failed_polls", stores.FAILED_POLLS)

    def process(self, batch: MicroBatch) -> None:
        last_published_id = None
        if self.topic.exists(before=batch.tag):
            last_published_id = (
                self.topic.last_write(before=batch.tag)
                .agg(F.max("message_id"))
                .first()[0]
            )
        publish_polls(
            batch.rows,
            self.topic,
            self.failures,
            self.broker,
            batch.tag,
            last_published_id,
        )


class Archiver(StreamJob):
    """Archives every topic record exactly once, decoded and marked with the `run_no` of the run that wrote it.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        run_no = save_document(
            self.spark,
            f"{self.home}/runs",
            {"application": self.spark.sparkContext.applicationId},
        )
        return (
            decode_messages(stream)
            .drop("payload", "ts_iso")
            .withColumn("run_no", lit(run_no))
        )

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream.format("parquet").option(
            "path", f"{self.home}/archive"
        )

    def archive(self) -> DataFrame:
        """Read the archived records."""
        return self.spark.read.schema(stores.MESSAGE_ARCHIVE_SCHEMA).parquet(
            f"{self.home}/archive"
        )

    def offsets(self) -> DataFrame:
        """Return the record count, non-null close count and offset range per run and topic partition."""
        return (
            self.archive()
            .groupBy("run_no", "topic_partition")
            .agg(
                count("*").alias("records"),
                count("close").alias("with_close"),
                F.min("topic_offset").alias("first_offset"),
                F.max("topic_offset").alias("last_offset"),
            )
        )


class MessageDeduplicator(StreamJob):
    """Appends the first message of each candle to `firsts`. Batches must arrive in `message_id` order.

    Duplicates can arrive arbitrarily late, so the output table serves as the deduplication state. Lookups read only
    the days that the batch covers.
    """

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.firsts = self.table("firsts", stores.FIRST_ARRIVALS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_messages(stream)
            .filter(has_candle_key())
            .select(self.firsts.schema.names)
        )

    def process(self, batch: MicroBatch) -> None:
        deduped = deduplicate_by_min(batch.rows, CANDLE_KEY, ["message_id"])
        if self.firsts.exists(before=batch.tag):
            deduped = materialize(deduped)
            existing = self.firsts.read(
                before=batch.tag, during=get_covering_spans(deduped, "timestamp_ms")
            )
            deduped = deduped.join(existing, list(CANDLE_KEY), "left_anti")
        self.firsts.append(deduped, batch.tag)


class LiveRollup(StreamJob):
    """Rolls up `samples` of in-progress minute candles into coarser `candles`.

    Uses the highest-volume sample of each minute candle, regardless of how late it arrives.
    """

    def __init__(self, spark: SparkSession, home: str, interval: str = "5m"):
        super().__init__(spark, home)
        self.interval = interval
        self.width_ms = interval_ms(interval)
        self.samples = self.table("samples", stores.SAMPLES)
        self.candles = self.table("candles", stores.ROLLUP)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_valid = has_candle_key() & (col("timestamp_ms") > 0) & all_finite(OHLCV)
        return (
            decode_messages(stream).filter(is_valid).select(self.samples.schema.names)
        )

    def process(self, batch: MicroBatch) -> None:
        samples = materialize(self._fullest(batch.rows))
        if self.samples.exists(before=batch.tag):
            samples = materialize(
                self._fullest(
                    samples.unionByName(self._same_buckets(samples, batch.tag))
                )
            )
        self.samples.upsert(samples, batch.tag)
        self.candles.upsert(roll_up(samples, self.interval), batch.tag)

    @staticmethod
    def _fullest(samples: DataFrame) -> DataFrame:
        return deduplicate_by_max(samples, CANDLE_KEY, ["volume", "message_id"])

    def _same_buckets(self, samples: DataFrame, tag: str) -> DataFrame:
        """Return the stored samples that share a symbol and time bucket with any of `samples`."""
        bucket = bucket_start(col("timestamp_ms"), self.width_ms).alias("bucket_ms")
        bucket_keys = samples.select("symbol", bucket)
        existing = self.samples.read(
            before=tag,
            during=get_covering_spans(bucket_keys, "bucket_ms", self.width_ms),
        )
        return (
            existing.select("*", bucket)
            .join(bucket_keys, ["symbol", "bucket_ms"], "left_semi")
            .drop("bucket_ms")
        )


class PageIngest(StreamJob):
    """Upserts `candles` from incoming exchange responses, advances `cursors` and writes bad pages to `quarantine`."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self.candles = self.table("candles", stores.CRAWLED_CANDLES)
        self.cursors = self.table("cursors", stores.INTERVAL_CURSORS)
        self.quarantine = self.table("quarantine", stores.BAD_PAGES)

    def process(self, batch: MicroBatch) -> None:
        self.quarantine.upsert(bad_pages(batch.rows), batch.tag)
        merge_into(
            self.candles, crawled_candles(batch.rows, OHLCV), last_fetched, batch.tag
        )
        if self.candles.has_commit(batch.tag):
            new_cursors = cursors_after(self.candles.last_write(), "candle_interval")
            merge_into(self.cursors, new_cursors, self._furthest, batch.tag)

    def _furthest(self, cursors: DataFrame) -> DataFrame:
        return cursors.groupBy(*self.cursors.keys).agg(
            F.max("next_start_ms").alias("next_start_ms")
        )
