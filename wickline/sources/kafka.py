"""The live candle topic on Kafka. Requires Spark's Kafka connector; `stores.TOPIC` is a file-based alternative."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from wickline.operators.ordering import number_rows

# This leaves room for 65,536 partitions in a bigint.
_OFFSETS_PER_PARTITION = 2**47


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with its connection, producer and consumer settings."""

    servers: str
    name: str = "candles_1m"
    retries: int = 5
    linger_ms: int = 500
    # A single in-flight request prevents retries from reordering messages.
    requests_in_flight: int = 1
    # Only applies to the first run; later runs resume from the checkpoint.
    starting_offsets: str = "latest"
    records_per_batch: int = 2_000
    # Larger backlogs are sent in batches, which limits how many records a single symbol can put in one task.
    records_per_send: int = 1_000_000

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.retries": str(self.retries),
            "kafka.linger.ms": str(self.linger_ms),
            "kafka.max.in.flight.requests.per.connection": str(self.requests_in_flight),
        }

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.records_per_batch),
        }

    def send(self, records: DataFrame) -> None:
        """Publish records (`message_id`, `key`, `payload`) with at-least-once delivery."""
        for batch_df in iter_record_batches(records, self.records_per_send):
            to_kafka_records(batch_df).write.format("kafka").options(
                **self.write_options()
            ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream with the columns of the archived topic."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )


def iter_record_batches(records: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of at most `batch_size` records, covering consecutive `message_id` ranges."""
    if records.count() <= batch_size:
        yield records
        return
    numbered_df = number_rows(records, ["message_id"]).rows
    batch_starts = numbered_df.filter((col("row_no") - 1) % batch_size == 0).select(
        "message_id"
    )
    for start_id, next_start_id in pairwise(
        [*sorted(row.message_id for row in batch_starts.collect()), None]
    ):
        batch_df = numbered_df.filter(col("message_id") >= start_id).drop("row_no")
        yield (
            batch_df
            if next_start_id is None
            else batch_df.filter(col("message_id") < next_start_id)
        )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink's `key` and `value` columns.

    Records are repartitioned by key because Kafka only preserves a symbol's order within a single producer.
    """
    return (
        records.repartition("key")
        .sortWithinPartitions("message_id")
        .select("key", col("payload").alias("value"))
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the library's message schema.

    `message_id` is unique and increases within a partition, but offsets aren't comparable across partitions.
    Consumers therefore order records by `arrived_ms` (the broker timestamp), then by partition and offset.
    """
    return records.select(
        (
            col("partition").cast("bigint") * _OFFSETS_PER_PARTITION + col("offset")
        ).alias("message_id"),
        unix_millis("timestamp").alias("arrived_ms"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("broker_ts"),
        col("value").alias("payload"),
    )
