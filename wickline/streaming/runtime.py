"""Base classes for running streaming jobs and processing their micro-batches."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.session import get_shuffle_partitions
from wickline.sources.scratch import scratch_scope
from wickline.sources.stores import TableSpec
from wickline.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. Its `tag` is an idempotency key: unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    tag: str


class StreamJob:
    """A streaming job that stores its checkpoint and tables under one `home` directory.

    `prepare` defines the transformations that Structured Streaming runs. `process` receives each resulting
    micro-batch as a static DataFrame. It reads tables as they were before the batch's tag and commits writes under
    that tag, so replaying a batch after a crash is idempotent: only the missing writes are applied.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home
        self._tables: list[Table] = []

    def table(self, name: str, spec: TableSpec) -> Table:
        """Register and return a table under the job's `home` directory."""
        self._tables.append(spec.at(self.spark, f"{self.home}/{name}"))
        return self._tables[-1]

    def retaining(self, num_batches: int | None) -> Self:
        """Retain roughly `num_batches` batches for streams that read this job's tables. All rows stay readable.

        Spark's file source lists all retained batches on every trigger, so long-running jobs should set this.
        """
        for table in self._tables:
            table.retain = num_batches
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `process`."""
        return stream

    def process(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables."""
        raise NotImplementedError

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        """Return a writer that passes each micro-batch to `process`. Override to use a built-in Spark sink."""
        return prepared.writeStream.foreachBatch(self._on_batch)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        `every` is a trigger interval such as "10 seconds". Without it, the job processes the available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.prepare(stream)).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.home}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batches from a new checkpoint aren't mistaken for replays.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.process(
                MicroBatch(df, batch_id, f"{query_id.split('-')[0]}_{batch_id}")
            )


class AggregatingJob(StreamJob):
    """A job whose `prepare` is a streaming aggregation. The rows updated by each batch are upserted into `result`.

    Spark opens and commits a state store per shuffle partition in every batch. The aggregation state is small, so
    the partition count is capped at `state_partitions`, regardless of the session's shuffle partition setting.
    """

    def __init__(
        self, spark: SparkSession, home: str, spec: TableSpec, state_partitions: int
    ):
        super().__init__(spark, home)
        self.result = self.table("result", spec)
        self.state_partitions = state_partitions

    def sink(self, prepared: DataFrame) -> DataStreamWriter:
        return super().sink(prepared).outputMode("update")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # Run the query in a separate session, since changing the caller's config would affect its other threads.
        caller_session = stream.sparkSession
        view_name = f"stream_{uuid.uuid4().hex}"
        job_session = caller_session.newSession()
        for key, value in (
            caller_session.conf.getAll.items() - job_session.conf.getAll.items()
        ):
            job_session.conf.set(key, value)
        job_session.conf.set(
            "spark.sql.shuffle.partitions",
            min(get_shuffle_partitions(caller_session), self.state_partitions),
        )
        stream.createGlobalTempView(view_name)
        try:
            return super().start(
                job_session.readStream.table(
                    f"{job_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
                ),
                every,
            )
        finally:
            caller_session.catalog.dropGlobalTempView(view_name)

    def process(self, batch: MicroBatch) -> None:
        if self.result.has_commit(batch.tag):
            # Spark commits the aggregation state only if the replayed batch is fully consumed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.result.upsert(batch.rows, batch.tag)
