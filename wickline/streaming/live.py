"""End-to-end streaming pipeline: publish polls as messages, score the messages and evaluate the predictions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from wickline.models.ensemble import DirectionModel
from wickline.operators.evaluation import aggregate_accuracy
from wickline.schemas import DOWN, UP
from wickline.sources.kafka import KafkaTopic
from wickline.streaming.evaluation import SnapshotEvaluator
from wickline.streaming.ingest import Publisher
from wickline.streaming.runtime import StreamJob
from wickline.streaming.scoring import create_scorer


class LivePipeline:
    """Three streaming jobs chained by tables. Each has its own checkpoint under `home` and preserves poll order."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        model: DirectionModel,
        broker: KafkaTopic | None = None,
    ):
        self.publisher = Publisher(spark, f"{home}/publish", broker)
        self.scorer = create_scorer(spark, f"{home}/score", model)
        self.evaluator = SnapshotEvaluator(spark, f"{home}/evaluate")

    def retaining(self, num_batches: int | None) -> Self:
        """Set how many recent batches each stage retains for the next stage to read."""
        for job in (self.publisher, self.scorer, self.evaluator):
            job.retaining(num_batches)
        return self

    def _stages(self, polls: DataFrame) -> list[tuple[StreamJob, DataFrame]]:
        return [
            (self.publisher, polls),
            (self.scorer, self.publisher.topic.stream()),
            (self.evaluator, self.scorer.predictions.stream()),
        ]

    @contextmanager
    def running(
        self, polls: DataFrame, every: str = "10 seconds"
    ) -> Iterator[list[StreamingQuery]]:
        """Run all stages concurrently and stop them when the context exits, even on error."""
        with ExitStack() as stack:
            queries = []
            for job, stream in self._stages(polls):
                queries.append(job.start(stream, every))
                stack.callback(queries[-1].stop)
            yield queries

    def catch_up(self, polls: DataFrame) -> None:
        """Run the stages sequentially, each until it has processed all available data."""
        for job, stream in self._stages(polls):
            job.catch_up(stream)

    def summary(self) -> DataFrame:
        """Return the message count, UP and DOWN counts, and accuracy of evaluated predictions per symbol."""
        label_counts = (
            self.scorer.predictions.read()
            .groupBy("symbol")
            .agg(
                count("*").alias("messages"),
                count_if(col("prediction") == UP).alias("up_count"),
                count_if(col("prediction") == DOWN).alias("down_count"),
            )
        )
        accuracy = aggregate_accuracy(
            self.evaluator.snapshots.read().select("symbol", "hit"), "symbol"
        )
        return label_counts.join(accuracy, "symbol", "left").fillna(
            0, ["total", "correct"]
        )
