"""Streaming model inference on live candle messages."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from wickline.functions.numbers import all_finite, finite_or_null, is_finite
from wickline.models.ensemble import DirectionModel, direction_label
from wickline.models.registry import ModelRegistry
from wickline.operators.features import WARM_UP_ROWS, with_features
from wickline.operators.messages import decode_messages, has_candle_key
from wickline.operators.predictions import with_ingest_date
from wickline.schemas import DOWN, ERROR, FEATURES, PRICES, UNKNOWN, UP
from wickline.sources import stores
from wickline.sources.scratch import materialize, create_local_df
from wickline.sources.table import TableSpec
from wickline.streaming.runtime import MicroBatch, StreamJob
from wickline.streaming.state import SeriesState

log = logging.getLogger(__name__)

CONSOLE_ROWS = 20


def label_by_prices(messages: DataFrame, model: DirectionModel) -> DataFrame:
    """Add `prediction` from the OHLC prices: UNKNOWN if any is null, ERROR if any is infinite, else UP or DOWN."""
    margin = col("margin")
    label = when(margin.isNotNull() & ~all_finite(PRICES), ERROR).otherwise(
        direction_label(margin)
    )
    return model.score(messages).withColumn("prediction", label).drop("margin")


def with_live_features(messages: DataFrame, state: SeriesState, tag: str) -> DataFrame:
    """Update the series state with the messages, and add rolling features to those that were accepted."""
    series = state.extend(messages.filter(has_candle_key()), tag)
    closes = series.withColumns(
        {"is_infinite": ~is_finite("close"), "close": finite_or_null(col("close"))}
    )
    features = (
        with_features(closes)
        .filter("is_new")
        .select("message_id", "is_infinite", *FEATURES)
    )
    return messages.join(features, "message_id", "left")


def label_by_features(featured: DataFrame, model: DirectionModel) -> DataFrame:
    """Add `prediction` to the result of `with_live_features`: ERROR for an infinite close, UNKNOWN without features."""
    label = when(col("is_infinite"), ERROR).otherwise(direction_label(col("margin")))
    return (
        model.score(featured)
        .withColumn("prediction", label)
        .drop("is_infinite", "margin")
    )


def _batch_count_columns() -> list[Column]:
    quality_counts = [
        count_if(col("quality") == quality).alias(quality)
        for quality in ("unreadable", "damaged")
    ]
    label_counts = [
        count_if(col("prediction") == label).alias(f"{label.lower()}_count")
        for label in (UP, DOWN, UNKNOWN, ERROR)
    ]
    return [count("*").alias("records"), *quality_counts, *label_counts]


class Scorer(StreamJob):
    """Appends one row per topic record to `predictions`, with the record's id as `doc_id`.

    Batch metrics are recorded in `batch_log`. With `to_console`, the first rows of each batch are printed instead.
    """

    # The input features this job computes, which the model must match. None if the job supports any model.
    inputs: tuple[str, ...] | None
    store: TableSpec

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        model: DirectionModel,
        to_console: bool = False,
    ):
        super().__init__(spark, home)
        model.require_features(self.inputs or model.features)
        self.model = model
        self.to_console = to_console
        self.predictions = self.table("predictions", self.store)
        self.batch_log = self.table("batch_log", stores.BATCH_LOG)

    @classmethod
    def from_saved(cls, spark: SparkSession, home: str, model_dir: str) -> Scorer:
        """Create a scorer from the latest model in `model_dir`. Fails if there is none or its features don't match."""
        return cls(spark, home, DirectionModel.load(spark, model_dir))

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_expr = (
            "arrived_ms"
            if "arrived_ms" in stream.columns
            else "bigint(null) as arrived_ms"
        )
        return decode_messages(
            stream.selectExpr("message_id", "payload", arrival_expr)
        ).drop("payload")

    def label(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's decoded messages with a `prediction` column."""
        raise NotImplementedError

    def process(self, batch: MicroBatch) -> None:
        start_time = time.monotonic()
        labelled = self.label(batch).withColumnRenamed("message_id", "doc_id")
        if self.to_console:
            labelled.show(CONSOLE_ROWS, truncate=False)
            return
        counts = self._store(labelled, batch.tag)
        if not counts["records"]:
            log.info("batch %d is empty and was skipped", batch.number)
            return
        elapsed_ms = round((time.monotonic() - start_time) * 1_000)
        entry = {"batch_id": batch.number, **counts, "duration_ms": elapsed_ms}
        schema = self.batch_log.schema
        self.batch_log.append(
            create_local_df(
                self.spark, [tuple(entry[name] for name in schema.names)], schema
            ),
            batch.tag,
        )
        log.info(
            "batch %d wrote %d rows in %d ms",
            batch.number,
            counts["rows_written"],
            elapsed_ms,
        )

    def _store(self, labelled: DataFrame, tag: str) -> dict[str, int]:
        """Append the rows, unless the batch is empty or already committed, and return their counts."""
        if self.predictions.has_commit(tag):
            counts = labelled.agg(*_batch_count_columns()).first().asDict()
            return counts | {"rows_written": counts["records"]}
        observation = Observation()
        rows_written = self.predictions.append(
            with_ingest_date(labelled.observe(observation, *_batch_count_columns())),
            tag,
        )
        return observation.get | {"rows_written": rows_written}


class PriceScorer(Scorer):
    """Scores each message independently with a model trained on OHLC prices."""

    inputs = PRICES
    store = stores.PRICE_PREDICTIONS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return label_by_prices(super().prepare(stream), self.model)

    def label(self, batch: MicroBatch) -> DataFrame:
        return batch.rows


class FeatureScorer(Scorer):
    """Scores messages with the rolling features used in training, computed from each symbol's recent closes.

    Only a message that is newer than all previous ones for its symbol extends the series. Other messages, and those
    in the warm-up period, are labelled UNKNOWN. An accepted message with an infinite close is labelled ERROR.
    """

    inputs = FEATURES
    store = stores.FEATURE_PREDICTIONS

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        model: DirectionModel,
        to_console: bool = False,
    ):
        super().__init__(spark, home, model, to_console)
        self.memory = SeriesState(
            self.table("recent_closes", stores.RECENT_CLOSES),
            WARM_UP_ROWS,
            "message_id",
        )

    def label(self, batch: MicroBatch) -> DataFrame:
        return label_by_features(
            with_live_features(materialize(batch.rows), self.memory, batch.tag),
            self.model,
        )


class ServingScorer(FeatureScorer):
    """Scores each batch with the registry's current serving model and records its `model_version`.

    Recent closes are kept as state regardless of the model, so a feature-based model needs no warm-up when promoted.
    """

    inputs = None
    store = stores.VERSIONED_PREDICTIONS

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        registry: ModelRegistry,
        to_console: bool = False,
    ):
        self.registry = registry
        self.version = registry.serving_version()
        super().__init__(spark, home, registry.serving(self.version), to_console)

    def label(self, batch: MicroBatch) -> DataFrame:
        # Replay a batch committed before a crash with its original model version, so metrics match the stored rows.
        is_committed = self.predictions.has_commit(batch.tag)
        version = (
            self.predictions.last_write().first().model_version
            if is_committed
            else self.registry.serving_version()
        )
        if version != self.version:
            log.info("model version %d serves from batch %d on", version, batch.number)
            self.version, self.model = version, self.registry.serving(version)
        label_fn = (
            label_by_prices if self.model.features == PRICES else label_by_features
        )
        featured = with_live_features(materialize(batch.rows), self.memory, batch.tag)
        return label_fn(featured, self.model).withColumn("model_version", lit(version))


def create_scorer(
    spark: SparkSession, home: str, model: DirectionModel, to_console: bool = False
) -> Scorer:
    """Create the scorer that computes the features the model was trained on."""
    return (PriceScorer if model.features == PRICES else FeatureScorer)(
        spark, home, model, to_console
    )
