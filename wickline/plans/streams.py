"""Queries that replay the captured tables through the streaming jobs.

Each table is replayed in two batches, and the job is stopped and resumed from its checkpoint between them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickline.functions.times import timestamp_literal
from wickline.models.registry import ModelRegistry
from wickline.operators.dashboard import refresh
from wickline.operators.klines import coverage
from wickline.plans import CAPTURED_AT, PREVIOUS_RUN_AT
from wickline.plans.features import load_stored_model
from wickline.schemas import CANDLE_KEY, FEATURES, OHLCV
from wickline.sources.bulk import read_bulk_files
from wickline.sources.inputs import read_input
from wickline.sources.scratch import create_scratch_folder
from wickline.streaming.dashboard import (
    LatestPredictionTracker,
    MinuteCounter,
    WindowCounter,
    build_live_panels,
)
from wickline.streaming.evaluation import (
    CorrectingEvaluator,
    ForecastEvaluator,
    AccuracyAggregator,
    SnapshotEvaluator,
)
from wickline.streaming.export import BulkExporter
from wickline.streaming.ingest import (
    Archiver,
    MessageDeduplicator,
    LiveRollup,
    PageIngest,
)
from wickline.streaming.live import LivePipeline
from wickline.streaming.replay import split_into_batches, create_landing_table, replay
from wickline.streaming.runtime import StreamJob
from wickline.streaming.scoring import FeatureScorer, PriceScorer, ServingScorer


def replay_messages(spark: SparkSession, data_dir: str, *jobs: StreamJob) -> None:
    """Replay the archived topic through the jobs in arrival order."""
    replay(
        split_into_batches(
            read_input(spark, data_dir, "candle_messages"), "message_id"
        ),
        *jobs,
    )


def replay_predictions(spark: SparkSession, data_dir: str, *jobs: StreamJob) -> None:
    """Replay the prediction store through the jobs in arrival order."""
    replay(
        split_into_batches(read_input(spark, data_dir, "predictions"), "doc_id"), *jobs
    )


def _run_price_scorer(spark: SparkSession, data_dir: str) -> PriceScorer:
    scorer = PriceScorer(
        spark,
        create_scratch_folder(spark, "score"),
        load_stored_model(spark, data_dir, "prices"),
    )
    replay_messages(spark, data_dir, scorer)
    return scorer


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message, score it with the stored price model, and return the predictions."""
    predictions = (
        _run_price_scorer(spark, data_dir)
        .predictions.read()
        .withColumnRenamed("doc_id", "message_id")
    )
    return predictions.select(
        "message_id",
        "symbol",
        "exchange",
        "ts_iso",
        "timestamp_ms",
        *OHLCV,
        "prediction",
    )


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring metrics per micro-batch: records read, bad payloads, label counts, rows written and duration."""
    return _run_price_scorer(spark, data_dir).batch_log.read()


def stream_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message using the rolling features the model was trained on, and return the predictions."""
    scorer = FeatureScorer(
        spark,
        create_scratch_folder(spark, "score"),
        load_stored_model(spark, data_dir, "features"),
    )
    replay_messages(spark, data_dir, scorer)
    return scorer.predictions.read().select(
        col("doc_id").alias("message_id"), *CANDLE_KEY, *FEATURES, "prediction"
    )


def model_swap_stream(
    spark: SparkSession, data_dir: str, promoted_at: datetime = PREVIOUS_RUN_AT
) -> DataFrame:
    """Score messages with the price model, switching to the feature model when it is promoted mid-stream."""
    output_dir = create_scratch_folder(spark, "model-swap")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    registry.add("prices", load_stored_model(spark, data_dir, "prices"), serve=True)
    records = read_input(spark, data_dir, "candle_messages")
    cutover_id = (
        records.filter(col("broker_ts") >= timestamp_literal(promoted_at))
        .agg(F.min("message_id"))
        .first()[0]
    )
    is_before_cutover = (
        lit(True) if cutover_id is None else col("message_id") < cutover_id
    )
    pre_restart_batch, *post_restart_batches = split_into_batches(
        records.filter(~is_before_cutover), "message_id"
    )

    landing_table = create_landing_table(records)
    scorer = ServingScorer(spark, f"{output_dir}/score", registry)
    landing_table.append(records.filter(is_before_cutover))
    query = scorer.start(landing_table.stream(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        registry.add(
            "features", load_stored_model(spark, data_dir, "features"), serve=True
        )
        landing_table.append(pre_restart_batch)
        query.processAllAvailable()
    finally:
        query.stop()
    for batch in post_restart_batches:
        landing_table.append(batch)
    ServingScorer(spark, f"{output_dir}/score", registry).catch_up(
        landing_table.stream()
    )
    return scorer.predictions.read().selectExpr(
        "doc_id as message_id", *CANDLE_KEY, "model_version", "prediction"
    )


def score_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the messages and build a six-hour dashboard with five-minute buckets from the stored predictions."""
    store = _run_price_scorer(spark, data_dir).predictions
    return refresh(
        store.read(),
        minutes=360,
        as_of=CAPTURED_AT,
        board_size=50,
        interval="5m",
        top_size=20,
    )


def stream_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = PREVIOUS_RUN_AT
) -> DataFrame:
    """Archive the topic across a stop, a restart and a run with no new data, and report the offsets consumed."""
    records = read_input(spark, data_dir, "candle_messages")
    is_before_stop = col("broker_ts") < timestamp_literal(stopped_at)
    archiver = Archiver(spark, create_scratch_folder(spark, "archive"))
    replay(
        [
            records.filter(is_before_stop),
            records.filter(~is_before_stop),
            records.limit(0),
        ],
        archiver,
    )
    return archiver.offsets()


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by symbol and candle, keeping the first and dropping retries and later samples."""
    job = MessageDeduplicator(spark, create_scratch_folder(spark, "first-arrivals"))
    replay_messages(spark, data_dir, job)
    return job.firsts.read()


def stream_candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up repeated samples of in-progress one-minute candles into live five-minute candles."""
    job = LiveRollup(spark, create_scratch_folder(spark, "live-rollup"))
    replay_messages(spark, data_dir, job)
    return job.candles.read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming exchange responses into a candle store, and report its coverage per symbol and interval."""
    job = PageIngest(spark, create_scratch_folder(spark, "page-ingest"))
    replay(
        split_into_batches(read_input(spark, data_dir, "kline_pages"), "page_id"), job
    )
    return coverage(job.candles.read())


def stream_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each incoming prediction against its symbol's previous close, and return running accuracy snapshots."""
    job = SnapshotEvaluator(spark, create_scratch_folder(spark, "evaluate"))
    replay_predictions(spark, data_dir, job)
    return job.snapshots.read().drop("written_at")


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy snapshots, evaluating late predictions in event-time order and correcting subsequent results."""
    job = CorrectingEvaluator(spark, create_scratch_folder(spark, "corrections"))
    replay_predictions(spark, data_dir, job)
    return job.snapshots().select(
        *CANDLE_KEY,
        "doc_id",
        "prev_close",
        "hit",
        "late",
        "total",
        "correct",
        "accuracy",
    )


def stream_forward_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each live prediction as a forecast once five more candles have arrived for its symbol."""
    job = ForecastEvaluator(spark, create_scratch_folder(spark, "forecasts"))
    replay_predictions(spark, data_dir, job)
    return job.forecasts.read()


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live prediction accuracy per symbol and overall."""
    job = AccuracyAggregator(spark, create_scratch_folder(spark, "scoreboard"))
    replay_predictions(spark, data_dir, job)
    return job.board.read()


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counts per minute, symbol and label, pre-aggregated for the dashboard panels."""
    job = MinuteCounter(spark, create_scratch_folder(spark, "minute-counts"))
    replay_predictions(spark, data_dir, job)
    return job.counts.read()


def stream_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live label counts per five-minute window. Rows that are ten or more minutes late may be dropped."""
    job = WindowCounter(spark, create_scratch_folder(spark, "window-counts"))
    replay_predictions(spark, data_dir, job)
    return job.result.read()


def stream_latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each symbol's latest prediction and row count."""
    job = LatestPredictionTracker(spark, create_scratch_folder(spark, "latest-board"))
    replay_predictions(spark, data_dir, job)
    return job.result.read()


def stream_dashboard(
    spark: SparkSession, data_dir: str, minutes: int = 60, as_of: datetime = CAPTURED_AT
) -> DataFrame:
    """Build all four dashboard panels from two small streaming aggregates, without scanning the prediction store."""
    output_dir = create_scratch_folder(spark, "live-dashboard")
    counter = MinuteCounter(spark, f"{output_dir}/counts")
    tracker = LatestPredictionTracker(spark, f"{output_dir}/latest")
    replay_predictions(spark, data_dir, counter, tracker)
    return build_live_panels(
        counter.counts.read(), tracker.result.read(), minutes, as_of
    )


def stream_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each micro-batch of predictions as bulk-index files, and read all the files back."""
    job = BulkExporter(spark, create_scratch_folder(spark, "export"))
    replay_predictions(spark, data_dir, job)
    return read_bulk_files(spark, job.outbox)


def live_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the polls through chained publishing, scoring and evaluation streams, and summarize by symbol."""
    pipeline = LivePipeline(
        spark,
        create_scratch_folder(spark, "live"),
        load_stored_model(spark, data_dir, "prices"),
    )
    replay(
        split_into_batches(read_input(spark, data_dir, "kline_polls"), "poll_id"),
        pipeline,
    )
    return pipeline.summary()
