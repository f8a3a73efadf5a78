"""Streaming jobs produce the same tables regardless of how their input is batched or when they crash."""

import json
import logging
import math
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward_market import datetime_from_millis
from tests.building import predictions, make_threshold_model, make_topic_records
from tests.comparing import assert_matches_sql, assert_same_rows, records, run_sql
from wickline.functions.times import MINUTE_MS, epoch_micros
from wickline.jobs.accuracy import rebuild_snapshots
from wickline.models.registry import ModelRegistry
from wickline.plans import streams, streams_sql
from wickline.plans.features import load_stored_model
from wickline.schemas import CANDLE_KEY, FEATURES, KLINE_POLLS_SCHEMA, PRICES
from wickline.session import get_shuffle_partitions
from wickline.sources import stores
from wickline.sources.inputs import read_input
from wickline.sources.kafka import from_kafka_records
from wickline.sources.scratch import create_local_df
from wickline.sources.table import TableSpec, Table
from wickline.streaming.dashboard import WindowCounter
from wickline.streaming.evaluation import CorrectingEvaluator, SnapshotEvaluator
from wickline.streaming.ingest import Archiver, Publisher
from wickline.streaming.live import LivePipeline
from wickline.streaming.replay import split_into_batches, replay
from wickline.streaming.scoring import FeatureScorer, PriceScorer, ServingScorer

PRICE_MODEL = make_threshold_model(PRICES, "close", 10.0)
MESSAGE = {
    "symbol": "A",
    "timestamp_ms": 1,
    "open": 1,
    "high": 1,
    "low": 1,
    "close": 1,
    "volume": 1,
}


def read_job_features(job):
    return job.predictions.read().select(
        col("doc_id").alias("message_id"), *CANDLE_KEY, *FEATURES, "prediction"
    )


def in_order(batches):
    return batches


def with_replayed_batches(batches):
    return [batches[0], batches[1], batches[0], batches[2].unionByName(batches[1])]


def in_reverse_order(batches):
    return batches[::-1]


class CrashingJobRunner:
    """Runs a job, injecting a crash after each write in its second batch and restarting with a new instance."""

    def __init__(self, make_job):
        self.make_job = make_job
        self.crashed_after = set()

    def catch_up(self, stream):
        while True:
            job = self.make_job()
            for table in [
                *vars(job).values(),
                getattr(getattr(job, "memory", None), "table", None),
            ]:
                if isinstance(table, Table):
                    table._write = self._then_crash(table, table._write)
            try:
                return job.catch_up(stream)
            except StreamingQueryException as error:
                assert "planned crash" in str(error)

    def _then_crash(self, table, write):
        def crashing_write(df, kind, tag):
            written = write(df, kind, tag)
            if tag.endswith("_1") and table.path not in self.crashed_after:
                self.crashed_after.add(table.path)
                raise RuntimeError("planned crash")
            return written

        return crashing_write


def test_batch_log_totals_match_label_counts(spark, small_data):
    log = records(streams.stream_batch_log(spark, small_data))
    label_counts = Counter(
        run_sql(small_data, streams_sql.STREAM_SCORE)["prediction"].to_pylist()
    )
    assert {
        label: sum(entry[f"{label.lower()}_count"] for entry in log)
        for label in label_counts
    } == label_counts
    assert sum(entry["rows_written"] for entry in log) == label_counts.total()


def test_price_scorer_labels_valid_and_malformed_messages(spark, tmp_path, caplog):
    # Synthetic malformed messages.
    overrides = [
        {"close": 10},
        {"volume": None},
        {"low": math.nan, "high": math.inf},
        {"low": -math.inf},
        {"open": "1"},
    ]
    input_df = make_topic_records(
        spark, [*[MESSAGE | override for override in overrides], b"not json"]
    )
    scorer = PriceScorer(spark, str(tmp_path), PRICE_MODEL)
    with caplog.at_level(logging.INFO, "wickline"):
        replay([input_df, input_df.limit(0)], scorer)
    labels = [
        row.prediction for row in scorer.predictions.read().orderBy("doc_id").collect()
    ]
    assert labels == ["UP", "DOWN", "UNKNOWN", "ERROR", "UNKNOWN", "UNKNOWN"]
    assert_same_rows(
        scorer.batch_log.read().drop("duration_ms"), [(0, 6, 1, 1, 1, 1, 3, 1, 6)]
    )
    assert "batch 0 wrote 6 rows" in caplog.text


def test_empty_batch_is_skipped(spark, tmp_path):
    empty_df = make_topic_records(spark, [])
    empty_df.write.parquet(str(tmp_path / "topic"))
    scorer = PriceScorer(spark, str(tmp_path / "job"), PRICE_MODEL)
    scorer.catch_up(
        spark.readStream.schema(empty_df.schema).parquet(str(tmp_path / "topic"))
    )
    assert (tmp_path / "job/checkpoint/commits/0").exists()
    assert not scorer.predictions.exists() and not scorer.batch_log.exists()


def test_console_output_shows_twenty_untruncated_rows(spark, tmp_path, capsys):
    symbol = "LONG" * 20
    scorer = PriceScorer(spark, str(tmp_path), PRICE_MODEL, to_console=True)
    replay([make_topic_records(spark, [MESSAGE | {"symbol": symbol}] * 25)], scorer)
    assert capsys.readouterr().out.count(symbol) == 20
    assert not scorer.predictions.exists()


def test_scorer_rejects_missing_model_or_mismatched_inputs(spark, tmp_path):
    job_dir = str(tmp_path / "job")
    model_dir = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        FeatureScorer.from_saved(spark, job_dir, model_dir)
    PRICE_MODEL.save(spark, model_dir)
    with pytest.raises(ValueError, match="the model takes open, high, low, close"):
        FeatureScorer.from_saved(spark, job_dir, model_dir)


def test_archiver_is_idempotent_on_batch_replay(spark, tmp_path):
    archiver = Archiver(spark, str(tmp_path))

    class LostCommitRunner:
        def catch_up(self, stream):
            archiver.catch_up(stream)
            for marker in (tmp_path / "checkpoint/commits").iterdir():
                marker.unlink()
            archiver.catch_up(stream)

    replay([make_topic_records(spark, [MESSAGE, MESSAGE, None])], LostCommitRunner())
    assert (tmp_path / "checkpoint/commits/0").exists()
    assert_same_rows(archiver.offsets(), [(1, 0, 3, 2, 0, 2)])


def test_publisher_deduplicates_polls_across_batches(spark, awkward_data, tmp_path):
    polls = read_input(spark, awkward_data, "kline_polls")
    publisher = Publisher(spark, str(tmp_path))
    replay([polls.filter("poll_id <= 300"), polls], publisher)
    processed_ids = (
        publisher.topic.read()
        .select("message_id")
        .union(publisher.failures.read().select("poll_id"))
    )
    assert_same_rows(processed_ids, polls.select("poll_id").distinct())


def test_out_of_order_polls_are_reported_as_failures(spark, awkward_data, tmp_path):
    polls = read_input(spark, awkward_data, "kline_polls")
    publisher = Publisher(spark, str(tmp_path))
    replay([polls.filter("poll_id > 300"), polls.filter("poll_id <= 400")], publisher)
    assert_same_rows(
        publisher.failures.read().filter("poll_id <= 300").select("poll_id"),
        polls.filter("poll_id <= 300").select("poll_id").distinct(),
    )
    assert (
        publisher.failures.read()
        .filter("fault = 'landed late'")
        .agg(F.max("poll_id"))
        .first()[0]
        <= 300
    )


def test_batch_writes_state_only_for_updated_symbol(spark, tmp_path):
    df = predictions(
        spark, [*((f"S{i}", 1, 1, "UP") for i in range(200)), ("S7", 2, 2, "UP")]
    )
    job = SnapshotEvaluator(spark, str(tmp_path))
    replay(
        [df.filter("timestamp_ms = 1"), df.filter("timestamp_ms = 2 or symbol = 'S8'")],
        job,
    )
    assert [row.symbol for row in job.memory.table.last_write().collect()] == ["S7"]
    assert job.memory.table.read().count() == 200


def test_in_order_candles_are_accepted_across_partitions_with_unequal_offsets(
    spark, tmp_path
):
    messages = [
        json.dumps(MESSAGE | {"timestamp_ms": 1 + i, "close": 1 + i}).encode()
        for i in range(22)
    ]
    kafka_rows = [
        (i % 2, i // 2 + 5_000 * (i % 2), datetime_from_millis(i), message)
        for i, message in enumerate(messages)
    ]
    topic_df = create_local_df(
        spark,
        kafka_rows,
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    scorer = FeatureScorer(
        spark, str(tmp_path / "score"), make_threshold_model(FEATURES, "returns", 0.0)
    )
    replay([from_kafka_records(topic_df)], scorer)
    evaluator = SnapshotEvaluator(spark, str(tmp_path / "evaluate"))
    evaluator.catch_up(scorer.predictions.stream())
    assert_same_rows(
        scorer.predictions.read().groupBy("prediction").count(),
        [("UNKNOWN", 19), ("UP", 3)],
    )
    assert_same_rows(
        evaluator.snapshots.read().select("timestamp_ms", "total"),
        [(n + 1, n) for n in range(1, 22)],
    )


def test_late_prediction_retracts_only_subsequent_snapshots(spark, tmp_path):
    arrivals = [
        ("A", 1, 1),
        ("B", 1, 1),
        ("A", 2, 2),
        ("A", 5, 3),
        ("B", 6, 2),
        ("C", 9, 1),
        ("A", 4, 9),
        ("B", 7, 3),
    ]
    df = predictions(spark, [(*arrival, "UP") for arrival in arrivals])
    job = CorrectingEvaluator(spark, str(tmp_path / "job"))
    expected_table = stores.RUNNING_ACCURACY.at(spark, str(tmp_path))
    batch_end_ids = iter([5, 6, 8])

    class BatchVerifyingRunner:
        def catch_up(self, stream):
            job.catch_up(stream)
            rebuild_snapshots(
                df.filter(col("doc_id") <= next(batch_end_ids)), expected_table
            )
            assert_same_rows(
                job.snapshots().select(expected_table.schema.names),
                expected_table.read(),
            )

    replay(
        [df.filter(f"doc_id {condition}") for condition in ("<= 5", "= 6", "> 6")],
        BatchVerifyingRunner(),
    )
    assert_same_rows(
        job.retractions.read(),
        [(2, "A", 5, 2.0, True, 2, 2, 1.0), (2, "B", 6, 1.0, True, 3, 3, 1.0)],
    )
    assert_same_rows(job.snapshots().filter("late").select(*CANDLE_KEY), [("A", 4)])


def test_model_promotion_between_crash_and_replay_preserves_existing_labels(
    spark, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.add("strict", PRICE_MODEL, serve=True)

    def restart():
        if (
            any(path.endswith("predictions") for path in runner.crashed_after)
            and registry.serving_version() == 1
        ):
            registry.add(
                "lenient", make_threshold_model(PRICES, "close", 0.0), serve=True
            )
        return ServingScorer(spark, str(tmp_path / "job"), registry)

    runner = CrashingJobRunner(restart)
    topic_df = make_topic_records(spark, [MESSAGE] * 3)
    replay(
        [topic_df.filter(col("message_id") == message_id) for message_id in range(3)],
        runner,
    )
    stored_df = (
        restart().predictions.read().select("doc_id", "model_version", "prediction")
    )
    assert_same_rows(stored_df, [(0, 1, "DOWN"), (1, 1, "DOWN"), (2, 2, "UP")])
    assert_same_rows(
        restart().batch_log.read().select("batch_id", "up_count"),
        [(0, 0), (1, 0), (2, 1)],
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_window_counts_drop_only_late_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    min_counts = Counter()
    max_counts = Counter()
    max_event_ms = -math.inf
    for row in records(
        run_sql(
            data_dir, "FROM predictions WHERE ingest_ts IS NOT NULL ORDER BY doc_id"
        )
    ):
        event_ms = epoch_micros(row["ingest_ts"]) / 1_000
        if row["prediction"] is not None:
            group_key = (
                int(event_ms // (5 * MINUTE_MS)) * 5 * MINUTE_MS,
                row["prediction"],
            )
            max_counts[group_key] += 1
            min_counts[group_key] += event_ms > max_event_ms - 10 * MINUTE_MS
        max_event_ms = max(max_event_ms, event_ms)
    counts = Counter(
        {
            row[:2]: row.row_count
            for row in streams.stream_windowed_counts(spark, data_dir).collect()
        }
    )
    assert min_counts <= counts <= max_counts


def test_window_counter_evicts_closed_windows_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"changed {setting}")
    )
    minutes = [[1], [60], [61], [2, 55]]
    job = WindowCounter(spark, str(tmp_path))
    replay(
        [
            predictions(spark, [("A", minute * MINUTE_MS, 1, "UP") for minute in batch])
            for batch in minutes
        ],
        job,
    )
    assert_same_rows(
        job.result.read(),
        [(0, "UP", 1), (55 * MINUTE_MS, "UP", 1), (60 * MINUTE_MS, "UP", 2)],
    )
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == job.state_partitions
        < get_shuffle_partitions(spark)
    )


def test_live_pipeline_stages_run_concurrently_and_stop_together(
    spark, awkward_data, tmp_path
):
    polls_table = TableSpec(KLINE_POLLS_SCHEMA).at(spark, str(tmp_path / "polls"))
    pipeline = LivePipeline(
        spark, str(tmp_path / "live"), load_stored_model(spark, awkward_data, "prices")
    )
    with pipeline.running(polls_table.stream(), every="200 milliseconds") as queries:
        for batch_df in split_into_batches(
            read_input(spark, awkward_data, "kline_polls"), "poll_id", 3
        ):
            polls_table.append(batch_df)
            queries[0].processAllAvailable()
        for query in queries:
            query.processAllAvailable()
    assert not any(query.isActive for query in queries)
    assert_matches_sql(pipeline.summary(), awkward_data, streams_sql.LIVE_END_TO_END)
