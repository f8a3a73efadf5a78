"""End-to-end tests that chain the CLI commands as a user would run them."""

import shutil
from collections import Counter

import pytest

from tests.building import predictions
from tests.comparing import assert_same_rows, run_sql
from wickline.cli import main
from wickline.models.ensemble import DirectionModel
from wickline.operators.predictions import with_ingest_date
from wickline.plans import dashboard_sql, features_sql, history_sql, streams_sql
from wickline.schemas import PRICES
from wickline.sources import stores, table
from wickline.sources.bulk import read_bulk_files


def run(command: str) -> None:
    main(command.split())


def test_batch_pipeline(spark, small_data, tmp_path):
    run(
        f"crawl --pages {small_data}/kline_pages.parquet --history-dir {tmp_path}/csv --report-dir {tmp_path}/failed"
    )
    run(
        f"train --history-dir {tmp_path}/csv --model-dir {tmp_path}/model --inputs prices --trees 2 --purge"
    )
    model = DirectionModel.load(spark, f"{tmp_path}/model")
    assert (model.features, len(model.trees)) == (PRICES, 2)

    run(
        f"rollup --history {small_data}/candle_history.parquet --out {tmp_path}/rollups"
    )
    run(f"refresh --history {small_data}/candle_history.parquet --home {tmp_path}")
    rollups = stores.ROLLUPS.read(spark, f"{tmp_path}/rollups")
    assert rollups.count() == run_sql(small_data, history_sql.HISTORY_ROLLUP).num_rows
    training = stores.TRAINING_ROWS.read(spark, f"{tmp_path}/training")
    assert_same_rows(training, run_sql(small_data, features_sql.TRAINING_TABLE))


def test_streaming_pipeline_by_stage_and_end_to_end(
    spark, awkward_data, tmp_path, capsys
):
    (tmp_path / "polls").mkdir()
    shutil.copy(f"{awkward_data}/kline_polls.parquet", tmp_path / "polls")
    model_arg = f"--model-dir {tmp_path}/model"
    predictions_arg = f"--predictions {tmp_path}/score/predictions"
    run(f"import-model --data {awkward_data} --inputs prices {model_arg}")
    run(f"publish --polls {tmp_path}/polls --home {tmp_path}/publish")
    run(
        f"score {model_arg} --messages {tmp_path}/publish/topic --home {tmp_path}/score"
    )
    run(f"evaluate {predictions_arg} --home {tmp_path}/evaluate")
    run(f"export {predictions_arg} --home {tmp_path}/export")
    run(f"live --polls {tmp_path}/polls {model_arg} --home {tmp_path}/live")

    expected = run_sql(awkward_data, streams_sql.LIVE_END_TO_END).to_pandas()
    assert (
        read_bulk_files(spark, f"{tmp_path}/export/outbox").count()
        == expected["messages"].sum()
    )
    for home in ("evaluate", "live/evaluate"):
        latest = (
            stores.SNAPSHOTS.read(spark, f"{tmp_path}/{home}/snapshots")
            .orderBy("total", ascending=False)
            .first()
        )
        assert (latest.total, latest.correct) == (
            expected["total"].sum(),
            expected["correct"].sum(),
        )

    run(f"score {model_arg} --messages {tmp_path}/publish/topic")
    assert "only showing top 20 rows" in capsys.readouterr().out
    run(f"dashboard {predictions_arg} --as-of 2025-06-30T12:00")
    assert "top_symbols" in capsys.readouterr().out


def test_consumer_started_before_producer_gets_each_row_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MAX_COMMITS", 2)
    export_command = (
        f"export --predictions {tmp_path}/predictions --home {tmp_path}/export"
    )
    run(export_command)
    store = stores.PREDICTIONS.at(spark, f"{tmp_path}/predictions")
    for millis in range(3):
        store.append(with_ingest_date(predictions(spark, [("A", millis, 1, "UP")])))
    run(export_command)
    assert_same_rows(
        read_bulk_files(spark, f"{tmp_path}/export/outbox").select("timestamp_ms"),
        [(0,), (1,), (2,)],
    )


def test_dashboard_reads_plain_parquet(spark, small_data, tmp_path):
    run(
        f"dashboard --predictions {small_data}/predictions.parquet --as-of 2025-06-30T14:00+02:00 --out {tmp_path}/out"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(small_data, dashboard_sql.DASHBOARD_REFRESH),
    )


def test_dashboard_prints_requested_panel_sizes_without_truncation(
    spark, medium_data, capsys
):
    command = f"dashboard --predictions {medium_data}/predictions.parquet --as-of 2025-06-30T12:00 --minutes 1440"
    run(f"{command} --bucket 2s --top 3 --latest 2")
    row_counts = Counter(
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    )
    assert row_counts["timeseries"] > 500 and (
        row_counts["top_symbols"],
        row_counts["latest"],
    ) == (3, 2)
    for option in ("--bucket 0m", "--top 0", "--latest 0"):
        with pytest.raises(ValueError):
            run(f"{command} {option}")


def test_promote_backtest_and_export_accuracy(spark, small_data, tmp_path):
    (tmp_path / "messages").mkdir()
    shutil.copy(f"{small_data}/candle_messages.parquet", tmp_path / "messages")
    model_arg = f"--model-dir {tmp_path}/model"
    run(f"import-model --data {small_data} {model_arg}")
    run(
        f"backtest --history {small_data}/candle_history.parquet {model_arg} --out {tmp_path}/backtest"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/backtest"),
        run_sql(small_data, features_sql.SIGNAL_BACKTEST),
    )
    run(f"promote {model_arg} --registry {tmp_path}/registry")
    run(
        f"score --registry {tmp_path}/registry --messages {tmp_path}/messages --plain --home {tmp_path} --retain 5"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/predictions")
        .select("model_version")
        .distinct(),
        [(1,)],
    )
    run(f"export-accuracy --predictions {tmp_path}/predictions --out {tmp_path}/outbox")
    assert not read_bulk_files(spark, f"{tmp_path}/outbox").isEmpty()


def test_queries_run_by_name(spark, small_data, tmp_path):
    run(f"query dashboard.top_symbols --data {small_data} --out {tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(small_data, dashboard_sql.TOP_SYMBOLS),
    )
    with pytest.raises(SystemExit, match="no query"):
        run(f"query dashboard.nothing --data {small_data}")
