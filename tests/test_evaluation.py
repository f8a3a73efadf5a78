"""Tests for prediction evaluation against hand-calculated results."""

from datetime import datetime, timezone

import pytest

from tests.building import predictions
from tests.comparing import assert_same_rows, records
from wickline.functions.times import DAY_MS
from wickline.jobs.accuracy import poll_once, rebuild_snapshots
from wickline.operators.evaluation import (
    evaluate_backward,
    evaluate_forward,
    extract_observations,
    aggregate_accuracy,
)
from wickline.sources import stores

SERIES = [
    (100, "UP"),
    (101, "UP"),
    (99, "DOWN"),
    (99, "UP"),
    (102, "UNKNOWN"),
    (0, "UP"),
    (101, "DOWN"),
]
EXPECTED_RUNNING_ACCURACY = [
    (True, 1, 1),
    (True, 2, 2),
    (False, 3, 2),
    (False, 4, 2),
    (True, 5, 3),
]
DOCUMENTS = [
    ("A", step * DAY_MS // 2, close, label)
    for step, (close, label) in enumerate(SERIES, 1)
]


@pytest.fixture
def replayed(spark):
    return predictions(spark, DOCUMENTS * 2)


def test_backward_and_forward_evaluation_give_different_accuracy(replayed):
    observations_df = extract_observations(replayed)
    assert_same_rows(
        aggregate_accuracy(evaluate_backward(observations_df)), [(5, 3, 0.6)]
    )
    assert_same_rows(
        aggregate_accuracy(evaluate_forward(observations_df, horizon=1)), [(5, 2, 0.4)]
    )


def test_rebuild_overwrites_existing_snapshots(spark, replayed, tmp_path):
    table = stores.RUNNING_ACCURACY.at(spark, str(tmp_path))
    for _ in range(2):
        rebuild_snapshots(replayed, table)
    assert_same_rows(
        table.read().select("hit", "total", "correct"), EXPECTED_RUNNING_ACCURACY
    )


def test_each_poll_appends_timestamped_snapshots(spark, tmp_path):
    snapshots = stores.SNAPSHOTS.at(spark, str(tmp_path / "new"))
    started_at = datetime.now(timezone.utc)
    assert poll_once(predictions(spark, DOCUMENTS), snapshots) == 5
    assert poll_once(predictions(spark, DOCUMENTS), snapshots, size=3) == 1
    assert_same_rows(
        snapshots.read().select("hit", "total", "correct"),
        [*EXPECTED_RUNNING_ACCURACY, (True, 1, 1)],
    )
    assert all(
        started_at <= row["written_at"] <= datetime.now(timezone.utc)
        for row in records(snapshots.read())
    )
