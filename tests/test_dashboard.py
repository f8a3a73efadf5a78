"""Tests for the dashboard panels, checked against hand-computed results."""

import json
import math

import pytest
from pyspark.sql.functions import lit

from tests.awkward_market import datetime_from_millis
from tests.building import predictions
from tests.comparing import assert_same_rows, records, run_sql
from wickline.functions.times import MINUTE_MS
from wickline.operators import dashboard
from wickline.plans import dashboard_sql
from wickline.plans.dashboard import dashboard_responses

NOW = datetime_from_millis(15 * MINUTE_MS)


@pytest.fixture
def store(spark):
    """Return predictions that include a row just before the 15-minute lookback window and one on each boundary."""
    rows = [
        ("A", -1, "UP"),
        ("A", 0, "UP"),
        ("A", 30, "DOWN"),
        ("B", 130, "UP"),
        ("B", 170, "UP"),
        ("C", 900, "?"),
    ]
    return predictions(
        spark,
        [(symbol, second * 1_000, second, label) for symbol, second, label in rows],
    )


def test_lookback_bounds_are_inclusive(store):
    assert_same_rows(
        dashboard.label_counts(store, 15, NOW),
        [("UP", 3, 1), ("?", 1, 2), ("DOWN", 1, 3)],
    )
    assert_same_rows(
        dashboard.top_symbols(store, 15, 2, NOW), [("A", 2, 1), ("B", 2, 2)]
    )


def test_series_is_zero_filled_only_for_observed_buckets(store):
    series = dashboard.build_label_timeseries(store, 15, "1m", NOW)
    assert_same_rows(
        series,
        [
            (0, "DOWN", 1),
            (0, "UP", 1),
            (2 * MINUTE_MS, "UP", 2),
            (15 * MINUTE_MS, "?", 1),
        ],
    )
    dense = (
        dashboard.zero_fill_series(series).orderBy("bucket_no", "label_no").collect()
    )
    assert [row.row_count for row in dense] == [0, 1, 1, 0, 0, 2, 1, 0, 0]


def test_bucket_interval_is_configurable(store):
    series = dashboard.build_label_timeseries(store, 15, "10m", NOW)
    assert_same_rows(series, [(0, "DOWN", 1), (0, "UP", 3), (10 * MINUTE_MS, "?", 1)])


def test_keeps_top_five_labels_and_breaks_ties_by_ascending_label(spark):
    df = predictions(
        spark,
        [
            ("A", 0, 1, label)
            for label in ["z", "z", "e", "d", "c", "b", "", None, None, None]
        ],
    )
    expected = [("z", 2), ("", 1), ("b", 1), ("c", 1), ("d", 1)]
    assert_same_rows(dashboard.label_counts(df, 15, NOW).drop("row_no"), expected)
    assert_same_rows(
        dashboard.build_label_timeseries(df, 15, "1m", NOW).drop("bucket_ms"), expected
    )


def test_latest_board_excludes_infrequent_symbol_regardless_of_recency(store):
    board = dashboard.latest_board(store, size=2).select(
        "row_no", "symbol", "row_count", "close"
    )
    assert_same_rows(board, [(1, "B", 2, 170.0), (2, "A", 3, 30.0)])


def test_lookback_ends_at_current_time_by_default(store):
    assert dashboard.label_counts(store).isEmpty()


@pytest.mark.parametrize("minutes", [0, 1441])
@pytest.mark.parametrize("panel", [dashboard.label_counts, dashboard.refresh])
def test_rejects_out_of_range_lookback(store, panel, minutes):
    with pytest.raises(ValueError, match="1 to 1440"):
        panel(store, minutes, NOW)


@pytest.mark.parametrize("interval", ["0m", "often", "1ms"])
def test_rejects_invalid_or_too_small_bucket_interval(store, interval):
    with pytest.raises(ValueError):
        dashboard.build_label_timeseries(store, 60, interval, NOW)


def test_response_bodies(store):
    def collect_bodies(df):
        panels = dashboard.refresh(df, 15, NOW, board_size=1)
        return {
            row.panel: json.loads(row.body)
            for row in dashboard.build_response_bodies(panels).collect()
        }

    latest = {
        "@timestamp": "1970-01-01T00:00:30.000000Z",
        "symbol": "A",
        "exchange": "east",
        "prediction": "DOWN",
    }
    assert collect_bodies(store.withColumn("low", lit(math.nan))) == {
        "counts": {"UP": 3, "?": 1, "DOWN": 1},
        "timeseries": {
            "?": [[900_000, 1]],
            "DOWN": [[0, 1]],
            "UP": [[0, 1], [120_000, 2]],
        },
        "top_symbols": [
            {"symbol": "A", "count": 2},
            {"symbol": "B", "count": 2},
            {"symbol": "C", "count": 1},
        ],
        "latest": [
            latest | {"open": 30, "high": 30, "low": None, "close": 30, "volume": 1}
        ],
    }
    assert collect_bodies(store.limit(0)) == {
        "counts": {},
        "timeseries": {},
        "top_symbols": [],
        "latest": [],
    }


def test_response_bodies_match_reference_sql_on_captured_data(spark, medium_data):
    bodies = {
        row.panel: json.loads(row.body)
        for row in dashboard_responses(spark, medium_data).collect()
    }
    series = records(run_sql(medium_data, dashboard_sql.SERIES_BY_LABEL))
    top_symbols_sql = f"SELECT symbol, row_count AS count FROM ({dashboard_sql.TOP_SYMBOLS}) ORDER BY row_no"
    assert bodies["timeseries"] == {
        row["prediction"]: [[*point.values()] for point in row["points"]]
        for row in series
    }
    assert bodies["top_symbols"] == records(run_sql(medium_data, top_symbols_sql))
