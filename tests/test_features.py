"""Tests for features, labels and splits against hand-calculated results."""

import pytest

from tests.building import candles
from tests.comparing import assert_same_rows
from wickline.functions.times import DAY_MS, MINUTE_MS
from wickline.operators.features import label_balance, training_rows, with_features
from wickline.schemas import FEATURES

RISING = [100.0 + step for step in range(30)]
FALLING = [50.0 - step for step in range(30)]


@pytest.mark.parametrize("step_ms", [MINUTE_MS, DAY_MS // 7, 3 * DAY_MS])
def test_training_rows_for_rising_and_falling_series(spark, step_ms):
    rows = (
        training_rows(candles(spark, step_ms, A=RISING, B=FALLING))
        .orderBy("symbol", "timestamp_ms")
        .collect()
    )
    assert [(row.symbol, row.target) for row in rows] == [("A", 1)] * 6 + [("B", 0)] * 6
    assert [rows[0][name] for name in FEATURES] == pytest.approx(
        [0.008475, 117, 109.5, 0.000235], abs=1e-6
    )
    assert [rows[6][name] for name in FEATURES] == pytest.approx(
        [-0.03125, 33, 40.5, 0.002303], abs=1e-6
    )


def test_constant_series_has_exactly_zero_returns_and_volatility(spark):
    last_row = (
        with_features(candles(spark, A=[0.1] * 11))
        .orderBy("timestamp_ms")
        .collect()[-1]
    )
    assert (last_row.returns, last_row.volatility, last_row.ma_20) == (0, 0, None)


def test_null_or_zero_close_only_affects_window_frames_containing_it(spark):
    candles_df = candles(spark, A=[None, *RISING], B=[0.0, *RISING])
    counts_df = (
        with_features(candles_df)
        .groupBy("symbol")
        .agg(dict.fromkeys(FEATURES, "count"))
    )
    actual_df = counts_df.select("symbol", *[f"count({name})" for name in FEATURES])
    assert_same_rows(actual_df, [("A", 29, 26, 11, 20), ("B", 29, 27, 12, 20)])


def test_features_have_no_leakage_from_future_candles_or_other_symbols(spark):
    extended_df = with_features(candles(spark, A=RISING + FALLING, B=FALLING))
    baseline_df = with_features(candles(spark, A=RISING))
    assert_same_rows(
        extended_df.filter(f"symbol = 'A' and timestamp_ms < {30 * MINUTE_MS}"),
        baseline_df,
    )


def test_label_balance(spark):
    assert_same_rows(
        label_balance(
            candles(spark, up=RISING, flat=[1.0] * 27, short=RISING[:24], tiny=[1.0])
        ),
        [
            ("up", 30, 11, 6, 6, 0, 0, 1.0),
            ("flat", 27, 8, 3, 0, 3, 0, 1.0),
            ("short", 24, 5, 0, 0, 0, 0, None),
            ("tiny", 1, 0, 0, 0, 0, 0, None),
        ],
    )
