"""Tests that approximate queries stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from tests.building import predictions
from tests.comparing import records, run_sql
from wickline.functions.times import DAY_MS, HOUR_MS
from wickline.operators.estimates import estimate_daily_top_symbols
from wickline.plans import estimates, features_sql
from wickline.plans.common_sql import MESSAGE_CTES, bucket, epoch_millis, utc_date


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, sql: str) -> dict[tuple, object]:
    """Run the SQL query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in records(run_sql(data_dir, sql))]
    return {row[:-1]: row[-1] for row in rows}


def assert_percentile(estimate: float, sorted_values: list, percent: int) -> None:
    size = len(sorted_values)
    min_rank = max(math.floor((percent / 100 - 0.005) * size), 1)
    max_rank = min(math.ceil((percent / 100 + 0.005) * size) + 1, size)
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


def test_feature_quantiles(spark, data):
    values = query_exact_values(
        data,
        f"""SELECT symbol, name, list(value ORDER BY value)
        FROM ({features_sql.ROLLING_FEATURES}) UNPIVOT (value FOR name IN (returns, volatility)) GROUP BY ALL""",
    )
    rows = estimates.approx_feature_quantiles(spark, data).collect()
    assert len(rows) == 5 * len(values)
    for row in rows:
        assert row.value_count == len(values[row.symbol, row.feature])
        assert_percentile(row.estimate, values[row.symbol, row.feature], row.percent)


def test_split_cutoff(spark, data):
    times = run_sql(data, features_sql.TRAINING_TABLE)["timestamp_ms"].to_pylist()
    (row,) = estimates.approx_split_cutoff(spark, data).collect()
    assert row.cutoff_ms in (times or [None])
    assert sum(time < row.cutoff_ms for time in times) <= 0.801 * len(times) + 1
    assert (
        sum(time <= row.cutoff_ms for time in times)
        == row.train_rows
        >= 0.799 * len(times) - 1
    )
    assert row.total_rows == row.train_rows + row.test_rows == len(times)


def test_top_symbols(spark, data):
    symbols_by_day = query_exact_values(
        data,
        f"""SELECT {utc_date(epoch_millis("ingest_ts"))}, list(symbol) FROM predictions
        WHERE symbol IS NOT NULL AND ingest_ts IS NOT NULL GROUP BY ALL""",
    )
    rows = estimates.approx_top_symbols(spark, data).orderBy("row_no").collect()
    assert {(row.ingest_date,) for row in rows} == set(symbols_by_day)
    for (day,), symbols in symbols_by_day.items():
        counts, tolerance = Counter(symbols), 0.001 * len(symbols)
        top_rows = [row for row in rows if row.ingest_date == day]
        assert [row.row_no for row in top_rows] == list(
            range(1, min(len(counts), 10) + 1)
        )
        assert top_rows == sorted(top_rows, key=lambda row: (-row.estimate, row.symbol))
        assert all(
            row.day_rows == len(symbols)
            and abs(row.estimate - counts[row.symbol]) <= tolerance
            for row in top_rows
        )
        min_top_count = min(counts.pop(row.symbol) for row in top_rows)
        assert max(counts.values(), default=0) <= min_top_count + 2 * tolerance


def test_top_symbols_uses_exact_counts_for_days_with_few_heavy_hitters(spark):
    symbols = ["hot"] * 300 + [f"S{i:03}" for i in range(600)]
    top_df = estimate_daily_top_symbols(
        predictions(spark, [(symbol, 0, 1, "UP") for symbol in symbols]),
        size=3,
        tracked=20,
    )
    assert [
        (row.symbol, row.estimate) for row in top_df.orderBy("row_no").collect()
    ] == [
        ("hot", 300),
        ("S000", 1),
        ("S001", 1),
    ]


def test_active_symbols(spark, data):
    expected = {}
    for width, width_ms in (("1h", HOUR_MS), ("1d", DAY_MS)):
        expected |= query_exact_values(
            data,
            f"""SELECT '{width}', {bucket(epoch_millis("ingest_ts"), width_ms)},
                       [count(*), count(DISTINCT symbol), count(DISTINCT (symbol, timestamp_ms))]
            FROM predictions WHERE symbol IS NOT NULL AND timestamp_ms IS NOT NULL AND ingest_ts IS NOT NULL
            GROUP BY ALL""",
        )
    rows = estimates.approx_active_symbols(spark, data).collect()
    assert len(rows) == len(expected)
    for row in rows:
        row_count, symbol_count, candle_count = expected[
            row.bucket_width, row.bucket_ms
        ]
        assert row.row_count == row_count
        assert (row.symbols, row.candles) == pytest.approx(
            (symbol_count, candle_count), rel=0.05
        )


def test_delivery_lag(spark, data):
    lags_by_hour = query_exact_values(
        data,
        f"""WITH {MESSAGE_CTES}
        SELECT {bucket(epoch_millis("broker_ts"), HOUR_MS)},
               list_sort(list({epoch_millis("broker_ts")} - {epoch_millis("ingest_ts")}))
        FROM messages WHERE ingest_ts IS NOT NULL GROUP BY ALL""",
    )
    rows = estimates.approx_delivery_lag(spark, data).collect()
    assert len(rows) == 3 * len(lags_by_hour)
    for row in rows:
        sorted_lags = lags_by_hour[(row.hour_ms,)]
        assert (row.messages, row.max_lag_ms) == (len(sorted_lags), sorted_lags[-1])
        assert_percentile(row.lag_ms, sorted_lags, row.percent)
