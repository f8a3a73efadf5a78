"""Tests that day-partitioned operators match a plain Python loop over each symbol's full series."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit

from tests.comparing import assert_same_rows
from wickline.functions.times import DAY_MS
from wickline.operators.keys import (
    MAX_TOP_ROWS,
    deduplicate_by_max,
    deduplicate_by_min,
    top_rows,
    semi_join,
    anti_join,
)
from wickline.operators.lookups import (
    MAX_FILTER_SYMBOLS,
    MAX_TIME_SPANS,
    join_lookup_by_symbol,
    get_open_ended_spans,
    get_covering_spans,
    build_span_filter,
)
from wickline.operators.ordering import number_rows
from wickline.operators.series import (
    drop_out_of_order,
    get_latest_rows,
    apply_series_window,
    with_running_sums,
)
from wickline.sources.scratch import create_local_df

SCHEMA = "symbol string, timestamp_ms bigint, amount bigint"


def generate_skewed_rows() -> list[tuple[str, int, int]]:
    """Generate empty, sparse and dense days before and after the epoch, plus the min and max bigint timestamps."""
    rng = random.Random(3)
    rows = [("hot", -(2**63), 1), ("hot", 2**63 - 1, 2), ("lonely", 5, 3)]
    for symbol, end_day in (("hot", 60), ("", 8)):
        for day in range(-3, end_day):
            offsets_ms = rng.sample(
                range(DAY_MS), rng.choice([0, 0, 1, 2, 5, 19, 20, 38, 39, 70])
            )
            rows += [
                (symbol, day * DAY_MS + offset_ms, rng.randint(0, 99))
                for offset_ms in offsets_ms
            ]
    return sorted(rows)


ROWS = generate_skewed_rows()
SERIES = [list(series) for _, series in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, random.Random(0).sample(ROWS, len(ROWS)), SCHEMA)


@pytest.mark.parametrize(("preceding", "following"), [(1, 0), (19, 0), (0, 5), (3, 4)])
def test_window_frames_cross_day_boundaries(rows, preceding, following):
    def add_frame_values(df, window):
        return df.withColumn(
            "frame",
            collect_list("amount").over(window.rowsBetween(-preceding, following)),
        )

    expected = [
        (
            *row,
            [
                frame_row[2]
                for frame_row in series[max(i - preceding, 0) : i + following + 1]
            ],
        )
        for series in SERIES
        for i, row in enumerate(series)
    ]
    assert_same_rows(
        apply_series_window(rows, add_frame_values, preceding, following), expected
    )


def test_running_sums_cross_day_boundaries(rows):
    expected = [
        (*row, row_no, total)
        for series in SERIES
        for row_no, (row, total) in enumerate(
            zip(series, accumulate(row[2] for row in series), strict=True), 1
        )
    ]
    assert_same_rows(
        with_running_sums(rows, place=lit(1), total=col("amount")), expected
    )


def test_get_latest_rows_per_symbol(rows):
    assert_same_rows(
        get_latest_rows(rows, 3), [row for series in SERIES for row in series[-3:]]
    )


def test_drop_out_of_order_removes_late_and_duplicate_rows(spark):
    rng = random.Random(5)
    delayed_rows = sorted(
        ROWS * 2,
        key=lambda row: row[1] + rng.choice([0, 0, 0, DAY_MS // 5, 3 * DAY_MS]),
    )
    arrivals = [
        (symbol, time, arrival_index)
        for arrival_index, (symbol, time, _) in enumerate(delayed_rows)
    ]
    high_watermarks, expected = {}, []
    for symbol, time, arrival_index in arrivals:
        if symbol not in high_watermarks or time > high_watermarks[symbol]:
            high_watermarks[symbol] = time
            expected.append((symbol, time, arrival_index))
    assert len(expected) < len(ROWS)
    assert_same_rows(
        drop_out_of_order(create_local_df(spark, arrivals, SCHEMA), "amount"), expected
    )


def test_row_numbers_and_running_sums_continue_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0], row[1]))
    totals = accumulate(row[2] for row in sorted_rows)
    order_by = [desc("amount"), "symbol", "timestamp_ms"]
    numbered = number_rows(
        create_local_df(session, ROWS, SCHEMA), order_by, total=col("amount")
    )
    assert len(numbered.rows.inputFiles()) > 1
    assert numbered.size == len(ROWS)
    assert_same_rows(
        numbered.rows,
        [(*row, row_no, next(totals)) for row_no, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, rows, max_broadcast_bytes
):
    lookup_df = create_local_df(
        spark, [("hot", "known"), ("unused", "other")], "symbol string, note string"
    )
    expected = [(*row, "known" if row[0] == "hot" else None) for row in ROWS]
    assert_same_rows(
        join_lookup_by_symbol(rows, lookup_df, max_broadcast_bytes), expected
    )


def test_covering_spans_include_requested_ranges_and_still_prune_with_many_ranges(
    spark, rows
):
    def filter_by_spans(*times):
        spans = get_covering_spans(
            create_local_df(spark, [(time,) for time in times], "start_ms bigint"),
            "start_ms",
            DAY_MS,
        )
        assert len(spans) <= MAX_TIME_SPANS
        assert all(
            any(span.first <= time <= span.last for span in spans)
            for time in times
            if time is not None
        )
        return rows.filter(build_span_filter(spans, "timestamp_ms"))

    assert_same_rows(
        filter_by_spans(DAY_MS, None, 30 * DAY_MS),
        [row for row in ROWS if row[1] // DAY_MS in (1, 30)],
    )
    assert_same_rows(filter_by_spans(), [])
    for num_days in (200, 5_000):
        outliers = [
            -(2**63),
            2**63 - 1,
            *((100_000 + 2 * day) * DAY_MS for day in range(num_days)),
        ]
        assert_same_rows(
            filter_by_spans(DAY_MS, *outliers),
            [row for row in ROWS if row[1] // DAY_MS == 1 or row[1] in outliers],
        )


def test_few_new_or_stale_symbols_do_not_widen_time_filter_for_other_symbols(spark):
    starts = [
        ("new", None),
        ("stale", 5),
        *((f"S{n}", DAY_MS + n) for n in range(2 * MAX_FILTER_SYMBOLS)),
    ]
    spans = get_open_ended_spans(
        create_local_df(spark, starts, "symbol string, start_ms bigint"), "start_ms"
    )
    expected = [(symbol, start or 0) for symbol, start in starts]
    history_df = create_local_df(
        spark,
        [*expected, *((symbol, 4) for symbol, _ in starts[1:])],
        "symbol string, ms bigint",
    )
    assert_same_rows(history_df.filter(build_span_filter(spans, "ms")), expected)


def test_deduplication_does_not_fill_nulls_from_other_versions(spark):
    versions_df = create_local_df(
        spark, [("a", 1, 7), ("a", 2, None), (None, 1, None), (None, 2, 8)], SCHEMA
    )
    assert_same_rows(
        deduplicate_by_max(versions_df, ["symbol"], ["timestamp_ms"]),
        [("a", 2, None), (None, 2, 8)],
    )
    assert_same_rows(
        deduplicate_by_min(versions_df, ["symbol"], ["amount", "timestamp_ms"]),
        [("a", 2, None), (None, 1, None)],
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = create_local_df(spark, [("a", 1, 1), ("", 1, 2), (None, 1, 3)], SCHEMA)
    keys_df = df.filter("symbol is null")
    assert_same_rows(semi_join(df, keys_df, ["symbol"]), [(None, 1, 3)])
    assert_same_rows(anti_join(df, keys_df, ["symbol"]), [("a", 1, 1), ("", 1, 2)])


@pytest.mark.parametrize("size", [0, MAX_TOP_ROWS + 1])
def test_top_rows_rejects_out_of_range_size(rows, size):
    with pytest.raises(ValueError, match="top list"):
        top_rows(rows, ["amount"], size)
