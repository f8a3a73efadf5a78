"""Tests that physical plans have the properties needed to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from wickline.functions.times import DAY_MS, MINUTE_MS
from wickline.operators.series import apply_series_window
from wickline.plans import accuracy, dashboard, estimates, features, history, ingest


@pytest.fixture
def plan(spark, awkward_data, capsys):
    def explain(query) -> str:
        query(spark, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.kline_decode,
        ingest.crawl_report,
        history.latest_candle,
        history.history_gaps,
        history.serving_view,
        features.training_table,
        features.label_balance,
        features.serving_skew,
        accuracy.running_accuracy_by_symbol,
        accuracy.confusion_matrix,
        accuracy.settled_accuracy,
        dashboard.dashboard_all_ranges,
        dashboard.feed_health,
        estimates.approx_delivery_lag,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan, query):
    assert not re.search(
        "Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan(query)
    )


def test_rolling_features_prunes_unused_columns(plan):
    schemas = set(re.findall("ReadSchema: (.*)", plan(features.rolling_features)))
    assert schemas == {
        "struct<row_id:bigint,symbol:string,open_time:timestamp,close:double>"
    }


def test_lookback_filter_is_pushed_down_to_scan(plan):
    plan_text = plan(dashboard.top_symbols)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingest_ts.*LessThanOrEqual\(ingest_ts",
        plan_text,
    )
    assert "ReadSchema: struct<symbol:string,ingest_ts:timestamp>" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_lookback_filter_prunes_date_partitions(plan):
    assert re.search(
        r"PartitionFilters: .*>= 2025-06-29.*<= 2025-06-30",
        plan(dashboard.prediction_lookback),
    )


@pytest.mark.parametrize(
    "query", [ingest.kline_decode, ingest.crawl_report, estimates.approx_delivery_lag]
)
def test_json_payload_is_parsed_once(plan, query):
    assert plan(query).count("from_json(") == 1


def test_window_partitions_stay_small_for_skewed_symbol(spark):
    num_days, rows_per_day = 100, DAY_MS // MINUTE_MS
    df = spark.range(num_days * rows_per_day).selectExpr(
        "'hot' as symbol", f"id * {MINUTE_MS} as timestamp_ms"
    )

    def add_row_number(input_df, window):
        return input_df.withColumn("place", row_number().over(window))

    # The largest window partition holds each day's first and last 19 rows. The final 19 are computed within their day.
    assert (
        apply_series_window(df, add_row_number, preceding=19)
        .agg(F.max("place"))
        .first()[0]
        == num_days * 2 * 19 - 19
    )
