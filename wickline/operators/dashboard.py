"""Dashboard panel queries over the prediction store.

Panels use the producer timestamp, `ingest_ts`, and count replayed duplicates. `as_of` overrides the current time.
If the input has a `row_count` column, each row represents that many predictions, so the count panels also work on
the per-minute aggregates maintained by the stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
    when,
)

from wickline.functions.numbers import finite_or_null
from wickline.functions.times import (
    MINUTE_MS,
    as_utc,
    bucket_start,
    timestamp_literal,
    interval_ms,
    iso_text,
)
from wickline.operators.keys import (
    validate_top_size,
    deduplicate_by_max,
    top_rows,
    top_rows_by,
)
from wickline.operators.predictions import filter_lookback
from wickline.schemas import OHLCV

LOOKBACKS = (15, 60, 360, 1440)
MAX_LOOKBACK = 1440
MAX_BUCKETS = 65_536
TOP_LABELS = 5
TOP_SYMBOLS = 10
LATEST_PREDICTION_COLUMNS = ("ingest_ts", "exchange", *OHLCV, "prediction")


def _validate_lookback(minutes: int) -> None:
    if not 1 <= minutes <= MAX_LOOKBACK:
        raise ValueError(
            f"the lookback must be from 1 to {MAX_LOOKBACK} minutes, not {minutes}"
        )


def _resolve_bucket_width(minutes: int, interval: str) -> int:
    width_ms = interval_ms(interval)
    if minutes * MINUTE_MS // width_ms + 2 > MAX_BUCKETS:
        raise ValueError(
            f"{minutes} minutes hold more than {MAX_BUCKETS} buckets of {interval}"
        )
    return width_ms


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the number of predictions per group as `row_count`."""
    count_expr = F.sum("row_count") if "row_count" in df.columns else count("*")
    return df.groupBy(*keys).agg(count_expr.alias("row_count"))


def _top_by_count(df: DataFrame, column: str, size: int) -> DataFrame:
    counts_df = count_by(df.filter(col(column).isNotNull()), column)
    return top_rows(counts_df, [desc("row_count"), column], size)


def label_counts(
    predictions: DataFrame, minutes: int = 15, as_of: datetime | None = None
) -> DataFrame:
    """Return the five most frequent labels in the lookback window, ranked by `row_no`."""
    _validate_lookback(minutes)
    return _top_by_count(
        filter_lookback(predictions, minutes, as_of), "prediction", TOP_LABELS
    )


def top_symbols(
    predictions: DataFrame,
    minutes: int = 60,
    size: int = TOP_SYMBOLS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the symbols with the most predictions in the lookback window, ranked by `row_no`."""
    return _top_by_count(filter_lookback(predictions, minutes, as_of), "symbol", size)


def build_label_timeseries(
    predictions: DataFrame,
    minutes: int = 60,
    interval: str = "1m",
    as_of: datetime | None = None,
) -> DataFrame:
    """Return counts of the five most frequent labels per time bucket. A series has at most `MAX_BUCKETS` buckets."""
    width_ms = _resolve_bucket_width(minutes, interval)
    labelled_df = filter_lookback(predictions, minutes, as_of).filter(
        "prediction is not null"
    )
    counts_df = count_by(
        labelled_df,
        bucket_start(unix_millis("ingest_ts"), width_ms).alias("bucket_ms"),
        "prediction",
    )
    return top_rows_by(
        counts_df, ["bucket_ms"], [desc("row_count"), "prediction"], TOP_LABELS
    ).drop("row_no")


def nest_series_by_label(series: DataFrame) -> DataFrame:
    """Group `build_label_timeseries` output into one row per label, with its `points` in time order."""
    points = sort_array(collect_list(struct("bucket_ms", "row_count")))
    return series.groupBy("prediction").agg(points.alias("points"))


def zero_fill_series(series: DataFrame) -> DataFrame:
    """Zero-fill the missing combinations of the labels and buckets present in `build_label_timeseries` output.

    `bucket_no` and `label_no` index the chart's two axes, whose lengths are bounded by `build_label_timeseries`.
    """
    axes_df = series.agg(
        sort_array(collect_set("bucket_ms")).alias("buckets"),
        sort_array(collect_set("prediction")).alias("labels"),
    )
    grid_df = axes_df.select(
        "buckets", posexplode("labels").alias("label_no", "prediction")
    ).select(
        "label_no", "prediction", posexplode("buckets").alias("bucket_no", "bucket_ms")
    )
    return grid_df.join(series, ["bucket_ms", "prediction"], "left").selectExpr(
        "bucket_ms",
        "prediction",
        "coalesce(row_count, 0) as row_count",
        "bucket_no + 1 as bucket_no",
        "label_no + 1 as label_no",
    )


def latest_board(predictions: DataFrame, size: int = 50) -> DataFrame:
    """Return the latest row for each of the `size` most frequent symbols of all time, ranked newest first.

    Finding the top symbols and their latest timestamps reads only two columns. The result has at most `size` rows
    and is broadcast-joined back to fetch the full rows.
    """
    symbol_stats_df = (
        predictions.filter("symbol is not null")
        .groupBy(col("symbol").alias("chosen"))
        .agg(count("*").alias("row_count"), F.max("ingest_ts").alias("newest"))
    )
    top_symbols_df = top_rows(
        symbol_stats_df, [desc("row_count"), "chosen"], size
    ).drop("row_no")
    candidates_df = predictions.join(
        broadcast(top_symbols_df), expr("symbol = chosen and ingest_ts <=> newest")
    )
    latest_df = deduplicate_by_max(
        candidates_df.select(
            "symbol", "row_count", "doc_id", *LATEST_PREDICTION_COLUMNS
        ),
        ["symbol"],
        ["doc_id"],
    )
    ranked_df = top_rows(latest_df, [desc_nulls_last("ingest_ts"), "symbol"], size)
    return ranked_df.select("symbol", "row_no", "row_count", *LATEST_PREDICTION_COLUMNS)


def union_panels(
    predictions: DataFrame,
    latest_predictions: DataFrame,
    minutes: int = 60,
    as_of: datetime | None = None,
    interval: str = "1m",
    top_size: int = TOP_SYMBOLS,
) -> DataFrame:
    """Union the three count panels with the precomputed `latest_predictions`, keyed by `panel` and `row_no`.

    All three count panels are computed from a single scan and aggregation of `predictions` in the lookback window.
    """
    _validate_lookback(minutes)
    validate_top_size(top_size)
    bucket = timestamp_millis(
        bucket_start(unix_millis("ingest_ts"), _resolve_bucket_width(minutes, interval))
    )
    stack_expr = expr(
        "stack(3, 'counts', null, prediction, 'timeseries', bucket, prediction, 'top_symbols', null, symbol)"
    ).alias("panel", "ts", "label")
    stacked_df = (
        filter_lookback(predictions, minutes, as_of)
        .withColumn("bucket", bucket)
        .select("*", stack_expr)
    )
    counts_df = count_by(stacked_df.filter("label is not null"), "panel", "ts", "label")
    is_symbol = col("panel") == "top_symbols"
    ranked_df = top_rows_by(
        counts_df,
        ["panel", "ts"],
        [desc("row_count"), "label"],
        max(top_size, TOP_LABELS),
    )
    top_df = ranked_df.filter(
        col("row_no") <= when(is_symbol, top_size).otherwise(TOP_LABELS)
    )
    panel_window = Window.partitionBy("panel").orderBy(
        "ts", when(col("ts").isNull(), col("row_no")), "label"
    )
    label_cols = {
        "symbol": when(is_symbol, col("label")),
        "prediction": when(~is_symbol, col("label")),
    }
    count_panels_df = top_df.withColumns(
        {"row_no": row_number().over(panel_window), **label_cols}
    )
    latest_df = (
        latest_predictions.withColumnRenamed("ingest_ts", "ts")
        .drop("row_count")
        .withColumn("panel", lit("latest"))
    )
    return count_panels_df.unionByName(latest_df, allowMissingColumns=True).select(
        "panel",
        col("row_no").cast("bigint"),
        "symbol",
        "prediction",
        "ts",
        "row_count",
        "exchange",
        *OHLCV,
    )


def refresh(
    predictions: DataFrame,
    minutes: int = 60,
    as_of: datetime | None = None,
    board_size: int = 100,
    interval: str = "1m",
    top_size: int = TOP_SYMBOLS,
) -> DataFrame:
    """Build all four panels in one query, so they share the same store snapshot and reference time.

    `interval` is the time series bucket width. `top_size` and `board_size` are the row limits for the top symbols
    and latest predictions panels, respectively.
    """
    return union_panels(
        predictions,
        latest_board(predictions, board_size),
        minutes,
        as_of,
        interval,
        top_size,
    )


def build_response_bodies(panels: DataFrame) -> DataFrame:
    """Serialize the unioned panels to one JSON response `body` per `panel`.

    counts maps labels to counts, and timeseries maps them to [epoch ms, count] pairs. top_symbols and latest are
    lists of records. The panels are top-N lists totalling a few thousand rows, so a single task can aggregate them.
    """

    def collect_panel_items(name: str, item: Column) -> Column:
        ranked_item = when(col("panel") == name, struct("row_no", item.alias("item")))
        return sort_array(collect_list(ranked_item))["item"]

    def get_label_points(label: Column) -> Column:
        return F.filter("points", lambda point: point["prediction"] == label)["pair"]

    ohlcv_cols = [finite_or_null(col(name)).alias(name) for name in OHLCV]
    pair = array(unix_millis("ts"), "row_count").alias("pair")
    record = struct(
        iso_text(col("ts")).alias("@timestamp"),
        "symbol",
        "exchange",
        *ohlcv_cols,
        "prediction",
    )
    aggregated_df = panels.agg(
        map_from_entries(
            collect_panel_items("counts", struct("prediction", "row_count"))
        ).alias("counts"),
        collect_panel_items("timeseries", struct("prediction", pair)).alias("points"),
        collect_panel_items(
            "top_symbols", struct("symbol", col("row_count").alias("count"))
        ).alias("top_symbols"),
        collect_panel_items("latest", record).alias("latest"),
    )
    labels = sort_array(array_distinct("points.prediction"))
    payload_df = aggregated_df.withColumn(
        "timeseries", map_from_arrays(labels, transform(labels, get_label_points))
    ).drop("points")
    json_df = payload_df.select(
        *[
            to_json(name, {"ignoreNullFields": "false"}).alias(name)
            for name in payload_df.columns
        ]
    )
    return json_df.unpivot([], None, "panel", "body")


def aggregate_lookbacks(
    predictions: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute label counts and top symbols for several lookback windows in a single scan.

    Each row is counted once, in the shortest window that contains it. Those counts are rolled up into longer windows.
    """
    for minutes in lookbacks:
        _validate_lookback(minutes)
    now = as_utc(as_of)
    sorted_lookbacks = sorted(set(lookbacks))
    shortest_lookback = coalesce(
        *[
            when(
                col("ingest_ts") >= timestamp_literal(now - timedelta(minutes=minutes)),
                minutes,
            )
            for minutes in sorted_lookbacks
        ]
    )
    stacked_df = filter_lookback(predictions, sorted_lookbacks[-1], now).select(
        shortest_lookback.alias("shortest"),
        expr("stack(2, 'counts', prediction, 'top_symbols', symbol) as (panel, label)"),
    )
    partial_counts_df = count_by(
        stacked_df.filter("label is not null"), "shortest", "panel", "label"
    )
    exploded_df = partial_counts_df.withColumn(
        "lookback_minutes", explode(lit(sorted_lookbacks))
    ).filter("lookback_minutes >= shortest")
    counts_df = count_by(exploded_df, "lookback_minutes", "panel", "label")
    ranked_df = top_rows_by(
        counts_df,
        ["lookback_minutes", "panel"],
        [desc("row_count"), "label"],
        TOP_SYMBOLS,
    )
    return ranked_df.filter((col("panel") != "counts") | (col("row_no") <= TOP_LABELS))
