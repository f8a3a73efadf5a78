"""Accuracy metrics for stored predictions.

A prediction can be evaluated backward, against the price move leading to its own candle, or forward, against a later
close. The live accuracy monitor uses backward evaluation; only forward evaluation measures forecast accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_add,
    try_divide,
    when,
)

from wickline.functions.numbers import is_finite
from wickline.functions.times import HOUR_MS, MINUTE_MS, bucket_start
from wickline.operators.features import HORIZON, validate_horizon
from wickline.operators.keys import deduplicate_by_min, top_rows
from wickline.operators.messages import has_candle_key
from wickline.operators.ordering import number_rows
from wickline.operators.series import apply_series_window, with_running_sums
from wickline.schemas import CANDLE_KEY, DOWN, UP

POLL_SIZE = 200
OBSERVATION_COLUMNS = ("doc_id", "symbol", "timestamp_ms", "close", "prediction")


def is_evaluable() -> Column:
    """Return a filter for predictions whose required fields are not null, empty, zero or non-finite."""
    return (
        has_candle_key()
        & (col("prediction") != "")
        & (col("close") != 0)
        & is_finite("close")
    )


def is_hit(start_close: Column, end_close: Column) -> Column:
    """Check whether `prediction` matches the price direction. Flat moves and labels other than UP or DOWN are misses."""
    label = col("prediction")
    return ((label == UP) & (end_close > start_close)) | (
        (label == DOWN) & (end_close < start_close)
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add `accuracy` as `correct` / `total`, or null if no predictions were evaluated."""
    return counts.withColumn("accuracy", try_divide("correct", "total"))


def extract_observations(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first evaluable prediction per candle, dropping replays and later samples."""
    return deduplicate_by_min(
        predictions.filter(is_evaluable()).select(*OBSERVATION_COLUMNS, *extra_columns),
        CANDLE_KEY,
        ["doc_id"],
    )


def evaluate_backward(observations: DataFrame) -> DataFrame:
    """Add `hit` and the previous observation's values as `prev_` columns, dropping each symbol's first row."""

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = ("timestamp_ms", "close", "prediction")
        return df.withColumns(
            {f"prev_{name}": lag(name).over(window) for name in columns}
        )

    paired = apply_series_window(observations, add_lag_columns, preceding=1).filter(
        "prev_close is not null"
    )
    return paired.withColumn("hit", is_hit(col("prev_close"), col("close")))


def evaluate_forward(observations: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add `hit` and `future_` columns from the observation `horizon` rows later, dropping rows that have none."""
    validate_horizon(horizon)

    def add_lead_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        columns = ("doc_id", "timestamp_ms", "close")
        return df.withColumns(
            {f"future_{name}": lead(name, horizon).over(window) for name in columns}
        )

    paired = apply_series_window(
        observations, add_lead_columns, following=horizon
    ).filter("future_close is not null")
    return paired.withColumn("hit", is_hit(col("close"), col("future_close")))


def candle_order() -> list[Column]:
    """Return the sort order for cumulative accuracy over the whole prediction store."""
    return [asc("timestamp_ms"), desc_nulls_last("ingest_ts"), asc("symbol")]


def running_accuracy(
    evaluated: DataFrame,
    order_by: Sequence[Column | str],
    initial_total: int = 0,
    initial_correct: int = 0,
) -> DataFrame:
    """Add cumulative `total`, `correct` and `accuracy` across all symbols, starting from the initial counts."""
    numbered = number_rows(evaluated, order_by, correct=col("hit").cast("int")).rows
    running_counts = numbered.withColumns(
        {
            "total": col("row_no") + initial_total,
            "correct": col("correct") + initial_correct,
        }
    )
    return with_accuracy(running_counts.drop("row_no"))


def running_accuracy_by_symbol(evaluated: DataFrame) -> DataFrame:
    """Add cumulative `total`, `correct` and `accuracy` per symbol."""
    return with_accuracy(
        with_running_sums(evaluated, total=lit(1), correct=col("hit").cast("int"))
    )


def aggregate_accuracy(
    evaluated: DataFrame, *keys: Column | str, **extra_aggregates: Column
) -> DataFrame:
    """Compute `total`, `correct`, any extra aggregates and `accuracy` per group of evaluated rows."""
    aggregates = {"total": count("*"), "correct": count_if("hit"), **extra_aggregates}
    return with_accuracy(
        evaluated.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )


def hourly_accuracy(evaluated: DataFrame) -> DataFrame:
    """Compute accuracy per symbol and hour. `undecided` counts the rows labelled neither UP nor DOWN."""
    hour = bucket_start(col("timestamp_ms"), HOUR_MS).alias("hour_ms")
    return aggregate_accuracy(
        evaluated, "symbol", hour, undecided=count_if(~col("prediction").isin(UP, DOWN))
    )


def confusion_matrix(observations: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Count rows per predicted label and `actual_move`, with each count's share of the label's total."""
    future_close = col("future_close")
    close = col("close")
    actual_move = (
        when(future_close > close, UP)
        .when(future_close < close, DOWN)
        .otherwise("FLAT")
        .alias("actual_move")
    )
    counts = (
        evaluate_forward(observations, horizon)
        .groupBy("prediction", actual_move)
        .agg(count("*").alias("row_count"))
    )
    label_total = F.sum("row_count").over(Window.partitionBy("prediction"))
    return counts.withColumn("label_share", col("row_count") / label_total)


def accuracy_by_horizon(observations: DataFrame, max_horizon: int = 10) -> DataFrame:
    """Compute forward accuracy and an always-UP baseline for every horizon up to `max_horizon` in one pass."""
    validate_horizon(max_horizon)
    horizons = range(1, max_horizon + 1)

    def add_lead_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"close_{horizon}": lead("close", horizon).over(window)
                for horizon in horizons
            }
        )

    def build_counts(horizon: int) -> Column:
        close = col("close")
        future_close = col(f"close_{horizon}")
        return struct(
            lit(horizon).alias("horizon"),
            count(future_close).alias("total"),
            count_if(is_hit(close, future_close)).alias("correct"),
            count_if(future_close > close).alias("rises"),
        )

    totals = apply_series_window(
        observations, add_lead_columns, following=max_horizon
    ).agg(array(*map(build_counts, horizons)).alias("all"))
    return with_accuracy(totals.select(inline("all"))).withColumn(
        "always_up_accuracy", try_divide("rises", "total")
    )


def final_close_accuracy(
    predictions: DataFrame, candles: DataFrame, horizon_minutes: int = HORIZON
) -> DataFrame:
    """Compute UP/DOWN accuracy per symbol from the final closes at the prediction's minute and `horizon_minutes` later."""
    validate_horizon(horizon_minutes)
    directional_predictions = predictions.filter(
        col("prediction").isin(UP, DOWN)
    ).dropna(subset=CANDLE_KEY)
    predicts_up = (col("prediction") == UP).alias("says_up")
    forecasts = deduplicate_by_min(
        directional_predictions.select(*CANDLE_KEY, "doc_id", predicts_up),
        CANDLE_KEY,
        ["doc_id"],
    )
    closes = candles.filter("close > 0").select(*CANDLE_KEY, "close")
    joined = (
        forecasts.join(closes, list(CANDLE_KEY), "left")
        .withColumn("due_ms", try_add("timestamp_ms", lit(horizon_minutes * MINUTE_MS)))
        .join(
            closes.toDF("symbol", "due_ms", "due_close"), ["symbol", "due_ms"], "left"
        )
    )
    price_change = col("due_close") - col("close")
    return (
        joined.groupBy("symbol")
        .agg(
            count("*").alias("forecasts"),
            count(price_change).alias("settled"),
            count_if(
                when(col("says_up"), price_change > 0).otherwise(price_change < 0)
            ).alias("correct"),
        )
        .withColumn("accuracy", try_divide("correct", "settled"))
    )


def recent_predictions(predictions: DataFrame, limit: int = POLL_SIZE) -> DataFrame:
    """Return the latest `limit` rows by ingestion time, ranked by recency (`recency_no`) and candle time (`candle_no`)."""
    latest = top_rows(
        predictions, [desc_nulls_last("ingest_ts"), desc("doc_id")], limit, "recency_no"
    )
    candle_window = Window.orderBy(coalesce("timestamp_ms", lit(0)), "recency_no")
    return latest.withColumn("candle_no", row_number().over(candle_window))


def evaluate_recent(predictions: DataFrame, limit: int = POLL_SIZE) -> DataFrame:
    """Evaluate the latest `limit` rows backward in candle order, with running counts across symbols. Keeps duplicates."""
    recent = recent_predictions(
        predictions.select(*OBSERVATION_COLUMNS, "ingest_ts"), limit
    ).filter(is_evaluable())
    cumulative_window = Window.orderBy("candle_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return with_accuracy(
        recent.withColumn(
            "prev_close",
            lag("close").over(Window.partitionBy("symbol").orderBy("candle_no")),
        )
        .filter("prev_close is not null")
        .withColumn("hit", is_hit(col("prev_close"), col("close")))
        .withColumns(
            {
                "total": count("*").over(cumulative_window),
                "correct": count_if("hit").over(cumulative_window),
            }
        )
    )
