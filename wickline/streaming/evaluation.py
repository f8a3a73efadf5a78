"""Streaming evaluation of predictions.

Arrival order is defined by `doc_id`, or by `arrived_ms` and then `doc_id` for predictions from a broker. Batches must
arrive in this order; rows within a batch may be unordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit

from wickline.jobs.accuracy import append_snapshots
from wickline.operators.evaluation import (
    OBSERVATION_COLUMNS,
    candle_order,
    is_hit,
    is_evaluable,
    evaluate_backward,
    evaluate_forward,
    running_accuracy,
    aggregate_accuracy,
    with_accuracy,
)
from wickline.operators.features import HORIZON, validate_horizon
from wickline.operators.keys import deduplicate_by_min
from wickline.operators.lookups import TimeSpan
from wickline.operators.ordering import number_rows
from wickline.operators.series import apply_series_window
from wickline.schemas import CANDLE_KEY
from wickline.sources import stores
from wickline.sources.scratch import materialize
from wickline.streaming.runtime import MicroBatch, StreamJob
from wickline.streaming.state import SeriesState, arrival_order, merge_into


class _Evaluator(StreamJob):
    """Base evaluator that keeps each symbol's last `depth` accepted predictions as state."""

    def __init__(self, spark: SparkSession, home: str, depth: int):
        super().__init__(spark, home)
        self.memory = SeriesState(
            self.table("recent", stores.RECENT_OBSERVATIONS), depth, "doc_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_evaluable()).select(
            *OBSERVATION_COLUMNS, "ingest_ts", *{"arrived_ms"} & set(stream.columns)
        )


class SnapshotEvaluator(_Evaluator):
    """Evaluates each prediction against its symbol's previous close and appends the running accuracy to `snapshots`.

    The running totals span all symbols and resume from the last stored snapshot.
    """

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home, depth=1)
        self.snapshots = self.table("snapshots", stores.SNAPSHOTS)

    def process(self, batch: MicroBatch) -> None:
        evaluated = evaluate_backward(self.memory.extend(batch.rows, batch.tag))
        counters = (0, 0)
        if self.snapshots.exists(before=batch.tag):
            counters = (
                self.snapshots.last_write(before=batch.tag)
                .agg(F.max("total"), F.max("correct"))
                .first()
            )
        append_snapshots(
            running_accuracy(evaluated, ["turn"], *counters), self.snapshots, batch.tag
        )


class CorrectingEvaluator(_Evaluator):
    """Evaluates each candle's first prediction in event-time order, regardless of how late it arrives.

    After every batch, `snapshots` matches a full recomputation over all rows so far. The running totals follow candle
    order, so a late row changes every subsequent snapshot: each batch rewrites the table from its earliest new candle
    onward and records the superseded snapshots in `retractions`.
    """

    _VERDICT = ("prev_close", "hit", "total", "correct")

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home, depth=1)
        self.observed = self.table("observed", stores.EVALUATED_OBSERVATIONS)
        self.retractions = self.table("retractions", stores.RETRACTIONS)

    def snapshots(self) -> DataFrame:
        """Return all observations except each symbol's first.

        A row is `late` if it arrived after a newer candle of the same symbol.
        """
        return self.observed.read().filter("prev_close is not null")

    def process(self, batch: MicroBatch) -> None:
        keys = list(CANDLE_KEY)
        series = self.memory.extend(batch.rows, batch.tag)
        incoming = batch.rows.withColumn("turn", arrival_order(batch.rows, "doc_id"))
        deduped = materialize(
            deduplicate_by_min(incoming, keys, ["turn"]).select(
                *OBSERVATION_COLUMNS, "ingest_ts"
            )
        )
        unmatched = deduped.join(
            self.observed.look_up(deduped, before=batch.tag), keys, "anti"
        )
        on_time = series.filter("is_new").selectExpr(*keys, "false as late")
        new_rows = materialize(
            unmatched.join(on_time, keys, "left").fillna({"late": True})
        )
        start_ms = new_rows.agg(F.min("timestamp_ms")).first()[0]
        if start_ms is None:
            return
        old_tail = self.observed.read(before=batch.tag, during=[TimeSpan(start_ms)])
        # A symbol's last close before `start_ms` comes from its first row in `old_tail`, or else from the series state.
        stored_closes = deduplicate_by_min(
            old_tail.select(*keys, "prev_close"), ["symbol"], ["timestamp_ms"]
        ).drop("timestamp_ms")
        prior_closes = stored_closes.union(
            series.filter(col("timestamp_ms") < start_ms).select("symbol", "close")
        )
        evaluated = self._judge(
            new_rows.unionByName(old_tail.select(new_rows.columns)), prior_closes
        )
        new_tail = self._count(evaluated, *self._counters_before(old_tail, batch.tag))
        superseded = old_tail.filter("prev_close is not null").join(
            new_tail, [*keys, *self._VERDICT], "anti"
        )
        self.retractions.append(
            superseded.withColumn("batch_id", lit(batch.number)), batch.tag
        )
        self.observed.upsert(new_tail, batch.tag)

    @staticmethod
    def _judge(tail: DataFrame, prior_closes: DataFrame) -> DataFrame:
        def with_prev_close(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn("prev_close", lag("close").over(window))

        lagged = materialize(apply_series_window(tail, with_prev_close, preceding=1))
        first_rows = (
            lagged.filter("prev_close is null")
            .drop("prev_close")
            .join(prior_closes, "symbol", "left")
        )
        filled = lagged.filter("prev_close is not null").unionByName(first_rows)
        return filled.withColumn(
            "hit", is_hit(col("prev_close"), col("close")).eqNullSafe(True)
        )

    @staticmethod
    def _count(evaluated: DataFrame, prior_total: int, prior_correct: int) -> DataFrame:
        increments = {
            "total": col("prev_close").isNotNull().cast("int"),
            "correct": col("hit").cast("int"),
        }
        cumulative = number_rows(evaluated, candle_order(), **increments).rows
        running_totals = {
            "total": col("total") + prior_total,
            "correct": col("correct") + prior_correct,
        }
        return with_accuracy(cumulative.withColumns(running_totals))

    def _counters_before(self, old_tail: DataFrame, tag: str) -> tuple[int, int]:
        """Return the running (total, correct) counts just before `old_tail`.

        Every write extends to the end of the table, so the last write holds the final counts.
        """
        final_counts = (
            self.observed.last_write(before=tag)
            .selectExpr("nvl(max(total), 0)", "nvl(max(correct), 0)")
            .first()
        )
        tail_counts = old_tail.agg(count("prev_close"), count_if("hit")).first()
        return final_counts[0] - tail_counts[0], final_counts[1] - tail_counts[1]


class ForecastEvaluator(_Evaluator):
    """Buffers each prediction until `horizon` more candles have arrived, then appends its outcome to `forecasts`."""

    def __init__(self, spark: SparkSession, home: str, horizon: int = HORIZON):
        validate_horizon(horizon)
        super().__init__(spark, home, depth=horizon)
        self.horizon = horizon
        self.forecasts = self.table("forecasts", stores.FORECASTS)

    def process(self, batch: MicroBatch) -> None:
        evaluated = evaluate_forward(
            self.memory.extend(batch.rows, batch.tag), self.horizon
        )
        self.forecasts.append(
            evaluated.withColumnRenamed("future_doc_id", "settled_by"), batch.tag
        )


class AccuracyAggregator(_Evaluator):
    """Maintains per-symbol accuracy (scope 'symbol') and overall accuracy (scope 'all') in `board`."""

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home, depth=1)
        self.board = self.table("board", stores.ACCURACY_SUMMARY)

    def process(self, batch: MicroBatch) -> None:
        evaluated = evaluate_backward(self.memory.extend(batch.rows, batch.tag))
        scoped = evaluated.selectExpr(
            "hit", "stack(2, 'symbol', symbol, 'all', '') as (scope, symbol)"
        )
        merge_into(
            self.board,
            aggregate_accuracy(scoped, *self.board.keys),
            self._add_up,
            batch.tag,
        )

    def _add_up(self, partial_counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("total", "correct")]
        return with_accuracy(partial_counts.groupBy(*self.board.keys).agg(*sums))
