"""DuckDB reference SQL for the queries in `accuracy`."""

from wickline.functions.times import HOUR_MS, MINUTE_MS
from wickline.plans import CAPTURED_AT
from wickline.plans.common_sql import (
    SERIES_WINDOW,
    EVALUABLE_FILTER,
    OHLCV_COLUMNS,
    bucket,
    candles,
    count_where,
    hit,
    judged,
    running_accuracy_columns,
)

_OBSERVED = f"""observed AS (
    SELECT * FROM predictions WHERE {EVALUABLE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp_ms ORDER BY doc_id) = 1)"""
_JUDGED = f"{_OBSERVED}, {judged('observed')}"

RECENT_PREDICTIONS = f"""
SELECT doc_id, recency_no, row_number() OVER (ORDER BY coalesce(timestamp_ms, 0), recency_no)::INT AS candle_no,
       symbol, exchange, ingest_ts, timestamp_ms, {OHLCV_COLUMNS}, prediction
FROM (SELECT *, row_number() OVER (ORDER BY ingest_ts DESC NULLS LAST, doc_id DESC)::INT AS recency_no FROM predictions)
WHERE recency_no <= 200"""

EVALUATOR_POLL = f"""WITH recent AS ({RECENT_PREDICTIONS}),
paired AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY candle_no) AS prev_close,
           {hit("prev_close", "close")} AS hit
    FROM recent WHERE {EVALUABLE_FILTER})
SELECT doc_id, symbol, timestamp_ms, close, prediction, prev_close, hit, {running_accuracy_columns("ORDER BY candle_no")}
FROM paired WHERE prev_close IS NOT NULL"""

DIRECTION_HITS = f"""WITH {_JUDGED}
SELECT symbol, timestamp_ms, doc_id, close, prediction, prev_timestamp_ms, prev_close, prev_prediction, hit
FROM judged"""

FORWARD_HITS = f"""WITH {_OBSERVED}
SELECT symbol, timestamp_ms, close, prediction, lead(timestamp_ms, 5) OVER {SERIES_WINDOW} AS future_timestamp_ms,
       lead(close, 5) OVER {SERIES_WINDOW} AS future_close, {hit("close", "future_close")} AS hit
FROM observed QUALIFY future_close IS NOT NULL"""

RUNNING_ACCURACY = f"""WITH {_JUDGED}
SELECT symbol, timestamp_ms, hit, {running_accuracy_columns("ORDER BY timestamp_ms, ingest_ts DESC NULLS LAST, symbol")}
FROM judged"""

RUNNING_ACCURACY_BY_SYMBOL = f"""WITH {_JUDGED}
SELECT symbol, timestamp_ms, hit, {running_accuracy_columns("PARTITION BY symbol ORDER BY timestamp_ms")} FROM judged"""

ACCURACY_TREND = f"""WITH {_JUDGED}
SELECT symbol, {bucket("timestamp_ms", HOUR_MS)} AS hour_ms, count(*) AS total, {count_where("hit")} AS correct,
       {count_where("prediction NOT IN ('UP', 'DOWN')")} AS undecided, correct / total AS accuracy
FROM judged GROUP BY symbol, hour_ms"""

CONFUSION_MATRIX = f"""WITH forecasts AS ({FORWARD_HITS})
SELECT prediction, CASE sign(future_close - close) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS actual_move,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS label_share
FROM forecasts GROUP BY prediction, actual_move"""

ACCURACY_BY_HORIZON = f"""WITH {_OBSERVED},
ahead AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY horizon, symbol ORDER BY timestamp_ms) AS later
    FROM (SELECT *, unnest(generate_series(1, 10)) AS horizon FROM observed))
SELECT horizon::INT AS horizon, count(later) AS total, {count_where(hit("close", "later"))} AS correct,
       {count_where("later > close")} AS rises, correct / nullif(total, 0) AS accuracy,
       rises / nullif(total, 0) AS always_up_accuracy
FROM generate_series(1, 10) AS horizons(horizon) LEFT JOIN ahead USING (horizon) GROUP BY horizon"""

SETTLED_ACCURACY = f"""WITH {candles()},
forecasts AS (
    SELECT symbol, timestamp_ms, timestamp_ms + {5 * MINUTE_MS} AS due_ms, arg_min(prediction, doc_id) AS prediction
    FROM predictions WHERE prediction IN ('UP', 'DOWN') AND symbol IS NOT NULL AND timestamp_ms IS NOT NULL
    GROUP BY symbol, timestamp_ms),
closes AS (SELECT symbol, timestamp_ms, close FROM candles WHERE close > 0)
SELECT symbol, count(*) AS forecasts, count(close + due_close) AS settled,
       {count_where(hit("close", "due_close"))} AS correct, correct / nullif(settled, 0) AS accuracy
FROM forecasts LEFT JOIN closes USING (symbol, timestamp_ms)
LEFT JOIN closes AS due(symbol, due_ms, due_close) USING (symbol, due_ms)
GROUP BY symbol"""

ACCURACY_BULK_EXPORT = f"""
SELECT sha256(json_object('symbol', symbol, 'timestamp_ms', timestamp_ms)) AS export_id,
       '{CAPTURED_AT:%Y-%m-%dT%H:%M:%S}' AS ts_iso, symbol, accuracy, total, correct
FROM ({RUNNING_ACCURACY})"""
