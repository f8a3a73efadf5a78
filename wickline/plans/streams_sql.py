"""DuckDB batch queries that reproduce the final output of the streaming jobs in `streams`."""

from wickline.functions.times import MINUTE_MS
from wickline.plans.common_sql import (
    FEATURE_COLUMNS,
    KLINE_CTES,
    LATEST_FETCH_FILTER,
    MESSAGE_CTES,
    CAPTURED_AT_SQL,
    POLLED_CTE,
    PREVIOUS_RUN_AT_SQL,
    PRICE_COLUMNS,
    OHLCV_AGGREGATES,
    SERIES_WINDOW,
    EVALUABLE_FILTER,
    OHLCV_COLUMNS,
    accepted,
    bucket,
    count_where,
    expand_ohlcv_template,
    featured,
    hit,
    judged,
    running_accuracy_columns,
    scored,
)
from wickline.plans.dashboard_sql import (
    INGEST_MINUTE,
    PREDICTION_BULK_EXPORT,
    panels_sql,
    recent,
)

_NAMES_A_CANDLE = "symbol <> '' AND timestamp_ms <> 0"
_JUDGED = f"{accepted('predictions', 'doc_id')}, {judged('accepted')}"

STREAM_SCORE = f"""WITH {MESSAGE_CTES}, {scored("scored", "messages", "prices", PRICE_COLUMNS)}
SELECT message_id, symbol, exchange, ts_iso, timestamp_ms, {OHLCV_COLUMNS},
       CASE WHEN margin IS NULL THEN 'UNKNOWN'
            WHEN isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) THEN 'ERROR'
            WHEN margin > 0 THEN 'UP' ELSE 'DOWN' END AS prediction
FROM scored"""

STREAM_SCORE_FEATURES = f"""WITH {MESSAGE_CTES}, {accepted("messages", "message_id", _NAMES_A_CANDLE)},
closes AS (
    SELECT message_id, symbol, timestamp_ms, isinf(close) AS is_infinite, if(isinf(close), NULL, close) AS close
    FROM accepted),
{featured("featured", "closes")}, {scored("scored", "featured", "features", FEATURE_COLUMNS)}
SELECT message_id, messages.symbol, messages.timestamp_ms, {FEATURE_COLUMNS},
       CASE WHEN is_infinite THEN 'ERROR' WHEN margin > 0 THEN 'UP' WHEN margin <= 0 THEN 'DOWN'
            ELSE 'UNKNOWN' END AS prediction
FROM messages LEFT JOIN scored USING (message_id)"""

STREAM_RESUME = f"""WITH {MESSAGE_CTES}
SELECT if(broker_ts < {PREVIOUS_RUN_AT_SQL}, 1, 2) AS run_no, topic_partition, count(*) AS records, count(close) AS with_close,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM messages GROUP BY ALL"""

STREAM_FIRST_ARRIVALS = f"""WITH {MESSAGE_CTES}
SELECT symbol, timestamp_ms, message_id, exchange, {OHLCV_COLUMNS} FROM messages WHERE {_NAMES_A_CANDLE}
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp_ms ORDER BY message_id) = 1"""

STREAM_CANDLE_ROLLUP = f"""WITH {MESSAGE_CTES},
samples AS (
    SELECT * FROM messages WHERE symbol <> '' AND timestamp_ms > 0 AND {expand_ohlcv_template("isfinite({name})", " AND ")}
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp_ms ORDER BY volume DESC, message_id DESC) = 1)
SELECT symbol, {bucket("timestamp_ms", 5 * MINUTE_MS)} AS bucket_ms, {OHLCV_AGGREGATES}, count(*) AS candles
FROM samples GROUP BY ALL"""

STREAM_PAGE_INGEST = f"""WITH {KLINE_CTES}
SELECT symbol, candle_interval, count(*) AS candles, min(timestamp_ms) AS first_ms,
       max(timestamp_ms) + 1 AS next_start_ms, last(close ORDER BY timestamp_ms) AS last_close,
       sum(volume) AS total_volume
FROM (SELECT * FROM klines WHERE {LATEST_FETCH_FILTER}) GROUP BY ALL"""

STREAM_EVALUATE = f"""WITH {_JUDGED}
SELECT doc_id, symbol, timestamp_ms, close, prediction, prev_close, hit, {running_accuracy_columns("ORDER BY doc_id")}
FROM judged"""

STREAM_FORWARD_EVALUATE = f"""WITH {accepted("predictions", "doc_id")}
SELECT doc_id, symbol, timestamp_ms, close, prediction, lead(doc_id, 5) OVER {SERIES_WINDOW} AS settled_by,
       lead(close, 5) OVER {SERIES_WINDOW} AS future_close, {hit("close", "future_close")} AS hit
FROM accepted QUALIFY settled_by IS NOT NULL"""

STREAM_ACCURACY = f"""WITH {_JUDGED}
SELECT scope, symbol, count(*) AS total, {count_where("hit")} AS correct, correct / total AS accuracy
FROM (SELECT 'symbol' AS scope, symbol, hit FROM judged UNION ALL SELECT 'all', '', hit FROM judged)
GROUP BY scope, symbol"""

STREAM_DASHBOARD_COUNTS = f"""
SELECT {INGEST_MINUTE} AS bucket_ms, symbol, prediction, count(*) AS row_count
FROM predictions WHERE ingest_ts IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_BOARD = f"""
SELECT symbol, count(*) OVER (PARTITION BY symbol) AS row_count, doc_id, ingest_ts, exchange, {OHLCV_COLUMNS}, prediction
FROM predictions WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts DESC NULLS LAST, doc_id DESC) = 1"""

STREAM_DASHBOARD = panels_sql(
    f"{INGEST_MINUTE} BETWEEN epoch_ms({CAPTURED_AT_SQL}) - {60 * MINUTE_MS} AND epoch_ms({CAPTURED_AT_SQL})"
)

STREAM_BULK_EXPORT = PREDICTION_BULK_EXPORT

LIVE_END_TO_END = f"""WITH {POLLED_CTE}, {scored("scored", "polled", "prices", PRICE_COLUMNS)},
labelled AS (SELECT *, if(margin > 0, 'UP', 'DOWN') AS prediction FROM scored),
{accepted("labelled", "poll_id")}, {judged("accepted")}
SELECT symbol, count(*) AS messages, {count_where("prediction = 'UP'")} AS up_count,
       {count_where("prediction = 'DOWN'")} AS down_count, count(hit) AS total, {count_where("hit")} AS correct,
       correct / nullif(total, 0) AS accuracy
FROM labelled LEFT JOIN (SELECT poll_id, hit FROM judged) USING (poll_id) GROUP BY symbol"""

STREAM_LATE_CORRECTIONS = f"""WITH observed AS (
    SELECT *, timestamp_ms < max(timestamp_ms) OVER (PARTITION BY symbol ORDER BY doc_id) AS late
    FROM predictions WHERE {EVALUABLE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp_ms ORDER BY doc_id) = 1),
{judged("observed")}
SELECT symbol, timestamp_ms, doc_id, prev_close, hit, late,
       {running_accuracy_columns("ORDER BY timestamp_ms, ingest_ts DESC NULLS LAST, symbol")}
FROM judged"""

MODEL_SWAP_STREAM = f"""
SELECT message_id, first.symbol, first.timestamp_ms,
       if(message_id >= (SELECT min(message_id) FROM candle_messages WHERE broker_ts >= {PREVIOUS_RUN_AT_SQL}), 2, 1)
           AS model_version,
       if(message_id >= (SELECT min(message_id) FROM candle_messages WHERE broker_ts >= {PREVIOUS_RUN_AT_SQL}),
          second.prediction, first.prediction) AS prediction
FROM ({STREAM_SCORE}) AS first JOIN ({STREAM_SCORE_FEATURES}) AS second USING (message_id)"""

SCORE_THEN_SERVE = f"""WITH predictions AS MATERIALIZED (
    SELECT message_id AS doc_id, * FROM ({STREAM_SCORE})
    JOIN (WITH {MESSAGE_CTES} SELECT message_id, ingest_ts FROM messages) USING (message_id))
{panels_sql(recent(360), 5 * MINUTE_MS, top_size=20, board_size=50)}"""
