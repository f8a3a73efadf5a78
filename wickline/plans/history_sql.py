"""DuckDB SQL equivalents of the queries in `history`."""

from wickline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from wickline.plans.common_sql import (
    KLINE_CTES,
    LATEST_FETCH_FILTER,
    PREVIOUS_RUN_AT_SQL,
    OHLCV_AGGREGATES,
    SERIES_WINDOW,
    OHLCV_COLUMNS,
    bucket,
    candles,
    count_where,
    expand_ohlcv_template,
)

_HOUR = bucket("timestamp_ms", HOUR_MS)
_ALL_FINITE = expand_ohlcv_template("isfinite({name})", " AND ")

LATEST_CANDLE = f"""WITH {candles()}
SELECT * FROM candles QUALIFY timestamp_ms = max(timestamp_ms) OVER (PARTITION BY symbol)"""

HISTORY_GAPS = f"""WITH {candles()},
minutes AS (SELECT DISTINCT symbol, {bucket("timestamp_ms", MINUTE_MS)} AS timestamp_ms FROM candles)
SELECT symbol, lag(timestamp_ms) OVER {SERIES_WINDOW} + {MINUTE_MS} AS start_ms, timestamp_ms - {MINUTE_MS} AS end_ms,
       (end_ms - start_ms) // {MINUTE_MS} + 1 AS missing_minutes, (missing_minutes + 999) // 1000 AS pages_needed
FROM minutes QUALIFY start_ms <= end_ms"""

CANDLE_VALIDATION = f"""
SELECT row_id, symbol, open_time, count(*) OVER (PARTITION BY row_id) AS copies,
       CASE WHEN coalesce(symbol, '') = '' OR open_time IS NULL THEN 'no_key'
            WHEN row_id < max(row_id) OVER (PARTITION BY symbol, open_time) THEN 'superseded'
            WHEN epoch_ms(open_time) % {MINUTE_MS} <> 0 THEN 'off_minute'
            WHEN ({_ALL_FINITE}) IS NOT TRUE THEN 'incomplete'
            WHEN least(open, high, low, close) <= 0 OR volume < 0 THEN 'bad_sign'
            WHEN high < open OR high < close OR low > open OR low > close THEN 'bad_range'
            ELSE 'ok' END AS verdict
FROM candle_history QUALIFY row_number() OVER (PARTITION BY row_id) = 1"""

_UNREAD = f"""{candles()},
cursors AS (SELECT symbol, max(next_start_ms) AS cursor_ms FROM crawl_cursors GROUP BY symbol),
unread AS (
    SELECT *, row_number() OVER {SERIES_WINDOW} AS place FROM candles LEFT JOIN cursors USING (symbol)
    WHERE cursor_ms IS NULL OR timestamp_ms >= cursor_ms)"""

INCREMENTAL_SCAN = f"""WITH {_UNREAD}
SELECT symbol, timestamp_ms, place::INT AS row_no, {OHLCV_COLUMNS},
       max(timestamp_ms) OVER (PARTITION BY symbol) + 1 AS next_start_ms,
       count(*) OVER (PARTITION BY symbol) < 1000 AS finished
FROM unread WHERE place <= 1000"""

PAGED_BACKFILL = f"""WITH {_UNREAD},
sizes AS (
    SELECT symbol, count(place) AS size FROM candles LEFT JOIN unread USING (symbol, timestamp_ms) GROUP BY symbol),
requests AS (SELECT symbol, unnest(generate_series(1, size // 1000 + 1)) AS page_no FROM sizes),
contents AS (
    SELECT symbol, (place - 1) // 1000 + 1 AS page_no, count(*) AS size, min(timestamp_ms) AS first_ms,
           max(timestamp_ms) AS last_ms
    FROM unread GROUP BY ALL)
SELECT symbol, page_no::INT AS page_no,
       coalesce(lag(last_ms) OVER (PARTITION BY symbol ORDER BY page_no) + 1, cursor_ms) AS start_ms,
       coalesce(size, 0)::INT AS candles, first_ms, last_ms, coalesce(last_ms + 1, start_ms) AS next_start_ms
FROM requests LEFT JOIN contents USING (symbol, page_no) LEFT JOIN cursors USING (symbol)"""

HISTORY_UPSERT = f"""WITH {candles()}, {KLINE_CTES},
crawled AS (SELECT * FROM klines WHERE candle_interval = '1m' AND {LATEST_FETCH_FILTER})
SELECT symbol, timestamp_ms, {expand_ohlcv_template("if(page_id IS NULL, candles.{name}, crawled.{name}) AS {name}")},
       CASE WHEN row_id IS NULL THEN 'inserted' WHEN page_id IS NULL THEN 'kept'
            WHEN {expand_ohlcv_template("candles.{name} IS NOT DISTINCT FROM crawled.{name}", " AND ")} THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM candles FULL JOIN crawled USING (symbol, timestamp_ms)"""

HISTORY_ROLLUP = f"""WITH {candles()},
bucketed AS (
    SELECT *, '1h' AS candle_interval, {_HOUR} AS bucket_ms FROM candles
    UNION ALL SELECT *, '1d', {bucket("timestamp_ms", DAY_MS)} FROM candles)
SELECT symbol, candle_interval, bucket_ms, {OHLCV_AGGREGATES}, count(*) AS candles FROM bucketed GROUP BY ALL"""

ROLLUP_REFRESH = f"""WITH {candles()},
hourly AS (SELECT symbol, {_HOUR} AS bucket_ms, {OHLCV_AGGREGATES}, count(*) AS candles FROM candles GROUP BY ALL),
kinds AS (
    SELECT symbol, {bucket("epoch_ms(open_time)", HOUR_MS)} AS bucket_ms,
           CASE WHEN max(loaded_at) < {PREVIOUS_RUN_AT_SQL} THEN 'kept' WHEN min(loaded_at) < {PREVIOUS_RUN_AT_SQL} THEN 'updated'
                ELSE 'inserted' END AS change_kind
    FROM candle_history GROUP BY ALL)
SELECT * FROM hourly JOIN kinds USING (symbol, bucket_ms)"""

_LIVE = f"""live AS (
    SELECT symbol, timestamp_ms, {OHLCV_COLUMNS} FROM predictions
    WHERE symbol IS NOT NULL AND timestamp_ms > 0 AND {_ALL_FINITE}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, timestamp_ms ORDER BY ingest_ts DESC NULLS LAST, doc_id DESC) = 1)"""

SERVING_VIEW = f"""WITH {candles()}, {_LIVE},
blended AS (
    SELECT * EXCLUDE (row_id), false AS is_live FROM candles
    UNION ALL SELECT *, true FROM live ANTI JOIN candles USING (symbol, timestamp_ms))
SELECT symbol, {_HOUR} AS bucket_ms, {OHLCV_AGGREGATES},
       {count_where("NOT is_live")} AS history_candles, {count_where("is_live")} AS live_candles
FROM blended GROUP BY ALL"""

LIVE_HISTORY_RECONCILE = f"""WITH {candles()}, {_LIVE},
finished AS (SELECT * FROM candles WHERE close > 0 AND volume > 0)
SELECT symbol, count(*) AS live_candles, count(row_id) AS matched_candles,
       {count_where("live.close = finished.close")} AS equal_closes,
       avg(abs(live.close - finished.close) / finished.close) AS mean_close_error,
       max(abs(live.close - finished.close) / finished.close) AS max_close_error,
       sum(live.volume) FILTER (row_id IS NOT NULL) / sum(finished.volume) AS volume_seen
FROM live LEFT JOIN finished USING (symbol, timestamp_ms) GROUP BY symbol"""
