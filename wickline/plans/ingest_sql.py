"""DuckDB SQL equivalents of the queries in `ingest`."""

from wickline.plans.common_sql import (
    KLINE_CTES,
    LATEST_FETCH_FILTER,
    MESSAGE_CTES,
    POLLED_CTE,
    OHLCV_COLUMNS,
    count_where,
    expand_ohlcv_template,
    epoch_millis,
    format_iso_timestamp,
    number,
)

_KLINE = f"""symbol, candle_interval, open_time, {OHLCV_COLUMNS}, close_time, quote_asset_volume, num_trades,
    taker_buy_base, taker_buy_quote"""

KLINE_DECODE = f"WITH {KLINE_CTES} SELECT page_id, kline_no, {_KLINE} FROM klines"

CRAWL_REPORT = f"""WITH {KLINE_CTES},
page_ends AS (SELECT page_id, max(timestamp_ms) AS last_ms FROM klines GROUP BY page_id)
SELECT crawl_id, symbol, candle_interval, count(*) AS pages, {count_where("NOT good")} AS bad_pages,
       coalesce(sum(len(items)) FILTER (good), 0)::BIGINT AS klines,
       CASE WHEN NOT bool_and(good) THEN 'failed'
            WHEN last(len(items) < page_limit ORDER BY page_id) THEN 'complete' ELSE 'unfinished' END AS outcome,
       max(last_ms) + 1 AS next_start_ms
FROM parsed_pages LEFT JOIN page_ends USING (page_id) GROUP BY crawl_id, symbol, candle_interval"""

HISTORY_CRAWL = f"""WITH {KLINE_CTES}
SELECT {_KLINE} FROM klines
WHERE crawl_id NOT IN (SELECT crawl_id FROM parsed_pages WHERE NOT good) AND {LATEST_FETCH_FILTER}"""

_CELLS = r"""list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))"""
_DATE_AND_TIME = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)?"
_LINE_VALUES = expand_ohlcv_template(
    number("cells[list_position(header, '{name}')]") + " AS {name}"
)

_FILES = f"""parsed_files AS (
    SELECT file_name, list_transform(
        list_filter(string_split_regex(ltrim(content, chr(65279)), '\\r?\\n'), lambda line: line <> ''),
        lambda line: {_CELLS}) AS lines
    FROM history_files),
headed_files AS (
    SELECT *, list_transform(lines[1], lambda name: if(name = 'open_time', 'timestamp', name)) AS header
    FROM parsed_files),
checked_files AS (
    SELECT *, array_to_string(list_filter(['timestamp', 'open', 'high', 'low', 'close', 'volume'],
                                          lambda name: NOT list_contains(header, name)), ',') AS missing
    FROM headed_files),
files AS (
    SELECT *, CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN header IS NULL THEN 'unreadable'
                   WHEN missing <> '' THEN 'rejected' ELSE 'loaded' END AS outcome
    FROM checked_files),
data_lines AS (
    SELECT file_name,
           if(list_contains(header, 'symbol'), nullif(cells[list_position(header, 'symbol')], ''),
              split_part(file_name, '_', 1)) AS symbol,
           cells[list_position(header, 'timestamp')] AS time_cell,
           CASE WHEN regexp_full_match(time_cell, '[0-9]+') THEN try_cast(time_cell AS BIGINT)
                WHEN regexp_full_match(time_cell, '{_DATE_AND_TIME}')
                THEN {epoch_millis("try_cast(time_cell AS TIMESTAMP)")} END AS timestamp_ms,
           {_LINE_VALUES}
    FROM (SELECT file_name, header, unnest(lines[2:]) AS cells FROM files WHERE outcome = 'loaded'))"""

HISTORY_LOAD = f"WITH {_FILES} SELECT * EXCLUDE (time_cell) FROM data_lines WHERE timestamp_ms IS NOT NULL"

HISTORY_FILE_AUDIT = f"""WITH {_FILES},
counts AS (SELECT file_name, count(*) AS all_lines, count(timestamp_ms) AS timed FROM data_lines GROUP BY file_name)
SELECT file_name, outcome, if(outcome = 'rejected', missing, NULL) AS missing_columns,
       coalesce(timed, 0) AS rows_loaded, coalesce(all_lines - timed, 0) AS rows_dropped
FROM files LEFT JOIN counts USING (file_name)"""

LOAD_SUMMARY = f"""
SELECT count(*) AS files_found, {count_where("outcome <> 'loaded'")} AS files_skipped,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded, coalesce(sum(rows_dropped), 0)::BIGINT AS rows_dropped
FROM ({HISTORY_FILE_AUDIT}) WHERE outcome <> 'ignored'"""

ENTRIES = r"""entries AS (
    SELECT * REPLACE (regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS entry)
    FROM (SELECT list_id, service, candle_interval, unnest(string_split(symbols, ',')) AS entry,
                 generate_subscripts(string_split(symbols, ','), 1)::INT AS entry_no
          FROM watchlists))"""

WATCHLIST_SYMBOLS = f"""WITH {ENTRIES}
SELECT list_id, entry_no, service, if(service = 'crawler', upper(entry), entry) AS symbol,
       replace(symbol, '/', '') AS pair,
       if(service = 'crawler', replace(symbol, '/', '_') || '_' || coalesce(candle_interval, '1m') || '.csv', NULL)
           AS file_name
FROM entries WHERE entry <> ''"""

CRAWL_REQUESTS = f"""
SELECT symbol, candle_interval, pair, file_name, max(next_start_ms) FILTER (outcome <> 'failed') AS start_ms,
       1000 AS page_limit
FROM (SELECT symbol, pair, file_name, coalesce(candle_interval, '1m') AS candle_interval
      FROM ({WATCHLIST_SYMBOLS}) JOIN watchlists USING (list_id, service) WHERE service = 'crawler')
LEFT JOIN ({CRAWL_REPORT}) USING (symbol, candle_interval) GROUP BY ALL"""

WATCHLIST_CRAWL = f"""WITH reported AS ({CRAWL_REPORT}),
tried AS (
    SELECT symbol, candle_interval, count(*) AS n_crawls,
           count(*) FILTER (crawl_id IN (SELECT crawl_id FROM reported WHERE outcome = 'failed')) AS n_failed
    FROM reported GROUP BY symbol, candle_interval),
saved AS (
    SELECT symbol, candle_interval, count(*) AS n_candles, epoch_ms(min(open_time)) AS first_ms,
           epoch_ms(max(open_time)) AS last_ms, last(close ORDER BY open_time) AS last_close
    FROM ({HISTORY_CRAWL}) GROUP BY symbol, candle_interval)
SELECT symbol, candle_interval,
       CASE WHEN n_crawls IS NULL THEN 'missing' WHEN n_crawls = n_failed THEN 'failed' ELSE 'saved' END AS outcome,
       coalesce(n_crawls, 0) AS crawls, coalesce(n_failed, 0) AS failed_crawls, coalesce(n_candles, 0) AS candles,
       first_ms, last_ms, last_close
FROM ({CRAWL_REQUESTS})
LEFT JOIN tried USING (symbol, candle_interval) LEFT JOIN saved USING (symbol, candle_interval)"""

CANDLE_PUBLISH = f"""WITH {POLLED_CTE}
SELECT symbol, exchange, {format_iso_timestamp("polled_at")} AS ts_iso, timestamp_ms, {OHLCV_COLUMNS} FROM polled"""

MESSAGE_DECODE = f"""WITH {MESSAGE_CTES}
SELECT message_id, quality, symbol, exchange, ingest_ts, timestamp_ms, {OHLCV_COLUMNS} FROM messages"""
