"""DuckDB reference SQL for the queries in `dashboard`."""

from wickline.functions.times import MINUTE_MS
from wickline.plans.common_sql import (
    CAPTURED_AT_SQL,
    OHLCV_COLUMNS,
    bucket,
    expand_ohlcv_template,
    epoch_millis,
    format_iso_timestamp,
    utc_date,
)
from wickline.plans.ingest_sql import ENTRIES
from wickline.schemas import PRICES

INGEST_MINUTE = bucket(epoch_millis("ingest_ts"), MINUTE_MS)


def recent(minutes: int) -> str:
    return f"ingest_ts BETWEEN {CAPTURED_AT_SQL} - INTERVAL {minutes} MINUTE AND {CAPTURED_AT_SQL}"


def _top_by_count_sql(column: str, size: int, condition: str) -> str:
    return f"""SELECT {column}, count(*) AS row_count,
           row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS row_no
    FROM predictions WHERE {column} IS NOT NULL AND {condition} GROUP BY {column} QUALIFY row_no <= {size}"""


def _timeseries_sql(condition: str, width_ms: int = MINUTE_MS) -> str:
    return f"""SELECT {bucket(epoch_millis("ingest_ts"), width_ms)} AS bucket_ms, prediction, count(*) AS row_count
    FROM predictions WHERE prediction IS NOT NULL AND {condition} GROUP BY bucket_ms, prediction
    QUALIFY row_number() OVER (PARTITION BY bucket_ms ORDER BY row_count DESC, prediction) <= 5"""


def _latest_predictions_sql(size: int) -> str:
    return f"""SELECT symbol, row_number() OVER (ORDER BY ingest_ts DESC NULLS LAST, symbol)::INT AS row_no, row_count,
           ingest_ts, exchange, {OHLCV_COLUMNS}, prediction
    FROM ({_top_by_count_sql("symbol", size, "true")})
    JOIN (SELECT DISTINCT ON (symbol) * FROM predictions ORDER BY ingest_ts DESC NULLS LAST, doc_id DESC)
    USING (symbol)"""


def panels_sql(
    condition: str, width_ms: int = MINUTE_MS, top_size: int = 10, board_size: int = 100
) -> str:
    """Build the query for all four dashboard panels, using `condition` as the lookback filter."""
    return f"""SELECT panel, row_no::BIGINT AS row_no, symbol, prediction, ts, row_count, exchange, {OHLCV_COLUMNS} FROM (
    SELECT 'counts' AS panel, * FROM ({_top_by_count_sql("prediction", 5, condition)})
    UNION ALL BY NAME
    SELECT 'timeseries' AS panel, *, make_timestamptz(bucket_ms * 1000) AS ts,
           row_number() OVER (ORDER BY bucket_ms, prediction) AS row_no
    FROM ({_timeseries_sql(condition, width_ms)})
    UNION ALL BY NAME
    SELECT 'top_symbols' AS panel, * FROM ({_top_by_count_sql("symbol", top_size, condition)})
    UNION ALL BY NAME
    SELECT 'latest' AS panel, * EXCLUDE (row_count), ingest_ts AS ts FROM ({_latest_predictions_sql(board_size)}))"""


def _format_number_sql(column: str, decimals: int) -> str:
    rounded = f"round(if(isfinite({column}), {column}, 0)::VARCHAR::DECIMAL(38, 18), {decimals})"
    return f"""if({rounded} < 0, '-', '') || format('{{:,}}', trunc(abs({rounded}))::HUGEINT)
        || rtrim(rtrim('.' || split_part({rounded}::VARCHAR, '.', 2), '0'), '.') AS {column}_text"""


PREDICTION_COUNTS = _top_by_count_sql("prediction", 5, recent(15))

PREDICTION_TIMESERIES = _timeseries_sql(recent(60))

SERIES_BY_LABEL = f"""SELECT prediction, list(struct_pack(bucket_ms, row_count) ORDER BY bucket_ms) AS points
FROM ({PREDICTION_TIMESERIES}) GROUP BY prediction"""

DENSE_SERIES = f"""WITH series AS ({_timeseries_sql(recent(1440))}),
grid AS (
    SELECT bucket_ms, unnest((SELECT list(DISTINCT prediction) FROM series)) AS prediction
    FROM (SELECT DISTINCT bucket_ms FROM series))
SELECT bucket_ms, prediction, coalesce(row_count, 0) AS row_count,
       dense_rank() OVER (ORDER BY bucket_ms)::INT AS bucket_no,
       dense_rank() OVER (ORDER BY prediction)::INT AS label_no
FROM grid LEFT JOIN series USING (bucket_ms, prediction)"""

TOP_SYMBOLS = _top_by_count_sql("symbol", 10, recent(60))

LATEST_BOARD = _latest_predictions_sql(50)

DASHBOARD_REFRESH = panels_sql(recent(60))

DASHBOARD_ALL_RANGES = " UNION ALL ".join(
    f"""SELECT {minutes} AS lookback_minutes, '{panel}' AS panel, {column} AS label, row_count, row_no
    FROM ({_top_by_count_sql(column, size, recent(minutes))})"""
    for minutes in (15, 60, 360, 1440)
    for panel, column, size in (
        ("counts", "prediction", 5),
        ("top_symbols", "symbol", 10),
    )
)

FEED_HEALTH = f"""WITH {ENTRIES},
configured AS (
    SELECT entry AS symbol, count(DISTINCT list_id) AS lists FROM entries
    WHERE service = 'producer' AND entry <> '' GROUP BY entry)
SELECT symbol, lists, max(ingest_ts) AS last_seen,
       count(DISTINCT {INGEST_MINUTE}) FILTER ({recent(60)} AND ingest_ts < {CAPTURED_AT_SQL}) AS minutes_covered,
       CASE WHEN last_seen IS NULL THEN 'never' WHEN last_seen >= {CAPTURED_AT_SQL} - INTERVAL 15 MINUTE THEN 'live'
            ELSE 'stale' END AS feed_state
FROM configured LEFT JOIN (SELECT * FROM predictions WHERE ingest_ts <= {CAPTURED_AT_SQL}) USING (symbol) GROUP BY symbol, lists"""

PREDICTION_REPORT = f"""
SELECT doc_id, ingest_ts, symbol, coalesce(exchange, '') AS exchange,
       {", ".join(_format_number_sql(name, 6) for name in PRICES)}, {_format_number_sql("volume", 2)}, prediction,
       CASE prediction WHEN 'UP' THEN 'up' WHEN 'DOWN' THEN 'down' ELSE '' END AS style
FROM predictions"""

PREDICTION_LOOKBACK = f"""
SELECT *, {utc_date(epoch_millis("ingest_ts"))} AS ingest_date FROM predictions WHERE {recent(1440)}"""

PREDICTION_COMPACTION = """
SELECT min(doc_id) AS doc_id, * EXCLUDE (doc_id), count(*) AS copies FROM predictions GROUP BY ALL"""

PREDICTION_BULK_EXPORT = f"""
SELECT sha256(json_object('symbol', symbol, 'exchange', exchange, 'ingest_us', epoch_us(ingest_ts),
                          'timestamp_ms', timestamp_ms)::VARCHAR) AS export_id,
       {format_iso_timestamp("ingest_ts")} AS ts_iso, timestamp_ms, symbol, exchange,
       {expand_ohlcv_template("CASE WHEN isfinite({name}) THEN {name} END AS {name}")}, prediction
FROM predictions"""
