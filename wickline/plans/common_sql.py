"""Shared CTEs and expressions for the DuckDB reference queries.

The queries use plain windows partitioned by symbol and share no code with the Spark jobs they validate.
"""

from wickline.plans import CAPTURED_AT, PREVIOUS_RUN_AT
from wickline.schemas import OHLCV

CAPTURED_AT_SQL = f"TIMESTAMPTZ '{CAPTURED_AT.isoformat(' ')}'"
PREVIOUS_RUN_AT_SQL = f"TIMESTAMPTZ '{PREVIOUS_RUN_AT.isoformat(' ')}'"
OHLCV_COLUMNS = "open, high, low, close, volume"
FEATURE_COLUMNS = "returns, ma_5, ma_20, volatility"
PRICE_COLUMNS = "open, high, low, close"
SERIES_WINDOW = "(PARTITION BY symbol ORDER BY timestamp_ms)"

OHLCV_AGGREGATES = """
    first(open ORDER BY timestamp_ms) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY timestamp_ms) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume"""


def expand_ohlcv_template(template: str, separator: str = ", ") -> str:
    """Format the template with each OHLCV column's name and kline position, and join the results."""
    return separator.join(
        template.format(name=name, position=position)
        for position, name in enumerate(OHLCV, 1)
    )


def bucket(millis: str, width_ms: int) -> str:
    """Return SQL that floors epoch milliseconds to the start of their bucket."""
    return f"({millis} - ({millis} % {width_ms} + {width_ms}) % {width_ms})"


def epoch_millis(timestamp: str) -> str:
    """Return SQL that floors a timestamp to epoch milliseconds, unlike `epoch_ms`, which rounds to the nearest."""
    return f"({bucket(f'epoch_us({timestamp})', 1000)} // 1000)"


def utc_date(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"make_timestamp({millis} * 1000)::DATE"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def hit(earlier_close: str, later_close: str) -> str:
    """Return SQL that checks whether the prediction matches the price direction between two closes."""
    return f"(prediction = 'UP' AND {later_close} > {earlier_close} OR prediction = 'DOWN' AND {later_close} < {earlier_close})"


def candles(name: str = "candles", history_filter: str = "true") -> str:
    """Build a CTE with the latest version of each candle among the rows matching `history_filter`."""
    return f"""{name} AS (
    SELECT symbol, epoch_ms(open_time) AS timestamp_ms, row_id,
           {expand_ohlcv_template("CASE WHEN isfinite({name}) THEN {name} END AS {name}")}
    FROM candle_history WHERE symbol IS NOT NULL AND open_time IS NOT NULL AND {history_filter}
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY row_id DESC) = 1)"""


def featured(name: str = "featured", source: str = "candles") -> str:
    """Build a CTE that adds rolling features to a candle series."""
    return f"""{name} AS (
    SELECT *, CASE WHEN count(close) OVER five = 5 THEN avg(close) OVER five END AS ma_5,
              CASE WHEN count(close) OVER twenty = 20 THEN avg(close) OVER twenty END AS ma_20,
              CASE WHEN count(returns) OVER ten = 10 THEN stddev_samp(returns) OVER ten END AS volatility
    FROM (SELECT *, close / nullif(lag(close) OVER {SERIES_WINDOW}, 0) - 1 AS returns FROM {source})
    WINDOW five AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS 4 PRECEDING),
           ten AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS 9 PRECEDING),
           twenty AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS 19 PRECEDING))"""


def training(prefix: str = "", history_filter: str = "true") -> str:
    """Build the `candles`, `featured`, `complete` and `training` CTEs, prepending `prefix` to each name."""
    return f"""{candles(f"{prefix}candles", history_filter)}, {featured(f"{prefix}featured", f"{prefix}candles")},
{prefix}complete AS (
    SELECT * EXCLUDE (row_id), lead(close, 5) OVER {SERIES_WINDOW} AS future_close FROM {prefix}featured
    WHERE list_count([{OHLCV_COLUMNS}, {FEATURE_COLUMNS}]) = 9),
{prefix}training AS (
    SELECT *, (future_close > close)::INT AS target FROM {prefix}complete WHERE future_close IS NOT NULL)"""


def scored(name: str, source: str, model_name: str, inputs: str) -> str:
    """Build CTEs that add a stored model's `margin` to `source`, or null if any of the four inputs is null."""
    return f"""{name}_scaler AS (
    SELECT list(center ORDER BY input_no) AS centers, list(spread ORDER BY input_no) AS spreads
    FROM model_scalers WHERE model_name = '{model_name}'),
{name}_nodes AS (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
{name}_rows AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM {source}),
{name}_margins AS (
    WITH RECURSIVE walk AS (
        SELECT row_key, unnest((SELECT list(tree_no) FROM {name}_nodes WHERE node_no = 0)) AS tree_no, 0 AS node_no,
               list_transform([{inputs}], lambda x, i: (x - centers[i]) / spreads[i]) AS scaled
        FROM (SELECT *, (SELECT centers FROM {name}_scaler) AS centers, (SELECT spreads FROM {name}_scaler) AS spreads
              FROM {name}_rows WHERE list_count([{inputs}]) = 4)
        UNION ALL
        SELECT row_key, tree_no, 2 * node_no + if(scaled[input_no + 1] < node_value, 1, 2), scaled
        FROM walk JOIN {name}_nodes USING (tree_no, node_no) WHERE input_no >= 0)
    SELECT row_key, sum(node_value) AS margin
    FROM walk JOIN {name}_nodes USING (tree_no, node_no) WHERE input_no < 0 GROUP BY row_key),
{name} AS (SELECT * EXCLUDE (row_key) FROM {name}_rows LEFT JOIN {name}_margins USING (row_key))"""


def number(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if invalid."""
    return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def parse_integer(text: str) -> str:
    """Return SQL that parses text as an integer, or null if invalid."""
    return f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({text} AS BIGINT) END"


SPLIT_CTES = f"""{training()},
split AS (
    SELECT *, row_number() OVER (ORDER BY timestamp_ms, symbol) AS row_no,
           if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS subset
    FROM training)"""

KLINE_VALUES = expand_ohlcv_template(number("(kline ->> {position})") + " AS {name}")

KLINE_CTES = f"""parsed_pages AS (
    SELECT *, CASE WHEN http_status = 200 AND try(json_type(payload)) = 'ARRAY'
                   THEN try(json_extract(payload, '$[*]')) END AS items,
           coalesce(len(list_filter(items, lambda item: coalesce(json_type(item), '') <> 'ARRAY')) = 0, false) AS good
    FROM (SELECT DISTINCT * FROM kline_pages)),
klines AS (
    SELECT page_id, crawl_id, kline_no::INT AS kline_no, symbol, candle_interval,
           {parse_integer("(kline ->> 0)")} AS timestamp_ms, make_timestamptz(timestamp_ms * 1000) AS open_time,
           {KLINE_VALUES},
           make_timestamptz({parse_integer("(kline ->> 6)")} * 1000) AS close_time,
           {number("(kline ->> 7)")} AS quote_asset_volume, {parse_integer("(kline ->> 8)")} AS num_trades,
           {number("(kline ->> 9)")} AS taker_buy_base, {number("(kline ->> 10)")} AS taker_buy_quote
    FROM (SELECT * EXCLUDE (payload, items), unnest(items) AS kline, generate_subscripts(items, 1) AS kline_no
          FROM parsed_pages WHERE good))"""

LATEST_FETCH_FILTER = """timestamp_ms IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY symbol, candle_interval, timestamp_ms ORDER BY page_id DESC, kline_no DESC) = 1"""

POLLED_CTE = f"""polled AS (
    SELECT * FROM (
        SELECT poll_id, symbol, exchange, polled_at, {parse_integer("(kline ->> 0)")} AS timestamp_ms, {KLINE_VALUES}
        FROM (SELECT DISTINCT *, try(json_extract(payload, '$[0]')) AS kline FROM kline_polls WHERE http_status = 200))
    WHERE timestamp_ms IS NOT NULL AND list_count([{OHLCV_COLUMNS}]) = 5)"""

_NUMERIC_JSON_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_MESSAGE_VALUES = expand_ohlcv_template(
    f"CASE WHEN json_type(body, '{{name}}') IN {_NUMERIC_JSON_TYPES} "
    "THEN nullif(try_cast(body ->> '{name}' AS DOUBLE), 'NaN'::DOUBLE) END AS {name}"
)
_TYPE_MISMATCH_FILTER = expand_ohlcv_template(
    f"nullif(json_type(body, '{{name}}'), 'NULL') NOT IN {_NUMERIC_JSON_TYPES}", " OR "
)

MESSAGE_CTES = f"""texts AS MATERIALIZED (SELECT * REPLACE (try(decode(payload)) AS payload) FROM candle_messages),
messages AS (
    SELECT * EXCLUDE (payload, body),
           CASE WHEN body IS NULL THEN 'unreadable'
                WHEN json_type(body, 'timestamp_ms') NOT IN ('UBIGINT', 'BIGINT', 'NULL') OR {_TYPE_MISMATCH_FILTER}
                THEN 'damaged' ELSE 'ok' END AS quality,
           body ->> 'symbol' AS symbol, body ->> 'exchange' AS exchange, nullif(body ->> '@timestamp', '') AS ts_iso,
           try_cast(ts_iso || if(regexp_matches(ts_iso, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ) AS ingest_ts,
           CASE WHEN json_type(body, 'timestamp_ms') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(body ->> 'timestamp_ms' AS BIGINT) END AS timestamp_ms,
           {_MESSAGE_VALUES}
    FROM (SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body FROM texts))"""

EVALUABLE_FILTER = "symbol <> '' AND prediction <> '' AND timestamp_ms <> 0 AND close <> 0 AND isfinite(close)"


def accepted(source: str, arrival_order: str, condition: str = EVALUABLE_FILTER) -> str:
    """Build a CTE that filters by `condition`, then keeps rows newer than all prior arrivals for their symbol."""
    return f"""accepted AS (
    SELECT * FROM {source} WHERE {condition}
    QUALIFY coalesce(timestamp_ms > max(timestamp_ms) OVER (
        PARTITION BY symbol ORDER BY {arrival_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""


def judged(source: str) -> str:
    """Build a CTE that evaluates each prediction against the previous close, dropping each symbol's first row."""
    return f"""judged AS (
    SELECT *, lag(timestamp_ms) OVER series AS prev_timestamp_ms, lag(close) OVER series AS prev_close,
           lag(prediction) OVER series AS prev_prediction, {hit("prev_close", "close")} AS hit
    FROM {source} WINDOW series AS {SERIES_WINDOW} QUALIFY prev_close IS NOT NULL)"""


def running_accuracy_columns(window: str) -> str:
    """Return SQL for the running `total`, `correct` and `accuracy` columns over an ordered window."""
    return f"""row_number() OVER ({window}) AS total,
    count(*) FILTER (hit) OVER ({window} ROWS UNBOUNDED PRECEDING) AS correct, correct / total AS accuracy"""


def format_iso_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 UTC string with microsecond precision."""
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S.%fZ')"
