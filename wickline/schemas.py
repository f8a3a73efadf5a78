"""Column names and schemas shared across the library."""

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
FEATURES = ("returns", "ma_5", "ma_20", "volatility")
CANDLE_KEY = ("symbol", "timestamp_ms")

# Prediction labels assigned during scoring.
UP = "UP"
DOWN = "DOWN"
UNKNOWN = "UNKNOWN"
ERROR = "ERROR"

OHLCV_FIELDS = "open double, high double, low double, close double, volume double"
FEATURE_FIELDS = "returns double, ma_5 double, ma_20 double, volatility double"
TRADE_FIELDS = "quote_asset_volume double, num_trades bigint, taker_buy_base double, taker_buy_quote double"

CANDLE_SCHEMA = f"symbol string, timestamp_ms bigint, {OHLCV_FIELDS}"
KLINE_SCHEMA = (
    f"open_time timestamp, {OHLCV_FIELDS}, close_time timestamp, {TRADE_FIELDS}"
)

CANDLE_HISTORY_SCHEMA = (
    f"row_id bigint, symbol string, {KLINE_SCHEMA}, loaded_at timestamp"
)
KLINE_PAGES_SCHEMA = (
    "page_id bigint, crawl_id bigint, symbol string, candle_interval string, page_limit int, start_ms bigint, "
    "fetched_at timestamp, http_status int, payload string"
)
KLINE_POLLS_SCHEMA = "poll_id bigint, symbol string, exchange string, polled_at timestamp, http_status int, payload string"
CRAWL_CURSORS_SCHEMA = "symbol string, next_start_ms bigint, saved_at timestamp"
HISTORY_FILES_SCHEMA = "file_name string, modified_at timestamp, content string"
WATCHLISTS_SCHEMA = "list_id bigint, service string, symbols string, candle_interval string, started_at timestamp"
CANDLE_MESSAGES_SCHEMA = "message_id bigint, topic_partition int, topic_offset bigint, broker_ts timestamp, payload binary"
PREDICTIONS_SCHEMA = (
    "doc_id bigint, symbol string, exchange string, ingest_ts timestamp, timestamp_ms bigint, "
    f"{OHLCV_FIELDS}, prediction string"
)
MODEL_SCALERS_SCHEMA = "scaler_id bigint, model_name string, input_no int, feature string, center double, spread double"
MODEL_NODES_SCHEMA = "node_id bigint, model_name string, tree_no int, node_no int, input_no int, node_value double"
