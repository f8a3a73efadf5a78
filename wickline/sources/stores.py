"""Schemas, keys and partitioning of the tables that the jobs maintain."""

from wickline import schemas
from wickline.schemas import CANDLE_KEY, FEATURE_FIELDS, OHLCV_FIELDS
from wickline.sources.table import TableSpec

_ROLLUP_SCHEMA = f"symbol string, bucket_ms bigint, {OHLCV_FIELDS}, candles bigint"
_OBSERVATION_FIELDS = (
    "doc_id bigint, symbol string, timestamp_ms bigint, close double, prediction string"
)
_RECENT_SCHEMA_TEMPLATE = (
    "symbol string, recent array<struct<timestamp_ms bigint, close double, {}>>"
)
_ACCURACY_FIELDS = "total bigint, correct bigint, accuracy double"

# Candles
CANDLES = TableSpec(schemas.CANDLE_SCHEMA, CANDLE_KEY, time="timestamp_ms")
CLEAN_HISTORY = TableSpec(schemas.CANDLE_HISTORY_SCHEMA)
CRAWLED_CANDLES = TableSpec(
    f"{schemas.CANDLE_SCHEMA}, candle_interval string, page_id bigint, kline_no int",
    ("symbol", "candle_interval", "timestamp_ms"),
    time="timestamp_ms",
)
SYMBOLS = TableSpec("symbol string")
CURSORS = TableSpec("symbol string, next_start_ms bigint", ("symbol",))
INTERVAL_CURSORS = TableSpec(
    "symbol string, candle_interval string, next_start_ms bigint",
    ("symbol", "candle_interval"),
)
ROLLUP = TableSpec(_ROLLUP_SCHEMA, ("symbol", "bucket_ms"), time="bucket_ms")
ROLLUPS = TableSpec(
    f"{_ROLLUP_SCHEMA}, candle_interval string, year int",
    partition_by=("candle_interval", "year"),
)
TRAINING_ROWS = TableSpec(
    f"{schemas.CANDLE_SCHEMA}, {FEATURE_FIELDS}, future_close double, target int",
    CANDLE_KEY,
    time="timestamp_ms",
)

# Messages
TOPIC = TableSpec("message_id bigint, key string, payload binary")
MESSAGE_ARCHIVE_SCHEMA = (
    "message_id bigint, topic_partition int, topic_offset bigint, broker_ts timestamp, quality string, "
    f"{schemas.CANDLE_SCHEMA}, exchange string, ingest_ts timestamp, run_no int"
)
FIRST_ARRIVALS = TableSpec(
    f"symbol string, timestamp_ms bigint, message_id bigint, exchange string, {OHLCV_FIELDS}",
    time="timestamp_ms",
)
SAMPLES = TableSpec(
    f"{schemas.CANDLE_SCHEMA}, message_id bigint", CANDLE_KEY, time="timestamp_ms"
)
RECENT_CLOSES = TableSpec(
    _RECENT_SCHEMA_TEMPLATE.format("message_id bigint"), ("symbol",)
)

# Predictions. The scorers write extra columns, which are omitted when reading with the PREDICTIONS spec.
PREDICTIONS = TableSpec(
    f"{schemas.PREDICTIONS_SCHEMA}, ingest_date date", partition_by=("ingest_date",)
)
PRICE_PREDICTIONS = TableSpec(
    f"{PREDICTIONS.schema}, ts_iso string, arrived_ms bigint",
    partition_by=("ingest_date",),
)
FEATURE_PREDICTIONS = TableSpec(
    f"{PRICE_PREDICTIONS.schema}, {FEATURE_FIELDS}", partition_by=("ingest_date",)
)
VERSIONED_PREDICTIONS = TableSpec(
    f"{FEATURE_PREDICTIONS.schema}, model_version int", partition_by=("ingest_date",)
)
COMPACTED_PREDICTIONS = TableSpec(
    f"{PREDICTIONS.schema}, copies bigint", partition_by=("ingest_date",)
)
HISTORY_PREDICTIONS = TableSpec(
    "symbol string, timestamp_ms bigint, probability double, prediction string"
)
BATCH_LOG = TableSpec(
    "batch_id bigint, records bigint, unreadable bigint, damaged bigint, up_count bigint, down_count bigint, "
    "unknown_count bigint, error_count bigint, rows_written bigint, duration_ms bigint"
)
SYMBOL_MODELS = TableSpec("symbol string, model string")

# Accuracy
RECENT_OBSERVATIONS = TableSpec(
    _RECENT_SCHEMA_TEMPLATE.format("doc_id bigint, prediction string"), ("symbol",)
)
SNAPSHOTS = TableSpec(
    f"{_OBSERVATION_FIELDS}, prev_close double, hit boolean, {_ACCURACY_FIELDS}, written_at timestamp"
)
RUNNING_ACCURACY = TableSpec(
    f"symbol string, timestamp_ms bigint, hit boolean, {_ACCURACY_FIELDS}"
)
EVALUATED_OBSERVATIONS = TableSpec(
    f"{_OBSERVATION_FIELDS}, ingest_ts timestamp, late boolean, prev_close double, hit boolean, {_ACCURACY_FIELDS}",
    CANDLE_KEY,
    time="timestamp_ms",
)
RETRACTIONS = TableSpec(
    f"batch_id bigint, symbol string, timestamp_ms bigint, prev_close double, hit boolean, {_ACCURACY_FIELDS}"
)
FORECASTS = TableSpec(
    f"{_OBSERVATION_FIELDS}, settled_by bigint, future_close double, hit boolean"
)
ACCURACY_SUMMARY = TableSpec(
    f"scope string, symbol string, {_ACCURACY_FIELDS}", ("scope", "symbol")
)

# Dashboard
MINUTE_COUNTS = TableSpec(
    "bucket_ms bigint, symbol string, prediction string, row_count bigint",
    ("bucket_ms", "symbol", "prediction"),
    time="bucket_ms",
)
WINDOW_COUNTS = TableSpec(
    "bucket_ms bigint, prediction string, row_count bigint", ("bucket_ms", "prediction")
)
LATEST_PREDICTIONS = TableSpec(
    f"symbol string, row_count bigint, doc_id bigint, ingest_ts timestamp, exchange string, {OHLCV_FIELDS}, "
    "prediction string",
    ("symbol",),
)

# Rejected input
FAILED_CRAWLS = TableSpec(
    "crawl_id bigint, symbol string, candle_interval string, bad_pages bigint, fault string",
    ("crawl_id", "symbol", "candle_interval"),
)
FAILED_POLLS = TableSpec(
    "poll_id bigint, symbol string, exchange string, polled_at timestamp, fault string",
    ("poll_id",),
)
SKIPPED_FILES = TableSpec(
    "file_name string, outcome string, missing_columns string", ("file_name",)
)
BAD_PAGES = TableSpec(f"{schemas.KLINE_PAGES_SCHEMA}, fault string", ("page_id",))
BAD_MESSAGES = TableSpec(f"{schemas.CANDLE_MESSAGES_SCHEMA}, quality string")
BAD_CANDLES = TableSpec(
    f"{schemas.CANDLE_HISTORY_SCHEMA}, copies bigint, verdict string"
)
