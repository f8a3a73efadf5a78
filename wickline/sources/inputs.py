"""The captured market data: a folder with one `<name>.parquet` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas

INPUT_SCHEMAS = {
    "candle_history": schemas.CANDLE_HISTORY_SCHEMA,
    "kline_pages": schemas.KLINE_PAGES_SCHEMA,
    "kline_polls": schemas.KLINE_POLLS_SCHEMA,
    "crawl_cursors": schemas.CRAWL_CURSORS_SCHEMA,
    "history_files": schemas.HISTORY_FILES_SCHEMA,
    "watchlists": schemas.WATCHLISTS_SCHEMA,
    "candle_messages": schemas.CANDLE_MESSAGES_SCHEMA,
    "predictions": schemas.PREDICTIONS_SCHEMA,
    "model_scalers": schemas.MODEL_SCALERS_SCHEMA,
    "model_nodes": schemas.MODEL_NODES_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
