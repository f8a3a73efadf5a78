"""Market candle analytics on Spark: ingest, features, direction models, live scoring and dashboards."""

__version__ = "0.1.0"
