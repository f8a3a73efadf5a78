"""Entry points that run each job and report against a directory of captured market data.

Each function takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output use a new scratch directory
under `spark.checkpoint.dir` and return the data read back from it; to keep the output, call the job directly or use
the CLI. The `*_sql` modules compute the same results in DuckDB SQL as an independent check.
"""

from datetime import datetime, timezone

# Time the data was captured. Lookback windows use it as the current time.
CAPTURED_AT = datetime(2025, 6, 30, 12, 0, tzinfo=timezone.utc)
# Last run of the periodic jobs before the capture. Incremental jobs treat data that arrived since then as new.
PREVIOUS_RUN_AT = datetime(2025, 6, 30, 11, 30, tzinfo=timezone.utc)
