"""DuckDB reference SQL for the queries in `features`."""

from wickline import schemas
from wickline.plans.common_sql import (
    FEATURE_COLUMNS,
    PREVIOUS_RUN_AT_SQL,
    PRICE_COLUMNS,
    SPLIT_CTES,
    candles,
    count_where,
    featured,
    scored,
    training,
    utc_date,
)

ROLLING_FEATURES = f"WITH {candles()}, {featured()} SELECT symbol, timestamp_ms, close, {FEATURE_COLUMNS} FROM featured"

TRAINING_TABLE = f"WITH {training()} SELECT * FROM training"

TRAINING_TABLE_REFRESH = f"""WITH {training()}, {training("old_", f"loaded_at < {PREVIOUS_RUN_AT_SQL}")}
SELECT symbol, timestamp_ms, {FEATURE_COLUMNS}, target,
       CASE WHEN old_target IS NULL THEN 'inserted' WHEN target IS NULL THEN 'deleted'
            WHEN target <> old_target THEN 'relabelled' ELSE 'retained' END AS change_kind
FROM training
FULL JOIN (SELECT symbol, timestamp_ms, target AS old_target FROM old_training) USING (symbol, timestamp_ms)"""

LABEL_BALANCE = f"""WITH {training()}
SELECT symbol, count(*) AS candles, count(complete.close) AS complete_rows, count(future_close) AS labelled_rows,
       {count_where("future_close > complete.close")} AS up_rows,
       {count_where("future_close = complete.close")} AS flat_rows,
       {count_where("future_close < complete.close")} AS down_rows,
       greatest(up_rows, flat_rows + down_rows) / nullif(labelled_rows, 0) AS majority_accuracy
FROM candles LEFT JOIN complete USING (symbol, timestamp_ms) GROUP BY symbol"""

ORDERED_SPLIT = f"""WITH {SPLIT_CTES}
SELECT symbol, timestamp_ms, target, row_no, subset,
       subset = 'train' AND row_number() OVER (PARTITION BY symbol, subset ORDER BY timestamp_ms DESC) <= 5 AS purged
FROM split"""

_STANDARDIZED = ", ".join(
    f"""({name} - avg({name}) FILTER (subset = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (subset = 'train') OVER (), 0), 1) AS {name}_z"""
    for name in schemas.FEATURES
)

FEATURE_SCALING = (
    f"WITH {SPLIT_CTES} SELECT symbol, timestamp_ms, subset, {_STANDARDIZED} FROM split"
)

FEATURE_DRIFT = f"""WITH {candles()}, {featured()},
feature_values AS (
    SELECT {utc_date("timestamp_ms")} AS candle_date, unnest({list(schemas.FEATURES)}) AS feature,
           unnest([{FEATURE_COLUMNS}]) AS amount
    FROM featured WHERE list_count([{FEATURE_COLUMNS}]) = 4)
SELECT candle_date, feature, count(*) AS row_count, avg(z) AS mean_z, stddev_pop(z) AS std_z,
       {count_where("abs(z) > 3")} AS outliers
FROM (SELECT *, (amount - center) / spread AS z FROM feature_values JOIN model_scalers USING (feature)
      WHERE model_name = 'features')
GROUP BY ALL"""

HISTORY_SCORING = f"""WITH {candles()}, {featured()}, {scored("scored", "featured", "features", FEATURE_COLUMNS)}
SELECT symbol, timestamp_ms, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN margin > 0 THEN 'UP' WHEN margin <= 0 THEN 'DOWN' ELSE 'UNKNOWN' END AS prediction
FROM scored"""

SIGNAL_BACKTEST = f"""WITH {candles()}, {featured()}, {scored("scored", "featured", "features", FEATURE_COLUMNS)},
steps AS (
    SELECT symbol, timestamp_ms, close / lag(close) OVER series AS factor,
           coalesce(lag(margin) OVER series > 0, false) AS held
    FROM scored WHERE close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp_ms) QUALIFY factor IS NOT NULL),
grown AS (
    SELECT *, product(if(held, factor, 1)) OVER series AS equity, product(factor) OVER series AS always_up_equity
    FROM steps WINDOW series AS (PARTITION BY symbol ORDER BY timestamp_ms)),
fallen AS (
    SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY timestamp_ms)) AS ratio,
           {utc_date("timestamp_ms")} AS candle_date
    FROM grown)
SELECT symbol, candle_date, count(*) AS moves, count(*) FILTER (held) AS held_moves,
       arg_max(equity, timestamp_ms) AS equity, arg_max(always_up_equity, timestamp_ms) AS always_up_equity,
       min(min(ratio)) OVER (PARTITION BY symbol ORDER BY candle_date) AS worst_ratio
FROM fallen GROUP BY symbol, candle_date"""

BACKTEST_WITH_FEES = f"""WITH {candles()}, {featured()}, {scored("scored", "featured", "features", FEATURE_COLUMNS)},
steps AS (
    SELECT symbol, timestamp_ms, close / lag(close) OVER series AS factor,
           coalesce(lag(margin) OVER series > 0, false) AS held
    FROM scored WHERE close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp_ms) QUALIFY factor IS NOT NULL),
orders AS (SELECT *, held <> lag(held, 1, false) OVER (PARTITION BY symbol ORDER BY timestamp_ms) AS traded FROM steps),
grown AS (
    SELECT *, product(if(held, factor, 1) * if(traded, 0.999, 1)) OVER series AS equity,
           product(factor) OVER series AS always_up_equity
    FROM orders WINDOW series AS (PARTITION BY symbol ORDER BY timestamp_ms)),
fallen AS (
    SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY timestamp_ms)) AS ratio,
           {utc_date("timestamp_ms")} AS candle_date
    FROM grown)
SELECT symbol, candle_date, count(*) AS moves, count(*) FILTER (held) AS held_moves, count(*) FILTER (traded) AS trades,
       arg_max(equity, timestamp_ms) AS equity, arg_max(always_up_equity, timestamp_ms) AS always_up_equity,
       min(min(ratio)) OVER (PARTITION BY symbol ORDER BY candle_date) AS worst_ratio
FROM fallen GROUP BY symbol, candle_date"""

HOLDOUT_ACCURACY = f"""WITH {SPLIT_CTES}, held_out AS (SELECT * FROM split WHERE subset = 'test'),
{scored("by_prices", "held_out", "prices", PRICE_COLUMNS)}, {scored("by_features", "held_out", "features", FEATURE_COLUMNS)},
classes AS (
    SELECT 'prices' AS model_name, margin > 0 AS up, target FROM by_prices
    UNION ALL SELECT 'features', margin > 0, target FROM by_features)
SELECT model_name, count(target) AS test_rows,
       {count_where("up AND target = 1")} AS true_up, {count_where("up AND target = 0")} AS false_up,
       {count_where("NOT up AND target = 0")} AS true_down, {count_where("NOT up AND target = 1")} AS false_down,
       (true_up + true_down) / nullif(test_rows, 0) AS accuracy
FROM (SELECT DISTINCT model_name FROM model_scalers) LEFT JOIN classes USING (model_name) GROUP BY model_name"""

SERVING_SKEW = f"""WITH {training()},
{scored("proper", "training", "features", FEATURE_COLUMNS)}, {scored("skewed", "training", "features", PRICE_COLUMNS)}
SELECT symbol, count(*) AS row_count, {count_where("(proper.margin > 0) <> (skewed.margin > 0)")} AS disagreements,
       {count_where("(proper.margin > 0)::INT = proper.target")} AS proper_correct,
       {count_where("(skewed.margin > 0)::INT = proper.target")} AS skewed_correct
FROM proper JOIN skewed USING (symbol, timestamp_ms) GROUP BY symbol"""

SCORE_CALIBRATION = f"""WITH {training()}, {scored("scored", "training", "features", FEATURE_COLUMNS)}
SELECT least(floor(20 * chance), 19)::INT AS band, count(*) AS row_count, {count_where("target = 1")} AS up_rows,
       avg(chance) AS mean_probability, avg(target) AS up_share
FROM (SELECT target, 1 / (1 + exp(-margin)) AS chance FROM scored) GROUP BY band"""
