"""Feature engineering, labelling and model evaluation on the candle history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.refresh import refresh_training_rows
from wickline.jobs.train import backtest_model, score_history, standardize
from wickline.models import diagnostics
from wickline.models.ensemble import DirectionModel
from wickline.models.scaler import Scaler
from wickline.operators import features
from wickline.operators.splits import Split, mark_purged, numbered_split, split_by_time
from wickline.plans import PREVIOUS_RUN_AT
from wickline.plans.history import read_current_candles
from wickline.schemas import CANDLE_KEY, FEATURES, PRICES
from wickline.sources import stores
from wickline.sources.inputs import read_input
from wickline.sources.scratch import create_scratch_folder


def load_stored_model(spark: SparkSession, data_dir: str, name: str) -> DirectionModel:
    """Load the stored 'prices' or 'features' model. Fails if its scaler or trees are missing."""
    scalers, nodes = (
        read_input(spark, data_dir, table) for table in ("model_scalers", "model_nodes")
    )
    return DirectionModel.from_tables(scalers, nodes, name)


def split_history(spark: SparkSession, data_dir: str, *inputs: str) -> Split:
    """Split the training table's keys, target and given inputs by time, holding out the latest 20% of rows."""
    return split_by_time(
        training_table(spark, data_dir).select(*CANDLE_KEY, "target", *inputs)
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's return, moving averages over 5 and 20 closes, and volatility over 10 returns."""
    return features.with_features(read_current_candles(spark, data_dir)).select(
        *CANDLE_KEY, "close", *FEATURES
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles with complete features, labelled by whether the price is higher five candles later."""
    return features.training_rows(read_current_candles(spark, data_dir))


def training_table_refresh(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN_AT
) -> DataFrame:
    """Write the training table as of the previous run, refresh it, and return each row with its `change_kind`."""
    history = read_input(spark, data_dir, "candle_history")
    table = stores.TRAINING_ROWS.at(
        spark, create_scratch_folder(spark, "training-rows")
    )
    refresh_training_rows(history, table, loaded_before=previous_run)
    changes = refresh_training_rows(history, table)
    training_df = table.read().select(*CANDLE_KEY, *FEATURES, "target")
    return training_df.join(changes, table.keys, "full").fillna(
        {"change_kind": "retained"}
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's class balance and candle counts after warm-up and labelling."""
    return features.label_balance(read_current_candles(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table chronologically, flagging train rows whose label horizon may overlap the test set."""
    return mark_purged(
        numbered_split(training_table(spark, data_dir).select(*CANDLE_KEY, "target"))
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all rows with a saved scaler fitted on the training set only."""
    scaled_df = standardize(
        split_history(spark, data_dir, *FEATURES),
        create_scratch_folder(spark, "scaler"),
    )
    return scaled_df.select(*CANDLE_KEY, "subset", *[f"{name}_z" for name in FEATURES])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift relative to the stored scaler's statistics."""
    scaler = Scaler.from_table(read_input(spark, data_dir, "model_scalers"), "features")
    return diagnostics.feature_drift(rolling_features(spark, data_dir), scaler)


def history_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored feature model's prediction for every historical candle to a table, and read it back."""
    table = stores.HISTORY_PREDICTIONS.at(
        spark, create_scratch_folder(spark, "history-predictions")
    )
    score_history(
        read_current_candles(spark, data_dir),
        load_stored_model(spark, data_dir, "features"),
        table,
    )
    return table.read()


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored feature model against buy-and-hold, reporting equity and drawdown per symbol and date."""
    return backtest_model(
        read_current_candles(spark, data_dir),
        load_stored_model(spark, data_dir, "features"),
    )


def backtest_with_fees(
    spark: SparkSession, data_dir: str, fee: float = 0.001
) -> DataFrame:
    """Run the signal backtest with a fee on each buy and sell to measure performance net of transaction costs."""
    return backtest_model(
        read_current_candles(spark, data_dir),
        load_stored_model(spark, data_dir, "features"),
        fee,
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and accuracy for both stored models on the latest 20% of the labelled history."""
    models = {
        name: load_stored_model(spark, data_dir, name)
        for name in ("prices", "features")
    }
    return diagnostics.compare_models(
        split_history(spark, data_dir, *PRICES, *FEATURES).test, models
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per symbol when the stored feature model gets raw prices instead of features."""
    return diagnostics.serving_skew(
        training_table(spark, data_dir), load_stored_model(spark, data_dir, "features")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored feature model's probabilities with the observed rate of price increases in 20 bins."""
    return diagnostics.calibration(
        training_table(spark, data_dir), load_stored_model(spark, data_dir, "features")
    )
