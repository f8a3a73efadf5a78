"""Tests for model training, scoring, persistence and selection. Low tree counts keep the tests fast."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.building import pages
from tests.comparing import assert_same_rows
from wickline.functions.times import HOUR_MS
from wickline.models import selection, small_trees
from wickline.models.ensemble import DirectionModel, log_loss
from wickline.models.per_symbol import (
    load_symbol_model,
    score_per_symbol,
    train_per_symbol,
)
from wickline.schemas import FEATURE_FIELDS, FEATURES
from wickline.sources.inputs import read_input
from wickline.sources.scratch import materialize, create_local_df

SCHEMA = f"symbol string, timestamp_ms bigint, target int, {FEATURE_FIELDS}"


def generate_signal_rows(
    symbol: str, num_rows: int, follows: float = 1.0, seed: int = 0
) -> list[tuple]:
    """Generate rows whose target matches the sign of `returns` with probability `follows`. Other features are noise."""
    rng = random.Random(seed)
    signs = [rng.choice([-1, 1]) for _ in range(num_rows)]
    return [
        (
            symbol,
            step * HOUR_MS,
            int((sign > 0) == (rng.random() < follows)),
            sign * rng.choice([0.01, 0.02]),
        )
        + tuple(rng.random() for _ in range(3))
        for step, sign in enumerate(signs)
    ]


def mean_loss(model, df) -> float:
    return model.score(df).agg(avg(log_loss(col("margin"), col("target")))).first()[0]


def test_loading_model_requires_scaler_and_trees(spark, awkward_data):
    scalers_df, nodes_df = (
        read_input(spark, awkward_data, name)
        for name in ("model_scalers", "model_nodes")
    )
    with pytest.raises(LookupError, match="no scaler"):
        DirectionModel.from_tables(scalers_df.limit(0), nodes_df, "prices")
    with pytest.raises(LookupError, match="no trees"):
        DirectionModel.from_tables(
            scalers_df, nodes_df.filter("model_name = 'features'"), "prices"
        )


@pytest.mark.parametrize(
    ("losses", "best"),
    [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 5], 4), ([3, 2, 1], 3), ([1], 1)],
)
def test_best_step_respects_early_stopping_patience(losses, best):
    assert selection.best_step(losses, patience=2) == best


def test_boosted_trees_converge_to_empirical_log_odds():
    bins = np.array([[0, 0], [0, 1], [1, 0], [1, 1], [2, 1]])
    positives = np.array([900, 100, 300, 800, 500])
    negatives = np.array([100, 900, 700, 200, 500])
    params = {"trees": 200, "max_depth": 3, "rate": 0.2, "subsample": 1.0, "seed": 0}
    trees = small_trees.fit_boosted_trees(
        bins, positives, negatives, [np.array([0.5, 1.5]), np.array([0.5])], params
    )
    assert small_trees.predict_margins(trees, bins.astype(float)) == pytest.approx(
        np.log(positives / negatives), abs=1e-3
    )


def test_per_symbol_models_train_and_load_independently(spark):
    always_up = [(*row[:2], 1, *row[3:]) for row in generate_signal_rows("up", 5)]
    train_df = create_local_df(
        spark,
        generate_signal_rows("follows", 300)
        + generate_signal_rows("reverts", 200, follows=0)
        + always_up,
        SCHEMA,
    )
    models_df = materialize(train_per_symbol(train_df))
    unseen_df = create_local_df(spark, generate_signal_rows("unseen", 2), SCHEMA)
    scored_df = materialize(
        score_per_symbol(train_df.union(unseen_df), models_df, rows_per_shard=50)
    )
    outcomes_df = scored_df.groupBy(
        "symbol", (col("margin") > 0).cast("int") == col("target")
    ).count()
    assert_same_rows(
        outcomes_df,
        [
            ("follows", True, 300),
            ("reverts", True, 200),
            ("up", True, 5),
            ("unseen", None, 2),
        ],
    )

    symbol_df = train_df.filter("symbol = 'reverts'")
    symbol_model = load_symbol_model(models_df, "reverts")
    assert symbol_model == load_symbol_model(train_per_symbol(symbol_df), "reverts")
    assert_same_rows(
        symbol_model.score(symbol_df), scored_df.filter("symbol = 'reverts'")
    )
