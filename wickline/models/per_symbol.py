"""One direction model per symbol.

Spark aggregates each symbol's rows into a histogram of counts per combination of quantile bins, so a training task
gets at most BINS ** 4 cells per symbol regardless of row count. Scoring shards each symbol by timestamp hash.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count, count_if, expr, pmod, xxhash64

from wickline.models import small_trees
from wickline.models.ensemble import DirectionModel
from wickline.models.scaler import Scaler
from wickline.models.training import Boosting, bin_tops
from wickline.operators.lookups import join_lookup_by_symbol
from wickline.schemas import FEATURES
from wickline.session import get_shuffle_partitions
from wickline.sources.scratch import materialize

# Upper bound on the average number of rows per call to the scoring function.
ROWS_PER_SHARD = 100_000

# Pickle the tree module by value so workers don't need the package installed.
cloudpickle.register_pickle_by_value(small_trees)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def train_per_symbol(df: DataFrame, boosting: Boosting = Boosting()) -> DataFrame:
    """Train on each symbol's rows separately. Return `symbol` and `model`, a `DirectionModel` serialized as JSON."""
    bin_bounds = materialize(df.groupBy("symbol").agg(bin_tops(FEATURES).alias("tops")))
    bin_cols = {
        f"bin_{name}": expr(f"size(filter(tops[{feature_idx}], top -> top < {name}))")
        for feature_idx, name in enumerate(FEATURES)
    }
    bin_names = list(bin_cols)
    histogram = (
        join_lookup_by_symbol(df, bin_bounds)
        .withColumns(bin_cols)
        .groupBy("symbol", *bin_names)
        .agg(
            count_if(col("target") == 1).alias("rises"),
            count_if(col("target") == 0).alias("others"),
        )
    )
    settings = asdict(boosting)
    identity_scaler = Scaler(
        FEATURES, (0.0,) * len(FEATURES), (1.0,) * len(FEATURES)
    ).to_document()

    def fit_symbol(
        key: tuple, histogram_pdf: pd.DataFrame, bounds_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        sorted_pdf = histogram_pdf.sort_values(bin_names)
        edges = [
            np.nextafter(np.asarray(values, dtype=float), np.inf)
            for values in bounds_pdf["tops"].iloc[0]
        ]
        class_counts = sorted_pdf["rises"].to_numpy(), sorted_pdf["others"].to_numpy()
        trees = small_trees.fit_boosted_trees(
            sorted_pdf[bin_names].to_numpy(), *class_counts, edges, settings
        )
        model_json = json.dumps(
            {"scaler": identity_scaler, "settings": settings, "trees": trees}
        )
        return pd.DataFrame({"symbol": key, "model": [model_json]})

    return (
        _repartition_and_group(histogram, "symbol")
        .cogroup(_repartition_and_group(bin_bounds, "symbol"))
        .applyInPandas(fit_symbol, "symbol string, model string")
    )


def load_symbol_model(models: DataFrame, symbol: str) -> DirectionModel:
    """Load one symbol's model from a table of per-symbol models."""
    row = models.where(col("symbol") == symbol).select("model").first()
    if row is None:
        raise LookupError(f"there is no model for {symbol!r}")
    return DirectionModel.from_document(json.loads(row.model))


def score_per_symbol(
    df: DataFrame, models: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Add `margin` to each complete row using its symbol's model, or null if the symbol has no model.

    Each symbol is hash-partitioned into shards in proportion to its row count, and its model is replicated to each.
    """
    shard_counts = df.groupBy("symbol").agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    sharded = join_lookup_by_symbol(df, shard_counts).withColumn(
        "_shard", pmod(xxhash64("timestamp_ms"), "_shards")
    )
    replicas = models.join(shard_counts, "symbol").selectExpr(
        "symbol", "explode(sequence(0L, _shards - 1)) as _shard", "model"
    )
    columns, features = df.columns, list(FEATURES)

    def score_shard(shard_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        if model_pdf.empty:
            return shard_pdf[columns].assign(margin=np.nan)
        trees = json.loads(model_pdf["model"].iloc[0])["trees"]
        return shard_pdf[columns].assign(
            margin=small_trees.predict_margins(trees, shard_pdf[features].to_numpy())
        )

    cogrouped = _repartition_and_group(sharded, "symbol", "_shard").cogroup(
        _repartition_and_group(replicas, "symbol", "_shard")
    )
    return cogrouped.applyInPandas(score_shard, f"{df.schema.toDDL()}, margin double")
