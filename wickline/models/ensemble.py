"""Direction model: a feature scaler and gradient-boosted trees, scored as a single Spark SQL expression.

Models trained in this project and models imported from scaler and node tables share this representation, so they
are interchangeable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from wickline.functions.payloads import evaluate_once
from wickline.models.scaler import Scaler
from wickline.schemas import DOWN, UNKNOWN, UP
from wickline.sources.files import load_document, save_document

LEAF = -1
# Cap the model size because it is embedded in the query plan and serialized to every task.
MAX_NODES = 50_000

# Maps a node ID to (feature index, threshold) for a split, or (LEAF, value) for a leaf. Node 0 is the root.
# Node n branches to node 2n + 1 if the scaled feature is below the threshold, and to 2n + 2 otherwise.
Tree = dict[int, tuple[int, float]]


def probability(margin: Column) -> Column:
    """Convert a margin to the probability of a price increase using the sigmoid function."""
    return 1 / (1 + exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1 if the margin predicts a price increase, otherwise 0."""
    return (margin > 0).cast("int")


def direction_label(margin: Column) -> Column:
    """Map a margin to UP or DOWN, or to UNKNOWN if it is null."""
    return when(margin.isNull(), UNKNOWN).when(margin > 0, UP).otherwise(DOWN)


def log_loss(margin: Column, target: Column) -> Column:
    """Compute log loss (natural log) for a 0/1 target, using a numerically stable form that avoids overflow."""
    return greatest(margin, lit(0.0)) - margin * target + log1p(exp(-F.abs(margin)))


def _tree_sql(tree: Tree, node_id: int = 0) -> str:
    feature_idx, value = tree[node_id]
    if feature_idx == LEAF:
        return f"{value!r}D"
    return f"if(_z{feature_idx}<{value!r}D,{_tree_sql(tree, 2 * node_id + 1)},{_tree_sql(tree, 2 * node_id + 2)})"


def _sum_trees(trees: Sequence[Tree]) -> Column:
    """Parse trees separately and sum them pairwise, as Spark plans short SQL and shallow expressions much faster."""
    if len(trees) == 1:
        return expr(_tree_sql(trees[0]))
    mid = len(trees) // 2
    return _sum_trees(trees[:mid]) + _sum_trees(trees[mid:])


@dataclass(frozen=True)
class DirectionModel:
    """Tree ensemble over scaled features. A positive margin (sum of a row's leaf values) predicts a price increase."""

    scaler: Scaler
    trees: tuple[Tree, ...]
    # Training settings and feature importances (each feature's share of total split gain), if available.
    settings: dict = field(default_factory=dict)
    gains: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if not 0 < sum(map(len, self.trees)) <= MAX_NODES:
            raise ValueError(f"a model must have from 1 to {MAX_NODES} nodes")

    @classmethod
    def from_tables(
        cls, scalers_df: DataFrame, nodes_df: DataFrame, model_name: str
    ) -> DirectionModel:
        """Load a model from tables with one row per feature and per tree node. Raise if it is missing from either."""
        scaler = Scaler.from_table(scalers_df, model_name)
        df = nodes_df.filter(col("model_name") == model_name).select(
            "tree_no", "node_no", "input_no", "node_value"
        )
        trees: dict[int, Tree] = defaultdict(dict)
        for tree_id, node_id, feature_idx, value in df.take(MAX_NODES + 1):
            trees[tree_id][node_id] = (feature_idx, value)
        if not trees:
            raise LookupError(f"there are no trees for model {model_name!r}")
        return cls(scaler, tuple(trees[tree_id] for tree_id in sorted(trees)))

    @classmethod
    def from_document(cls, document: dict) -> DirectionModel:
        """Deserialize a model from the output of `to_document`."""
        trees = tuple(
            {
                int(node_id): (int(feature_idx), float(value))
                for node_id, feature_idx, value in tree
            }
            for tree in document["trees"]
        )
        scaler = Scaler.from_document(document["scaler"])
        return cls(
            scaler, trees, document["settings"], tuple(document.get("gains", ()))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> DirectionModel:
        """Load the given model version from `model_dir`, defaulting to the latest."""
        document = load_document(spark, model_dir, version)
        if document is None:
            raise FileNotFoundError(f"there is no model in {model_dir}")
        return cls.from_document(document)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns that the model was trained on, in order."""
        return self.scaler.features

    def to_document(self) -> dict:
        """Serialize the model to a JSON-compatible dict."""
        trees = [
            [[node_id, *node] for node_id, node in sorted(tree.items())]
            for tree in self.trees
        ]
        return {
            "scaler": self.scaler.to_document(),
            "settings": self.settings,
            "gains": self.gains,
            "trees": trees,
        }

    def save(self, spark: SparkSession, model_dir: str) -> int:
        """Save the scaler, trees, feature names and settings as the latest model, and return its version."""
        return save_document(spark, model_dir, self.to_document())

    def first_trees(self, num_trees: int) -> DirectionModel:
        """Return a copy of the model truncated to the first `num_trees` boosting iterations."""
        return replace(
            self,
            trees=self.trees[:num_trees],
            settings={**self.settings, "trees": num_trees},
            gains=(),
        )

    def require_features(self, input_cols: Sequence[str]) -> None:
        """Raise unless `input_cols` exactly matches the model's features. Wrong inputs would be scored silently."""
        if self.features != tuple(input_cols):
            raise ValueError(
                f"the model takes {', '.join(self.features)}, but gets {', '.join(input_cols)}"
            )

    def score(
        self,
        df: DataFrame,
        input_cols: Sequence[str] | None = None,
        output_col: str = "margin",
    ) -> DataFrame:
        """Add the margin column, which is null if any input is null. `input_cols` overrides the feature columns."""
        # Non-nullable inputs let the generated code skip a null check at every node.
        scaled = {
            f"_z{i}": coalesce(value, lit(0.0))
            for i, value in enumerate(self.scaler.scale(input_cols))
        }
        # The higher-order function also excludes this projection from whole-stage codegen, which would inline all
        # trees into one method too large for the JVM. Expression codegen splits them into compilable methods.
        has_all_inputs = forall(array(*(input_cols or self.features)), isnotnull)
        margin = when(has_all_inputs, _sum_trees(self.trees))
        scored_df = df.withColumns(scaled).select(*df.columns, margin.alias(output_col))
        return scored_df.withColumn(output_col, evaluate_once(col(output_col)))
