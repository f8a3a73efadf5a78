"""Model validation and selection without leakage from the test period."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from wickline.models.diagnostics import is_correct, momentum_accuracy, share
from wickline.models.ensemble import DirectionModel
from wickline.models.training import Boosting, TrainingSet, train
from wickline.operators.splits import Split, Timeline
from wickline.sources.scratch import create_local_df

# A single fit is a long sequence of small jobs that leaves most executors idle, so run several concurrently.
CONCURRENT_FITS = 4

_FOLDS_SCHEMA = "fold int, train_rows bigint, test_rows bigint, test_start_ms bigint, momentum_accuracy double, accuracy double"
_CANDIDATES_SCHEMA = (
    "max_depth int, trees int, fit_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_accuracy double, chosen boolean, test_accuracy double"
)
_LOSS_CURVE_SCHEMA = "round_no int, train_rows bigint, validation_rows bigint, train_loss double, validation_loss double, best boolean"

Setting = TypeVar("Setting")
Outcome = TypeVar("Outcome")


def _run_concurrently(
    spark: SparkSession, func: Callable[[Setting], Outcome], settings: Iterable[Setting]
) -> list[Outcome]:
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]


def accuracy(model: DirectionModel, df: DataFrame) -> float | None:
    """Return the fraction of rows predicted correctly, or None if `df` is empty."""
    return model.score(df).agg(share(is_correct())).first()[0]


def walk_forward(
    df: DataFrame, num_folds: int = 4, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run walk-forward validation over `num_folds` + 1 chronological periods.

    Each period after the first is the test set for a model trained on all earlier periods.
    """
    spark = df.sparkSession
    timeline = Timeline.of(df)
    row_offsets = [
        -(-period * timeline.size // (num_folds + 1)) for period in range(num_folds + 2)
    ]
    is_before = _run_concurrently(spark, timeline.first, row_offsets)

    def evaluate_fold(fold: int) -> tuple:
        model = train(timeline.rows.filter(is_before[fold]), boosting=boosting)
        scored_df = model.score(
            timeline.rows.filter(is_before[fold + 1] & ~is_before[fold])
        )
        metrics = scored_df.agg(
            F.min("timestamp_ms"), momentum_accuracy(), share(is_correct())
        ).first()
        return (
            fold,
            row_offsets[fold],
            row_offsets[fold + 1] - row_offsets[fold],
            *metrics,
        )

    valid_folds = [
        fold
        for fold in range(1, num_folds + 1)
        if 0 < row_offsets[fold] < row_offsets[fold + 1]
    ]
    return create_local_df(
        spark, _run_concurrently(spark, evaluate_fold, valid_folds), _FOLDS_SCHEMA
    )


def tune(
    split: Split,
    model_dir: str,
    depths: Sequence[int] = (2, 4, 6),
    tree_counts: Sequence[int] = (50, 100),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Grid-search depth and tree count, validating on the latest training rows. Test and save only the best model.

    Ties are broken by lower depth, then fewer trees. A smaller ensemble is a prefix of a larger one, so each depth
    is fitted once.
    """
    spark = split.spark
    validation_split = split.for_validation()
    if not validation_split.train_rows:
        return create_local_df(spark, [], _CANDIDATES_SCHEMA)
    training_set = TrainingSet(validation_split.train, lot_budget=boosting.lot_budget)

    def evaluate_depth(
        depth: int,
    ) -> dict[tuple[int, int], tuple[DirectionModel, float]]:
        full_model = training_set.fit(
            replace(boosting, max_depth=depth, trees=max(tree_counts))
        )
        models = {count: full_model.first_trees(count) for count in tree_counts}
        return {
            (depth, count): (model, accuracy(model, validation_split.test))
            for count, model in models.items()
        }

    candidates = {
        params: result
        for results in _run_concurrently(spark, evaluate_depth, depths)
        for params, result in results.items()
    }
    best_params = max(sorted(candidates), key=lambda params: candidates[params][1])
    best_model = candidates[best_params][0]
    best_model.save(spark, model_dir)
    test_accuracy = accuracy(best_model, split.test)
    row_counts = (
        validation_split.train_rows,
        validation_split.test_rows,
        split.test_rows,
    )
    report = [
        (
            *params,
            *row_counts,
            score,
            params == best_params,
            test_accuracy if params == best_params else None,
        )
        for params, (_, score) in sorted(candidates.items())
    ]
    return create_local_df(spark, report, _CANDIDATES_SCHEMA)


def best_step(losses: Sequence[float], patience: int) -> int:
    """Return the first step (1-based) with the lowest loss, stopping after `patience` steps without improvement."""
    best = 1
    for step, loss in enumerate(losses, start=1):
        if step > best + patience:
            break
        if loss < losses[best - 1]:
            best = step
    return best


def train_with_early_stopping(
    split: Split, model_dir: str, patience: int = 10, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train until the loss on `split.test` stops improving, save the best model, and return the loss curve.

    MLlib has no patience setting and can't resume training. With a fixed seed a smaller ensemble is a prefix of a
    larger one, so a small one is fitted first and the full one only if the loss is still improving.
    """
    spark = split.spark
    if not split.train_rows:
        return create_local_df(spark, [], _LOSS_CURVE_SCHEMA)
    training_set = TrainingSet(split.train, lot_budget=boosting.lot_budget)
    for num_trees in sorted({min(3 * patience, boosting.trees), boosting.trees}):
        model, train_losses, validation_losses = training_set.fit_with_losses(
            replace(boosting, trees=num_trees), split.test
        )
        best_round = best_step(validation_losses, patience)
        if best_round + patience <= num_trees:
            break
    model.first_trees(best_round).save(spark, model_dir)
    curve = list(zip(train_losses, validation_losses, strict=True))[
        : best_round + patience
    ]
    report = [
        (step, split.train_rows, split.test_rows, *losses, step == best_round)
        for step, losses in enumerate(curve, 1)
    ]
    return create_local_df(spark, report, _LOSS_CURVE_SCHEMA)
