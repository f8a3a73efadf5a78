"""Gradient boosting on one symbol's bin counts within a single task, since MLlib can't fit a model per group.

Uses second-order gradient boosting with log loss (Chen and Guestrin, 2016). A tree is a list of
(node ID, feature index, threshold) or (node ID, LEAF, value) tuples, numbered as in `ensemble`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LEAF = -1
L2_PENALTY = 1.0

Nodes = list[tuple[int, int, float]]


def fit_boosted_trees(
    bins: np.ndarray,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    settings: dict,
) -> list[Nodes]:
    """Fit boosted trees to histogram cells, given each cell's bin per feature and its positive and negative counts.

    `bin_edges[feature][b]` is the exclusive upper bound of bin b. Binomial thinning of the counts is equivalent to
    row subsampling. The first tree is a single leaf with the base log-odds, and is the only tree for single-class data.
    """
    base_margin = float(np.log((pos_counts.sum() + 0.5) / (neg_counts.sum() + 0.5)))
    trees = [[(0, LEAF, base_margin)]]
    if not (pos_counts.any() and neg_counts.any()):
        return trees
    rng = np.random.default_rng(settings["seed"])
    margin = np.full(len(bins), base_margin)
    for _ in range(settings["trees"]):
        sampled_pos = rng.binomial(pos_counts, settings["subsample"])
        sampled_total = sampled_pos + rng.binomial(neg_counts, settings["subsample"])
        prob = 1 / (1 + np.exp(-margin))
        tree, update = _grow_tree(
            bins,
            sampled_total * prob - sampled_pos,
            sampled_total * prob * (1 - prob),
            bin_edges,
            settings,
        )
        trees.append(tree)
        margin += update
    return trees


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    settings: dict,
) -> tuple[Nodes, np.ndarray]:
    """Grow one tree level by level and return it with the leaf value for each cell."""
    num_cells, num_features = bins.shape
    num_bins = max(map(len, bin_edges)) + 1
    flat_bins = bins + np.arange(num_features) * num_bins
    weights = [np.repeat(values, num_features) for values in (gradient, hessian)]
    node_ids = np.zeros(num_cells, dtype=np.int64)
    leaf_values = np.zeros(2 ** (settings["max_depth"] + 1))
    tree, frontier = [], [0]
    for depth in range(settings["max_depth"] + 1):
        num_nodes = 2 ** (depth + 1) - 1
        hist_indices = (
            node_ids[:, None] * (num_features * num_bins) + flat_bins
        ).ravel()
        histograms = (
            np.bincount(hist_indices, weight, num_nodes * num_features * num_bins)
            for weight in weights
        )
        left_grad, left_hess = (
            hist.reshape(num_nodes, num_features, num_bins)[frontier].cumsum(2)
            for hist in histograms
        )
        total_grad = left_grad[:, :, -1:]
        total_hess = left_hess[:, :, -1:]
        left_score = left_grad**2 / (left_hess + L2_PENALTY)
        gains = (
            left_score
            + (total_grad - left_grad) ** 2 / (total_hess - left_hess + L2_PENALTY)
            - left_score[:, :, -1:]
        )
        values = (
            -settings["rate"] * total_grad[:, 0, 0] / (total_hess[:, 0, 0] + L2_PENALTY)
        )
        split_bins = np.full(num_nodes, -1)
        for node_id, gain, value in zip(
            frontier, gains.reshape(len(frontier), -1), values.tolist(), strict=True
        ):
            best_bin = int(gain.argmax())
            if depth < settings["max_depth"] and gain[best_bin] > 1e-9:
                split_bins[node_id] = best_bin
                tree.append(
                    (
                        node_id,
                        best_bin // num_bins,
                        float(bin_edges[best_bin // num_bins][best_bin % num_bins]),
                    )
                )
            else:
                leaf_values[node_id] = value
                tree.append((node_id, LEAF, value))
        frontier = [
            2 * parent + side
            for parent in frontier
            if split_bins[parent] >= 0
            for side in (1, 2)
        ]
        if not frontier:
            break
        cell_splits = split_bins[node_ids]
        goes_right = (
            flat_bins[np.arange(num_cells), cell_splits // num_bins] > cell_splits
        )
        node_ids = np.where(cell_splits >= 0, 2 * node_ids + 1 + goes_right, node_ids)
    return tree, leaf_values[node_ids]


def predict_margins(trees: Sequence[Nodes], features: np.ndarray) -> np.ndarray:
    """Return the raw margin for each row of `features`: the sum of its leaf values across all trees."""
    row_indices = np.arange(len(features))
    margins = np.zeros(len(features))
    for tree in trees:
        node_ids, feature_indices, values = map(np.array, zip(*tree, strict=True))
        node_features = np.full(node_ids.max() + 1, LEAF)
        node_values = np.zeros(node_ids.max() + 1)
        node_features[node_ids], node_values[node_ids] = feature_indices, values
        node = np.zeros(len(features), dtype=np.int64)
        for _ in range(int(node_ids.max() + 1).bit_length() - 1):
            split_feature = node_features[node]
            node = np.where(
                split_feature == LEAF,
                node,
                2 * node
                + 2
                - (features[row_indices, split_feature] < node_values[node]),
            )
        margins += node_values[node]
    return margins
