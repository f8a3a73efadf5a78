"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Each text is lowercased and split into fixed-size windows of UTF-8 bytes. Filters of several widths are convolved over
a window's byte embeddings and max-pooled, and a softmax layer maps the pooled features to a probability per
language. A document's probabilities are the length-weighted mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    softmax,
)
from wickline.llm.sampling import SampleLimit, fit_on_sample
from wickline.llm.tasks import Columns, with_computed_columns
from wickline.llm.text import flat_bytes, lower_case

UNDETERMINED = "und"
DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=32 * 2**20)

_PADDING = 256
_WINDOWS_IN_CACHE = 32
_ADAM_DECAYS = 0.9, 0.999


@dataclass(frozen=True)
class ByteNetwork:
    """Network architecture and training hyperparameters. `learning_rate` is the initial rate, before decay."""

    window_bytes: int = 128
    dimensions: int = 8
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters_per_width: int = 16
    updates: int = 1_000
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class NetworkWeights(NamedTuple):
    """Model parameters. All filters share one matrix sized for the widest; narrower filters stay zero-padded."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding patch at each position of each window, and the resulting feature maps."""
        patch_size = len(self.filters)
        dim = self.embeddings.shape[1]
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, patch_size, axis=1)[:, ::dim].swapaxes(0, 1)
        )
        return patches, (patches.reshape(-1, patch_size) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features after max pooling and ReLU, and the language probabilities."""
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return pooled, softmax(pooled @ self.layer + self.layer_bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> NetworkWeights:
        """Backpropagate the mean cross-entropy loss. Gradients flow only through each filter's argmax position."""
        patches, feature_maps = self.convolve(windows)
        pooled, d_logits = self.classify(feature_maps)
        d_logits[np.arange(len(targets)), targets] -= 1
        d_logits /= len(targets)
        d_conv = (d_logits @ self.layer.T) * (pooled > 0)
        max_pos = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        dim = self.embeddings.shape[1]
        byte_ids = sliding_window_view(windows, len(self.filters) // dim, axis=1)[
            window_idx, max_pos
        ].ravel()
        d_patches = (d_conv[:, :, None] * self.filters.T).reshape(-1, dim)
        d_embeddings = np.stack(
            [
                np.bincount(byte_ids, column, len(self.embeddings))
                for column in d_patches.T
            ],
            axis=1,
        )
        d_filters = np.einsum("wfs,wf->sf", patches[max_pos, window_idx], d_conv)
        return NetworkWeights(
            d_embeddings,
            d_filters,
            d_conv.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )


def _extract_windows(
    network: ByteNetwork, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract windows at `starts`, padded from `ends`. Each is extended to fit the widest filter at its last byte."""
    indices = starts[:, None] + np.arange(
        network.window_bytes + max(network.widths) - 1
    )
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.int16(_PADDING)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels, in alphabetical order."""

    network: ByteNetwork
    languages: tuple[str, ...]
    weights: NetworkWeights | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its probability."""
        texts = lower_case(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(_has_letter(texts))
        if not self.languages or not len(valid_idx):
            return predictions, scores
        data, offsets = flat_bytes(texts.take(valid_idx), b" ", b" ")
        sizes = np.diff(offsets)
        stride = self.network.window_bytes
        n_windows = -(-sizes // stride)
        text_idx = segment_ids(n_windows)
        starts = offsets[text_idx] + stride * concat_ranges(0, n_windows)
        ends = offsets[text_idx + 1]
        window_probs = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_IN_CACHE):
            batch = slice(batch_start, batch_start + _WINDOWS_IN_CACHE)
            _, feature_maps = self.weights.convolve(
                _extract_windows(self.network, data, starts[batch], ends[batch])
            )
            _, window_probs[batch] = self.weights.classify(feature_maps)
        window_weights = np.minimum(ends - starts, stride) / sizes[text_idx]
        text_probs = segment_sums(
            window_probs * window_weights[:, None],
            counts_to_offsets(n_windows),
            np.float64,
        )
        predictions[valid_idx] = np.array(self.languages, object)[
            text_probs.argmax(axis=1)
        ]
        scores[valid_idx] = text_probs.max(axis=1).clip(0, 1)
        return predictions, scores

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the full text, and its probability `score`.

        Texts that are null or have no letters get `und` with score 0, and ties are broken alphabetically. Each row is
        scored independently, regardless of its other columns. Existing columns with the output names are overwritten,
        and empty input returns no rows.
        """
        return with_computed_columns(
            docs, self.predict, ["text"], "lang_pred string, score double"
        )


def _initial_weights(
    network: ByteNetwork, n_languages: int, rng: np.random.Generator
) -> NetworkWeights:
    fan_in = np.repeat(network.widths, network.filters_per_width) * network.dimensions
    filters = rng.normal(0, fan_in**-0.5, (fan_in.max(), len(fan_in))) * (
        np.arange(fan_in.max())[:, None] < fan_in
    )
    embeddings = rng.normal(0, 0.3, (_PADDING + 1, network.dimensions))
    output_layer = rng.normal(0, len(fan_in) ** -0.5, (len(fan_in), n_languages))
    params = (
        embeddings,
        filters,
        np.zeros(len(fan_in)),
        output_layer,
        np.zeros(n_languages),
    )
    return NetworkWeights(*(param.astype(np.float32) for param in params))


def fit_language_identifier(
    network: ByteNetwork, texts: pa.Array, labels: list[str]
) -> LanguageIdentifier:
    """Train with Adam on windows at random offsets, sampling languages uniformly.

    Some windows are truncated so that the network also learns to classify texts of only a few words.
    """
    texts = lower_case(texts)
    valid_idx = np.flatnonzero(_has_letter(texts))
    if not len(valid_idx):
        return LanguageIdentifier(network, (), None)
    languages, targets = np.unique(
        np.array(labels, object)[valid_idx], return_inverse=True
    )
    data, offsets = flat_bytes(
        texts.take(valid_idx[np.argsort(targets, kind="stable")]), b" ", b" "
    )
    language_offsets = counts_to_offsets(np.bincount(targets))

    rng = np.random.default_rng(network.seed)
    weights = _initial_weights(network, len(languages), rng)
    filter_mask = weights.filters != 0
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, network.updates + 1):
        language_idx = rng.integers(len(languages), size=network.batch_size)
        text_idx = rng.integers(
            language_offsets[language_idx], language_offsets[language_idx + 1]
        )
        sizes = rng.integers(
            network.window_bytes // 8, 2 * network.window_bytes, len(text_idx)
        )
        starts = rng.integers(
            offsets[text_idx],
            np.maximum(offsets[text_idx + 1] - sizes, offsets[text_idx]) + 1,
        )
        windows = _extract_windows(
            network, data, starts, np.minimum(starts + sizes, offsets[text_idx + 1])
        )
        gradients = weights.gradients(windows, language_idx)
        gradients.filters[~filter_mask] = 0
        lr = (
            network.learning_rate
            * (1 - (step - 1) / network.updates)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments, strict=True
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return LanguageIdentifier(network, tuple(languages), weights)


def train_language_identifier(
    docs: DataFrame,
    labels: DataFrame,
    network: ByteNetwork = ByteNetwork(),
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> LanguageIdentifier:
    """Train on a sample of documents, capped by `sample`, using the `label` column of `labels` as the language.

    Rows with a null id, a null label or no letters are skipped. If none remain, the model always predicts `und`.
    """
    return fit_on_sample(
        docs, labels, sample, partial(fit_language_identifier, network)
    )
