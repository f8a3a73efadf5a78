"""A toxicity classifier: logistic regression trained by FTRL-proximal (McMahan et al., 2013).

The features are hashed word n-grams and skip-grams. Each has its own learning rate, which decays as its gradients
accumulate, so a rare insult is learned from a few examples. L1 regularization keeps the weights of uninformative
features at exactly zero, and only nonzero weights are sent to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    chunk_slices,
    run_offsets,
    segment_sums,
)
from wickline.llm.sampling import SampleLimit, binary_labels, fit_on_sample
from wickline.llm.tasks import Columns, with_computed_columns
from wickline.llm.text import Words, ngram_hashes, lower_case, span_hashes

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=20_000, text_bytes=48 * 2**20)

_PORTION_BYTES = 2**18
_IS_SEPARATOR = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(256)]
)


@dataclass(frozen=True)
class WordGrams:
    """A hashing vectorizer for lowercased text, tokenized on non-alphanumeric ASCII characters.

    Features are whole words, stems truncated to each length in `stem_bytes` (so inflected forms share weights),
    n-grams of the lengths in `grams`, and skip-grams: word pairs separated by each number of words in `skips`.

    A feature's value is the square root of its count. Phrases (n-grams and skip-grams) far outnumber words and are
    mostly noise, so their values are scaled by `phrase_value`. Beyond `short_words` words, all values decay with text
    length to the power `length_power`, so that spurious matches don't accumulate in long texts.
    """

    grams: tuple[int, ...] = (2,)
    skips: tuple[int, ...] = (1, 2)
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    phrase_value: float = 0.25
    short_words: int = 600
    length_power: float = 0.5
    hash_bits: int = 22

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield (hashes, text ids, is_phrase) for each feature type."""
        hashes = words.hashes()
        text_ids = segment_ids(words.counts)
        yield hashes, text_ids, False
        for size in self.stem_bytes:
            longer = np.flatnonzero(words.ends - words.starts > size)
            yield mix64(
                span_hashes(
                    words.data, words.starts[longer], words.starts[longer] + size
                )
            ), text_ids[longer], False
        for width in self.grams:
            starts, counts = words.windows(width)
            yield ngram_hashes(hashes, width)[starts], segment_ids(counts), True
        for skip in self.skips:
            starts, counts = words.windows(skip + 2)
            yield mix64(
                hashes[starts] * GOLDEN_GAMMA - hashes[starts + skip + 1]
            ), segment_ids(counts), True

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize the texts in sparse CSR format: feature indices, values and per-text offsets."""
        words = Words.of(lower_case(texts), _IS_SEPARATOR.take)
        # The lowest bit of a feature index distinguishes phrases from words.
        keys = [
            (text_ids << self.hash_bits)
            | ((hashes >> (65 - self.hash_bits)).view(np.int64) << 1)
            | is_phrase
            for hashes, text_ids, is_phrase in self._occurrences(words)
        ]
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        text_ids, indices = np.divmod(keys[runs[:-1]], 2**self.hash_bits)
        length_norm = (1 + words.counts / self.short_words) ** -self.length_power
        values = (
            np.where(indices & 1, self.phrase_value, 1.0)
            * np.sqrt(np.diff(runs))
            * length_norm[text_ids]
        )
        return indices, values, np.searchsorted(text_ids, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. A feature's learning rate is `alpha` / (`beta` + sqrt(sum of its squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 3
    least_updates: int = 6_000
    seed: int = 0

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized loss so far, given the paper's z and n accumulators."""
        thresholded = z - z.clip(-self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def _sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained model, stored as its nonzero weights (at most 2^hash_bits) and their feature indices."""

    features: WordGrams
    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _dense_weights(self) -> np.ndarray:
        dense = np.zeros(2**self.features.hash_bits, np.float32)
        dense[self.coordinates] = self.weights
        return dense

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        indices, values, offsets = self.features.vectors(texts)
        return _sigmoid(
            self.intercept
            + segment_sums(self._dense_weights[indices] * values, offsets, np.float64)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text is toxic.

        Null, empty and blank texts are scored by the intercept alone. Each row is scored independently, regardless of
        its other columns. An existing `score` column is replaced, and an empty input returns no rows.
        """

        def score_chunk(texts: pa.Array) -> Columns:
            return [self.probabilities(texts)]

        return with_computed_columns(
            docs, score_chunk, ["text"], "score double", _PORTION_BYTES
        )


def fit_toxicity_classifier(
    features: WordGrams, ftrl: Ftrl, texts: pa.Array, labels: list[int]
) -> ToxicityClassifier:
    """Fit the classifier with one FTRL update per document. The intercept is learned as an extra feature."""
    rng = np.random.default_rng(ftrl.seed)
    intercept_idx = 2**features.hash_bits
    state = np.zeros((intercept_idx + 1, 2), np.float32)
    sizes = pc.binary_length(texts).to_numpy()
    for _ in range(max(ftrl.passes, ftrl.least_updates // max(len(texts), 100))):
        order = rng.permutation(len(texts))
        for chunk in chunk_slices(sizes[order], _PORTION_BYTES):
            indices, values, offsets = features.vectors(texts.take(order[chunk]))
            indices = np.insert(indices, offsets[1:], intercept_idx)
            values = np.insert(values, offsets[1:], 1).astype(np.float32)
            for text_id, (start, stop) in zip(
                order[chunk], pairwise(offsets + np.arange(len(offsets))), strict=True
            ):
                active_state = state.take(indices[start:stop], axis=0)
                z, grad_sq_sum = active_state.T
                weights = ftrl.weights(z, grad_sq_sum)
                gradient = (
                    _sigmoid(weights @ values[start:stop]) - labels[text_id]
                ) * values[start:stop]
                new_grad_sq_sum = grad_sq_sum + gradient * gradient
                z += (
                    gradient
                    - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum))
                    / ftrl.alpha
                    * weights
                )
                grad_sq_sum[:] = new_grad_sq_sum
                state.view(np.uint64).put(
                    indices[start:stop], active_state.view(np.uint64)
                )
    weights = ftrl.weights(*state.T)
    nonzero_indices = np.flatnonzero(weights[:intercept_idx]).astype(np.int32)
    return ToxicityClassifier(
        features,
        nonzero_indices,
        weights[nonzero_indices],
        float(weights[intercept_idx]),
    )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    features: WordGrams = WordGrams(),
    ftrl: Ftrl = Ftrl(),
    sample: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> ToxicityClassifier:
    """Train on a sample, bounded by `sample`, of the documents with a `label` of 0 or 1 in `labels`.

    Rows with a null id, a null text or any other label are excluded. If none remain, every text scores 0.5.
    """
    return fit_on_sample(
        docs,
        binary_labels(labels),
        sample,
        partial(fit_toxicity_classifier, features, ftrl),
    )
