"""A quality classifier based on supervised subword embeddings (fastText, Joulin et al., 2016).

Word n-grams and within-word character n-grams are hashed into a shared embedding table. A document is represented by
the mean of its embeddings, which a softmax layer maps to class probabilities. The embeddings and the output layer are
trained jointly with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    segment_ids,
    chunk_slices,
    run_offsets,
    segment_sums,
    softmax,
)
from wickline.llm.sampling import SampleLimit, binary_labels, fit_on_sample
from wickline.llm.tasks import Columns, with_computed_columns
from wickline.llm.text import (
    Words,
    code_points,
    ngram_hashes,
    is_space,
    iter_text_chunks,
)

SAMPLE = SampleLimit(rows=10_000, text_bytes=32 * 2**20)

_PORTION_BYTES = 2**18
_MOST_PASSES = 12


@dataclass(frozen=True)
class Subwords:
    """Hyperparameters: n-gram sizes, embedding table shape, number of SGD updates and initial learning rate."""

    word_grams: tuple[int, ...] = (1, 2)
    char_grams: tuple[int, ...] = (2, 3, 4, 5)
    table_bits: int = 19
    dimensions: int = 16
    updates: int = 10_000
    learning_rate: float = 0.5
    seed: int = 0

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram type, yield the embedding index of every occurrence and the per-text offsets."""
        for hashes, counts in chain(self._word_grams(texts), self._char_grams(texts)):
            yield (hashes >> (64 - self.table_bits)).view(np.int64), counts_to_offsets(
                counts
            )

    def _word_grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word n-gram hashes and per-text counts.

        N-grams that only repeat one word carry the same signal regardless of the word, so they share a hash.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        run_ids = segment_ids(np.diff(run_offsets(hashes)))
        for width in self.word_grams:
            starts, counts = words.windows(width)
            is_repetition = (width > 1) & (
                run_ids[starts] == run_ids[starts + width - 1]
            )
            yield np.where(
                is_repetition, GOLDEN_GAMMA, ngram_hashes(hashes, width)[starts]
            ), counts

    def _char_grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield character n-gram hashes and per-text counts.

        An n-gram may start or end with a space, which marks a word boundary, but has no interior spaces.
        """
        codes, offsets = code_points(texts, " ", " ")
        non_space = ~is_space(codes)
        codes = np.where(non_space, codes, ord(" ")).astype(np.uint64)
        hashes = codes * GOLDEN_GAMMA
        in_word = non_space.copy()
        for width in range(1, max(self.char_grams, default=0) + 1):
            if width in self.char_grams:
                yield hashes[in_word], segment_sums(in_word, offsets)
            if width == 1:
                in_word[:-1] |= non_space[1:]
            else:
                in_word[:-width] &= non_space[width - 1 : -1]
            in_word[-width:] = False
            hashes[:-width] += codes[width:]
            hashes *= GOLDEN_GAMMA


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model. The output layer is linear, so `logits` is precomputed with one row per embedding."""

    subwords: Subwords
    logits: np.ndarray

    def _totals(self, texts: pa.Array) -> np.ndarray:
        """For each text, return both class logits summed over its n-grams, and its n-gram count."""
        totals = np.zeros((len(texts), 3))
        for feature_ids, offsets in self.subwords.features(texts):
            totals[:, :2] += segment_sums(
                self.logits.take(feature_ids, axis=0), offsets, np.float32
            )
            totals[:, 2] += np.diff(offsets)
        return totals

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Very long texts are processed in chunks."""
        totals = np.zeros((len(texts), 3))
        for chunk in iter_text_chunks(
            texts, _PORTION_BYTES, max(self.subwords.word_grams, default=1) - 1
        ):
            totals += self._totals(chunk.texts)
            if chunk.repeated is not None:
                totals -= self._totals(chunk.repeated)
        return softmax(totals[:, :2] / np.maximum(totals[:, 2:], 1))[:, 1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is of good quality.

        A null, empty or blank text has no features and scores 0.5. Each row is scored independently, regardless of its
        other columns. An existing `score` column is overwritten, and empty input returns no rows.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            return [self.probabilities(texts)]

        return with_computed_columns(
            docs, compute_scores, ["text"], "score double", _PORTION_BYTES
        )


def _iter_training_examples(
    subwords: Subwords, texts: pa.Array, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (text index, distinct feature ids, feature counts) indefinitely, reshuffling the texts every epoch."""
    sizes = pc.binary_length(texts).to_numpy()
    while len(texts):
        order = rng.permutation(len(texts))
        for chunk in chunk_slices(sizes[order], _PORTION_BYTES):
            features = [
                (ids.astype(np.int32), offsets)
                for ids, offsets in subwords.features(texts.take(order[chunk]))
            ]
            for i, text_idx in enumerate(order[chunk]):
                feature_ids = np.concatenate(
                    [ids[offsets[i] : offsets[i + 1]] for ids, offsets in features]
                )
                yield text_idx, *np.unique(feature_ids, return_counts=True)


def fit_quality_classifier(
    subwords: Subwords, texts: pa.Array, labels: list[int]
) -> QualityClassifier:
    """Minimise cross-entropy with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(subwords.seed)
    embeddings = np.zeros((2**subwords.table_bits, subwords.dimensions), np.float32)
    output_weights = rng.normal(
        0, subwords.dimensions**-0.5, (subwords.dimensions, 2)
    ).astype(np.float32)
    n_steps = min(subwords.updates, _MOST_PASSES * len(texts))
    for step, (idx, feature_ids, counts) in enumerate(
        islice(_iter_training_examples(subwords, texts, rng), n_steps)
    ):
        if not len(feature_ids):
            continue
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(feature_ids, axis=0)
        doc_vector = frequencies @ vectors
        error = softmax(doc_vector @ output_weights)
        error[labels[idx]] -= 1
        error *= subwords.learning_rate * (1 - step / n_steps)
        # Scale the update so that its effect on the document vector is independent of document length.
        embeddings[feature_ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(doc_vector, error) / max(1, doc_vector @ doc_vector)
    return QualityClassifier(subwords, embeddings @ output_weights)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    subwords: Subwords = Subwords(),
    sample: SampleLimit = SAMPLE,
) -> QualityClassifier:
    """Train on a sample, capped by `sample`, of the documents whose `label` in `labels` is 0 or 1.

    Rows with a null id or text, or with any other label, are excluded. If no rows remain, every text scores 0.5.
    """
    return fit_on_sample(
        docs, binary_labels(labels), sample, partial(fit_quality_classifier, subwords)
    )
