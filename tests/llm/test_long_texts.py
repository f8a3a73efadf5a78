"""Tests that very long texts are processed in chunks, with the same results as unchunked processing."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, words
from wickline.llm import line_dedup, piece_sampling, quality_classifier
from wickline.llm.quality_classifier import QualityClassifier, Subwords
from wickline.llm.text import iter_text_chunks

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(random.Random(28), 400, vocabulary=3),
    " \n ".join(filter(None, EDGE_CASE_TEXTS[:-1])),
]


def random_classifier():
    subwords = Subwords(word_grams=(1, 2, 3), table_bits=12)
    return QualityClassifier(
        subwords, np.random.default_rng(29).normal(size=(2**12, 2)).astype(np.float32)
    )


@settings(deadline=None, database=None)
@given(
    st.text("aé\x1c\x85 \t\n\v\f\r", max_size=80), st.integers(1, 20), st.integers(1, 5)
)
def test_every_window_appears_in_exactly_one_chunk(text, chunk_size, width):
    def get_windows(position, chunk_text):
        tokens = words(chunk_text)
        return [
            (position + start, tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    chunked_windows = []
    for chunk in iter_text_chunks(
        pa.array(["another text", text])[1:], chunk_size, width - 1
    ):
        chunked_windows += get_windows(
            chunk.position, chunk.texts.cast(pa.string())[0].as_py()
        )
    assert chunked_windows == get_windows(0, text)


def test_quality_score_is_independent_of_chunking(monkeypatch):
    model = random_classifier()
    expected = model.probabilities(pa.array(TEXTS))
    monkeypatch.setattr(quality_classifier, "_PORTION_BYTES", 7)
    assert [
        model.probabilities(pa.array([text], pa.string()))[0] for text in TEXTS
    ] == pytest.approx(expected, abs=1e-6)


def test_quality_scoring_memory_does_not_grow_with_text_length():
    def measure_peak_memory(n_words):
        texts = pa.array(["word " * n_words])
        tracemalloc.start()
        try:
            random_classifier().probabilities(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1_000_000) < 1.5 * measure_peak_memory(200_000)


def test_sampled_pieces_are_independent_of_chunking(monkeypatch):
    lattice = piece_sampling._lattice_for(piece_sampling._read_model(None))
    args = pa.array(TEXTS), np.arange(len(TEXTS)), piece_sampling.ALPHA
    expected = lattice.sample(*args)
    monkeypatch.setattr(piece_sampling, "PORTION_BYTES", 7)
    assert lattice.sample(*args) == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_long_line_deletion_variants_are_generated_in_bounded_batches(
    monkeypatch, max_edits
):
    ids = pa.array([0, 1, 2])
    lines = pa.array(["ab", random_text(random.Random(30), 8), "ccc"])

    def collect_batches():
        variant_batches = line_dedup._deletion_variants(max_edits, ids, ids, lines)
        return [np.stack(columns, axis=1).tolist() for columns in variant_batches]

    expected = collect_batches()
    monkeypatch.setattr(line_dedup, "_VARIANTS_AT_ONCE", 7)
    assert max(map(len, collect_batches())) == 7
    assert sorted(row for batch in collect_batches() for row in batch) == sorted(
        row for batch in expected for row in batch
    )
