"""Tests that sampled segmentations follow the exact distribution and decode back to the original text."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
)
from wickline.llm import piece_sampling
from wickline.llm.piece_sampling import (
    MODEL_FILE,
    PieceLattice,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model)


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model)


def segmentations(processor, text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        head = [processor.piece_to_id(text[:size])]
        if processor.is_unknown(head[0]):
            head = (
                [processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
                if size == 1
                else None
            )
        if head:
            yield from (
                (*head, *rest) for rest in segmentations(processor, text[size:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("there", 0.0), ("nation", 0.2), ("to  é𐍈.", 0.1), ("reading", 1.0)],
)
def test_sample_frequencies_match_segmentation_probabilities(
    lattice, processor, text, alpha
):
    paths = list(segmentations(processor, "▁" + text.replace(" ", "▁")))
    weights = np.exp(
        [alpha * lattice.log_probabilities[list(path)].sum() for path in paths]
    )
    n_samples = 40_000
    counts = Counter(
        map(
            tuple,
            lattice.sample(
                pa.array([text] * n_samples), np.arange(n_samples), alpha
            ).to_pylist(),
        )
    )
    assert set(counts) <= set(paths)
    for path, expected in zip(paths, n_samples * weights / weights.sum(), strict=True):
        assert abs(counts[path] - expected) <= 5 * expected**0.5 + 2


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁\n\rthe"), min_size=1, max_size=4),
    st.floats(0, 50),
)
def test_round_trip_is_lossless(lattice, processor, texts, alpha):
    ids = lattice.sample(pa.array(texts, pa.string()), np.arange(len(texts)), alpha)
    assert lattice.decode(ids).to_pylist() == texts
    assert [processor.decode(row) for row in ids.to_pylist() if row] == [
        text for text in texts if text
    ]


def test_long_word_threshold_does_not_affect_samples(lattice, monkeypatch):
    texts = pa.array(["a" * 500, f"indented{' ' * 300}line", "internationalization"])
    samples = []
    for threshold in (2, 1_000):
        monkeypatch.setattr(piece_sampling, "_LONG_WORD_BYTES", threshold)
        samples.append(lattice.sample(texts, np.arange(3), 0.2))
    assert samples[0] == samples[1]


def test_decode_handles_special_and_invalid_ids(lattice, processor):
    the_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    ids = pa.array(
        [[1, the_id, None, -7, 10**6, the_id, 2], [lead_byte_id], [], None],
        pa.list_(pa.int32()),
    )
    assert lattice.decode(ids).to_pylist() == ["the the", "�", "", None]


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, scattered):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(16), 250_000),
        *["an unremarkable sentence about tokenization"] * 60,
    ]
    baseline = decode_pieces(encode_pieces(corpus(spark, texts, 1), verify=True))
    ids, decoded, lossless = zip(
        *collect_ordered_by_id(baseline, "ids", "decoded", "lossless"), strict=True
    )
    assert list(decoded) == texts and all(lossless) and ids[:2] == (None, [])
    assert len(set(map(tuple, ids[-60:]))) > 50
    assert collect_ordered_by_id(
        encode_pieces(corpus(scattered, texts, 4)), "ids"
    ) == list(ids)
    assert collect_ordered_by_id(encode_pieces(corpus(spark, texts), seed=1), "ids")[
        -60:
    ] != list(ids[-60:])


def test_handles_duplicate_keys_null_keys_conflicting_columns_and_empty_input(spark):
    text = "segmentation of a repeated row"
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, text), (1, text), (None, text), (None, text)]),
        "ids",
        "decoded",
    )
    rows = collect_ordered_by_id(
        decode_pieces(encode_pieces(docs)), "ids", "decoded", "size"
    )
    assert (
        rows[0] == rows[1]
        and rows[2] == rows[3]
        and {row[1:] for row in rows} == {(text, "size")}
    )
    assert decode_pieces(encode_pieces(corpus(spark, []))).isEmpty()
