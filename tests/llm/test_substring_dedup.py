"""Tests for substring deduplication, checked against a brute-force lookup of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from wickline.llm import substring_dedup
from wickline.llm.substring_dedup import WindowConfig, remove_copied_passages


def brute_force(texts, width):
    seen, results = set(), []
    for text in texts:
        tokens = words(text)
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        results.append(
            (
                [word for pos, word in enumerate(tokens) if pos not in removed],
                len(tokens),
                sorted(removed),
            )
        )
        seen.update(windows)
    return results


def outcome(df):
    results = []
    for text, n_words, n_removed, spans in collect_ordered_by_id(
        df, "text", "n_words", "n_removed", "removed_spans"
    ):
        removed = [pos for span in spans for pos in range(span["start"], span["end"])]
        assert len(removed) == n_removed
        results.append((words(text), n_words, removed))
    return results


def texts_with_shared_passage(n_docs):
    rng = random.Random(3)
    passage = random_text(rng, 15)
    return [
        f"{random_text(rng, 12)} {passage}\n{random_text(rng, 12)}"
        for _ in range(n_docs)
    ]


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(),
        WindowConfig(6, 2, per_bucket=40, load_sampling=1),
        WindowConfig(1, 1),
    ],
)
def test_removes_all_duplicate_windows_regardless_of_bucket_size(scattered, windows):
    rng = random.Random(4)
    texts = [
        random_text(rng, rng.randrange(80), vocabulary=2) for _ in range(100)
    ] + texts_with_shared_passage(150)
    texts += [text.replace(" ", " \t\n") for text in texts[::20]] + [
        "so " * 40,
        "so " * 13,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert outcome(
        remove_copied_passages(corpus(scattered, texts), windows)
    ) == brute_force(texts, windows.words)


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 400_000)
    texts = [long_text, f"{random_text(rng, 20)} {long_text[-200:]}", long_text]
    assert outcome(remove_copied_passages(corpus(spark, texts))) == brute_force(
        texts, 13
    )


def test_hash_collisions_are_not_treated_as_duplicates():
    texts = pa.array(["a b c", "a b d", "x a  b c"])
    batch = substring_dedup._WindowBatch(3, np.arange(3), 0, texts)
    batch.hashes[:] = 0
    assert batch.copies().tolist() == [False, False, False, True]


def test_common_passage_boundaries_do_not_cause_bucket_skew(spark):
    texts = texts_with_shared_passage(3_000)
    config = WindowConfig(load_sampling=4)
    plan = substring_dedup._plan_buckets(corpus(spark, texts), config, tasks=64)

    def measure_skew(hot_minimisers):
        batches = pa.table({"doc_id": range(3_000), "text": texts}).to_batches(1_000)
        ((_, payloads),) = substring_dedup._emit_bucket_payloads(
            config, plan._replace(hot=hot_minimisers), batches
        )
        return max(map(len, payloads)) / np.mean([len(payload) for payload in payloads])

    assert measure_skew(plan.hot) < 1.5 and measure_skew(plan.hot[:0]) > 5


def test_dictionary_compresses_single_string_payloads(spark):
    rng = random.Random(31)
    texts, config = [
        random_text(rng, 300, vocabulary=500) for _ in range(400)
    ], WindowConfig(load_sampling=4)
    plan = substring_dedup._plan_buckets(corpus(spark, texts), config, tasks=10**8)

    def measure_shuffle_bytes(dictionary):
        batches = pa.table(
            {
                "doc_id": range(50),
                "text": [random_text(rng, 300, 500) for _ in range(50)],
            }
        ).to_batches()
        ((_, payloads),) = substring_dedup._emit_bucket_payloads(
            config, plan._replace(dictionary=dictionary), batches
        )
        return sum(map(len, payloads))

    assert measure_shuffle_bytes(plan.dictionary) < 0.8 * measure_shuffle_bytes(b"")
    texts += [text[200:900] for text in texts[::7]]
    assert outcome(remove_copied_passages(corpus(spark, texts), config)) == brute_force(
        texts, 13
    )


def test_payload_codec_round_trips_integers_of_any_width():
    rows = [
        (0, 0, 1, b"a b"),
        (255, 7, 2, b""),
        (-(2**63), 2**31, 70_000, b"\xff"),
        (2**63 - 1, 256, 1, b"c " * 999),
    ]
    codec = substring_dedup._PayloadCodec(b"")
    payloads = []
    for batch in (rows[:1], rows[1:2], rows, rows[:1]):
        *int_columns, texts = zip(*batch, strict=True)
        super_kmers = substring_dedup._SuperKmers(
            *map(np.array, int_columns), pa.array(texts)
        )
        payloads += codec.pack(super_kmers, np.unique([0, 1, len(batch)]))
    decoded = pa.table(codec.unpack(payloads)._asdict()).to_pylist()
    expected = sorted([*rows, *rows[:2], rows[0]])
    assert sorted(tuple(row.values()) for row in decoded) == expected
    assert sum(map(codec.unpacked_size, payloads)) == sum(
        32 + len(row[3]) for row in expected
    )


def test_handles_whitespace_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(-1, "a b c a b c")] * 2 + [
        (2, " x\na b  c y\n\nz "),
        (3, None),
        (4, "c a b"),
        (None, "a b c"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "n_words", "start")
    result = remove_copied_passages(docs, WindowConfig(3, 2))
    expected = [
        ("a b c a b c", 6),
        (" x\ny\n\nz ", 6),
        (None, 0),
        ("", 3),
        ("a b c", 3),
    ]
    assert collect_ordered_by_id(result, "text", "n_words", "start") == [
        (*row, "start") for row in expected
    ]


def test_handles_empty_input(spark):
    assert remove_copied_passages(corpus(spark, [])).isEmpty()
