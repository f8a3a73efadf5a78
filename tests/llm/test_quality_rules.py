"""Tests for text signals and the label model, checked against pure-Python counts and votes of known accuracy."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from wickline.llm.quality_rules import Rule, estimate_accuracies, rate_documents
from wickline.llm.text_signals import SIGNALS, measure

TEXTS = (
    st.none() | st.text("aAÉ#1 \n\r\xa0🙂", max_size=40) | st.text("ab \n") | st.text()
)


def expected_signals(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        len(lines),
        len(set(tokens)),
        sum(left == right for left, right in pairwise(tokens)),
        sum(any(map(str.isalpha, word)) for word in tokens),
        sum(map(str.isalpha, text)),
        sum(character.isalpha() and character.isupper() for character in text),
    )


def random_alphabetic_text(rng, n_words):
    return random_text(rng, n_words).translate(
        str.maketrans("0123456789", "aeioustrnl")
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_signals_match_reference_counts(texts):
    assert list(zip(*measure(pa.array(texts, pa.string())), strict=True)) == [
        expected_signals(text) for text in texts
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_all_must_pass_baseline():
    rng = np.random.default_rng(17)
    acc_on_good = np.array([0.98, 0.95, 0.9, 0.6, 0.97])
    acc_on_bad = np.array([0.9, 0.6, 0.8, 0.5, 0.7])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(is_good, acc_on_good, acc_on_bad)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = estimate_accuracies(
        [Rule("any", "true", "false")] * 5,
        *np.unique(votes, axis=0, return_counts=True),
    )
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert np.allclose(estimates, [0.7, *acc_on_good, *acc_on_bad], atol=0.02)
    model_preds = model.posteriors(votes) >= 0.5
    baseline_preds = (votes >= 0).all(axis=1)
    assert (
        (model_preds == is_good.ravel()).mean()
        > 0.93
        > 0.75
        > (baseline_preds == is_good.ravel()).mean()
    )


def test_rejects_junk_but_tolerates_single_failed_rule(spark):
    rng = random.Random(18)
    clean = [random_alphabetic_text(rng, rng.randrange(50, 300)) for _ in range(100)]
    long_word_text = " ".join(
        random_alphabetic_text(rng, 3).replace(" ", "") for _ in range(80)
    )
    # Synthetic low-quality documents.
    junk = [
        text.replace(" ", filler) for text in clean[:8] for filler in ("### ", " | ")
    ] + ["buy " * 90, "too short"]
    rated = collect_ordered_by_id(
        rate_documents(corpus(spark, [*clean, long_word_text, *junk])),
        "kept",
        "base_failed",
    )
    assert rated == [(True, False)] * 101 + [(False, False)] * 16 + [(False, True)] * 2
    assert all(collect_ordered_by_id(rate_documents(corpus(spark, clean)), "kept"))


def test_handles_edge_case_texts_and_base_filter_boundaries(spark):
    rng = random.Random(19)
    repeated, unique = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in (("a", 15), ("b", 30))
    )
    boundary_texts = [
        random_text(rng, 49),
        random_text(rng, 50),
        f"{repeated} {unique} {repeated}",
        f"{repeated} {unique[3:]} {repeated}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 300_000, vocabulary=100),
        *boundary_texts,
    ]
    rated = collect_ordered_by_id(
        rate_documents(corpus(spark, texts)), *SIGNALS, "base_failed"
    )
    assert [row[:-1] for row in rated] == [expected_signals(text) for text in texts]
    assert [row[-1] for row in rated[-4:]] == [True, False, False, True]


def test_handles_duplicate_ids_null_ids_conflicting_columns_and_empty_input(spark):
    text = random_alphabetic_text(random.Random(20), 60)
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, text), (1, text), (None, text)]),
        "kept",
        "N_WORDS",
        "vote_0",
    )
    assert (
        collect_ordered_by_id(rate_documents(docs), "n_words", "kept", "vote_0")
        == [(60, True, "vote_0")] * 3
    )
    assert rate_documents(corpus(spark, [])).isEmpty()
