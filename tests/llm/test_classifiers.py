"""Tests for the quality, toxicity and language classifiers: features, training, sampling and edge cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered_by_id,
    random_text,
    make_docs_df,
    with_conflicting_columns,
)
from wickline.llm.language_id import (
    ByteNetwork,
    fit_language_identifier,
    train_language_identifier,
)
from wickline.llm.quality_classifier import Subwords, train_quality_classifier
from wickline.llm.sampling import SampleLimit, labelled_sample
from wickline.llm.toxicity import (
    Ftrl,
    WordGrams,
    fit_toxicity_classifier,
    train_toxicity_classifier,
)
from wickline.sources.scratch import create_local_df

# Three synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ko": ["ko", "ta", "mi"],
    "星": ["星", "の", "王"],
}
SMALL_NETWORK = ByteNetwork(window_bytes=32, updates=150)


def generate_language_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def generate_marked_texts(rng, count):
    """Generate random texts, adding the marker word "zorp" to those at odd indices."""
    return [
        " ".join(random_text(rng, 10, 50) + " zorp" * (index % 2) for _ in range(4))
        for index in range(count)
    ]


def with_invalid_utf8(docs):
    """Append a synthetic document whose text is invalid UTF-8."""
    return docs.union(
        docs.limit(1).select(lit(10**6), lit(b"caf\xe9 \xff").cast("string"))
    )


def test_sample_respects_both_limits_regardless_of_partitioning(spark):
    texts = [None, *(f"{index:04d}" for index in range(99)), "too long " * 99]
    labels = spark.range(200).selectExpr(
        "id div 2 + 1 as doc_id", "if(id < 20, null, 1) as label"
    )
    samples = [
        labelled_sample(corpus(spark, texts, partitions), labels, SampleLimit(500, 100))
        for partitions in (1, 5)
    ]
    assert_same_rows(*samples)
    assert [row.doc_id > 10 and len(row.text) for row in samples[0].collect()] == [
        4
    ] * 25
    assert (
        labelled_sample(corpus(spark, texts), labels, SampleLimit(7, 10**6)).count()
        == 7
    )


def test_char_ngrams_do_not_cross_word_or_text_boundaries():
    subwords = Subwords(word_grams=(), char_grams=(1, 2, 3, 4), table_bits=40)
    texts = ["ab é\tab", "", None, "b  aé"]
    for width, (feature_ids, offsets) in enumerate(
        subwords.features(pa.array(texts)), 1
    ):
        padded = [
            [f" {word} " if width > 1 else word for word in (text or "").split()]
            for text in texts
        ]
        ngrams = [
            [word[i : i + width] for word in text for i in range(len(word) - width + 1)]
            for text in padded
        ]
        assert np.diff(offsets).tolist() == [len(text_ngrams) for text_ngrams in ngrams]
        flat_ngrams = [ngram for text_ngrams in ngrams for ngram in text_ngrams]
        assert (
            len(set(zip(flat_ngrams, feature_ids, strict=True)))
            == len(set(flat_ngrams))
            == len(set(feature_ids))
        )


@pytest.mark.parametrize("train", [train_quality_classifier, train_toxicity_classifier])
def test_binary_classifiers_learn_marker_word_and_score_edge_cases(spark, train):
    rng = random.Random(21)
    texts = (
        generate_marked_texts(rng, 300) + EDGE_CASE_TEXTS + ["zorp w1 w2 " * 150_000]
    )
    docs = with_invalid_utf8(corpus(spark, texts))
    label_rows = [
        *((n, n % 2) for n in range(200)),
        (0, 0),
        (300, 1),
        (301, 1),
        (5, None),
        (None, 1),
        (6, 7),
        (10**6, 0),
    ]
    labels = create_local_df(spark, label_rows, "doc_id long, label int")
    model = train(with_conflicting_columns(docs), labels)

    scores = collect_ordered_by_id(model.score(docs), "score")
    assert [score >= 0.5 for score in scores[200:300]] == [False, True] * 50
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[300] == scores[301] == scores[302]
    )
    duplicates_df = with_conflicting_columns(
        make_docs_df(spark, [(1, texts[201]), (1, texts[201]), (None, texts[201])]),
        "score",
    )
    assert (
        collect_ordered_by_id(model.score(duplicates_df), "score", "label")
        == [(scores[201], "label")] * 3
    )
    assert model.score(corpus(spark, [])).isEmpty()
    assert set(
        collect_ordered_by_id(
            train(corpus(spark, []), labels).score(duplicates_df), "score"
        )
    ) == {0.5}


def test_ftrl_follows_the_published_update_rule():
    texts = pa.array(generate_marked_texts(random.Random(22), 40))
    labels = [0, 1] * 20
    features = WordGrams(hash_bits=12)
    ftrl = Ftrl(l1=0.3, passes=1, least_updates=0)
    coordinates, values, offsets = features.vectors(texts)
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -soft_thresholded / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for doc_index in np.random.default_rng(ftrl.seed).permutation(40):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        x = dict(
            zip(coordinates[doc_slice].tolist(), values[doc_slice], strict=True)
        ) | {"intercept": 1}
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x[i] for i in x))) - labels[doc_index]
        )
        for i, value in x.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * weight(i)
            n[i] += gradient**2

    model = fit_toxicity_classifier(features, ftrl, texts, labels)
    fitted = dict(zip(model.coordinates.tolist(), model.weights, strict=True)) | {
        "intercept": model.intercept
    }
    assert all(math.isclose(fitted.get(i, 0), weight(i), abs_tol=1e-3) for i in z)


def test_skip_grams_capture_word_order_with_sparse_weights():
    rng = random.Random(23)
    word_pairs = [("foo", "bar"), ("bar", "foo")] * 300
    texts = pa.array(
        [
            f"{random_text(rng, 9)} {first} {random_text(rng, 1)} {last} {random_text(rng, 9)}"
            for first, last in word_pairs
        ]
    )
    model = fit_toxicity_classifier(WordGrams(), Ftrl(), texts[:400], [1, 0] * 200)
    assert (model.probabilities(texts[400:]) >= 0.5).tolist() == [True, False] * 100
    assert len(model.weights) < 0.02 * len(set(WordGrams().vectors(texts[:400])[0]))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(24)
    initial_weights = fit_language_identifier(
        ByteNetwork(updates=0), pa.array(["a", "b", "c"]), ["x", "y", "z"]
    ).weights
    weights = initial_weights._make(
        param.astype(np.float64) for param in initial_weights
    )
    windows = rng.integers(257, size=(6, 20))
    targets = rng.integers(3, size=6)

    def loss():
        return -np.log(
            weights.classify(weights.convolve(windows)[1])[1][np.arange(6), targets]
        ).mean()

    for param, gradient in zip(
        weights, weights.gradients(windows, targets), strict=True
    ):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        baseline_loss = loss()
        param += perturbation
        assert math.isclose(
            loss() - baseline_loss, (gradient * perturbation).sum(), rel_tol=1e-3
        )
        param -= perturbation


def test_language_identification_uses_the_full_text(spark):
    rng = random.Random(25)
    languages = list(SYLLABLES) * 50
    mostly_ko_text = f"{generate_language_text(rng, 'ka', 2_000)} {generate_language_text(rng, 'ko', 200_000)}"
    texts = [generate_language_text(rng, language, 12) for language in languages]
    texts += [mostly_ko_text, "KOTA MIMI KOMI", "12 + 3!", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        with_invalid_utf8(corpus(spark, texts)), "score", "lang_pred"
    )
    labels = create_local_df(
        spark,
        [*enumerate(languages[:90]), (91, None), (152, "digits")],
        "doc_id long, label string",
    )
    model = train_language_identifier(docs, labels, SMALL_NETWORK)

    predicted, scores = zip(
        *collect_ordered_by_id(model.identify(docs), "lang_pred", "score"), strict=True
    )
    assert list(predicted[90:156]) == [
        *languages[90:],
        "ko",
        "ko",
        "und",
        "und",
        "und",
        "und",
    ]
    assert set(predicted[156:]) <= set(model.languages) == set(SYLLABLES)
    for language, score in zip(predicted, scores, strict=True):
        assert score == 0 if language == "und" else 1 / 3 <= score <= 1
    duplicates_df = make_docs_df(
        spark, [(1, texts[0]), (1, texts[0]), (None, texts[0])]
    )
    assert (
        collect_ordered_by_id(model.identify(duplicates_df), "lang_pred") == ["ka"] * 3
    )
    assert model.identify(corpus(spark, [])).isEmpty()
    assert (
        collect_ordered_by_id(
            train_language_identifier(docs, labels.limit(0)).identify(duplicates_df),
            "lang_pred",
        )
        == ["und"] * 3
    )
