"""A saved model judges like the fitted one. All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, collect_ordered_by_id
from tests.llm.test_classifiers import SMALL_NETWORK, generate_marked_texts
from wickline.llm.language_id import fit_language_identifier
from wickline.llm.quality_classifier import Subwords, fit_quality_classifier
from wickline.llm.quality_rules import fit_label_model
from wickline.llm.saved_models import load_model, save_model
from wickline.llm.text_signals import with_signals
from wickline.llm.toxicity import Ftrl, WordGrams, fit_toxicity_classifier
from wickline.sources.files import save_document

TEXTS = generate_marked_texts(random.Random(32), 40)
LABELS = [0, 1] * 20


@pytest.mark.parametrize("n_examples", [40, 0])
def test_round_trip_preserves_classifier_config_and_weights(
    spark, tmp_path, n_examples
):
    texts = pa.array(TEXTS)[:n_examples]
    labels = LABELS[:n_examples]
    models = [
        (
            fit_quality_classifier(
                Subwords(char_grams=(3,), table_bits=12), texts, labels
            ),
            "score",
        ),
        (
            fit_toxicity_classifier(
                WordGrams(skips=(3,), hash_bits=14), Ftrl(), texts, labels
            ),
            "score",
        ),
        (
            fit_language_identifier(
                SMALL_NETWORK, texts, ["a星"[label] for label in labels]
            ),
            "identify",
        ),
    ]
    assert [save_model(spark, model, str(tmp_path)) for model, _ in models] == [1, 2, 3]
    docs = corpus(spark, TEXTS + EDGE_CASE_TEXTS, partitions=1)
    for version, (model, method) in enumerate(models, 1):
        expected, actual = (
            getattr(clf, method)(docs)
            for clf in (model, load_model(spark, str(tmp_path), version))
        )
        assert collect_ordered_by_id(actual, *actual.columns) == collect_ordered_by_id(
            expected, *expected.columns
        )


def test_loaded_label_model_scores_subset_consistently_with_full_corpus(
    spark, tmp_path
):
    signals = with_signals(corpus(spark, TEXTS + EDGE_CASE_TEXTS, partitions=1))
    model = fit_label_model(signals)
    save_model(spark, model, str(tmp_path))
    scored_subset = load_model(spark, str(tmp_path)).judge(
        signals.filter("doc_id >= 35")
    )
    assert (
        collect_ordered_by_id(scored_subset, "p_good", "kept")
        == collect_ordered_by_id(model.judge(signals), "p_good", "kept")[35:]
    )


def test_load_model_raises_on_missing_or_non_model_document(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    save_document(spark, str(tmp_path), {"kind": "Path", "fields": {}})
    with pytest.raises(ValueError, match="isn't a model"):
        load_model(spark, str(tmp_path))
