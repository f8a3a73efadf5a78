"""Save and load fitted models, so that the same model scores every part of a corpus and every later crawl.

A model is serialised as one JSON document with its settings and weights. Unlike a pickle, it can't execute arbitrary
code when loaded.
"""

from __future__ import annotations

import base64
import dataclasses
import io
import zlib
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from wickline.llm.language_id import ByteNetwork, LanguageIdentifier, NetworkWeights
from wickline.llm.quality_classifier import QualityClassifier, Subwords
from wickline.llm.quality_rules import LabelModel, Rule
from wickline.llm.toxicity import ToxicityClassifier, WordGrams
from wickline.sources.files import load_document, save_document

Model = QualityClassifier | ToxicityClassifier | LanguageIdentifier | LabelModel

_TYPES_BY_NAME = {
    cls.__name__: cls
    for cls in (*Model.__args__, Subwords, WordGrams, ByteNetwork, NetworkWeights, Rule)
}


def _encode(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        return {"array": base64.b64encode(zlib.compress(buffer.getvalue())).decode()}
    if type(value) in _TYPES_BY_NAME.values():
        names = (
            value._fields
            if isinstance(value, tuple)
            else [field.name for field in dataclasses.fields(value)]
        )
        return {
            "kind": type(value).__name__,
            "fields": {name: _encode(getattr(value, name)) for name in names},
        }
    return [_encode(item) for item in value] if isinstance(value, tuple) else value


def _decode(value: Any) -> Any:
    match value:
        case {"array": content}:
            return np.load(
                io.BytesIO(zlib.decompress(base64.b64decode(content))),
                allow_pickle=False,
            )
        case {"kind": kind, "fields": fields} if kind in _TYPES_BY_NAME:
            return _TYPES_BY_NAME[kind](
                **{name: _decode(field) for name, field in fields.items()}
            )
        case list():
            return tuple(map(_decode, value))
    return value


def save_model(spark: SparkSession, model: Model, model_dir: str) -> int:
    """Save the model as the next version in `model_dir` and return the version number. Earlier versions are kept."""
    return save_document(spark, model_dir, _encode(model))


def load_model(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> Model:
    """Load a model version from `model_dir`, by default the latest. Its results match the saved model's exactly."""
    document = load_document(spark, model_dir, version)
    if document is None:
        raise FileNotFoundError(f"{model_dir} has no such saved model")
    if not isinstance(model := _decode(document), Model):
        raise ValueError(f"what is saved in {model_dir} isn't a model for texts")
    return model
