"""Feature standardization for model inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, stddev_pop, struct

from wickline.functions.numbers import finite_or_null
from wickline.sources.files import load_document, save_document

MAX_INPUTS = 100


def moments(features: Sequence[str]) -> Column:
    """Build an aggregate of each feature's mean and population standard deviation, for `Scaler.from_moments`."""
    values = [finite_or_null(col(name)) for name in features]
    return array(
        *[
            struct(avg(value).alias("mean"), stddev_pop(value).alias("deviation"))
            for value in values
        ]
    )


@dataclass(frozen=True)
class Scaler:
    """Scales each feature to (value - center) / spread, using the population stddev rather than MLlib's sample one."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler that standardizes to mean 0 and population stddev 1. A constant feature gets spread 1."""
        return cls.from_moments(features, df.agg(moments(features)).first()[0])

    @classmethod
    def from_moments(cls, features: Sequence[str], stats: Sequence[Row]) -> Scaler:
        """Build a scaler from the result of `moments`. A feature whose statistics overflow is left unscaled."""
        if any(mean is None for mean, _ in stats):
            raise ValueError("there are no rows to fit on")
        parameters = [
            (mean, stddev or 1.0) if math.isfinite(mean + stddev) else (0.0, 1.0)
            for mean, stddev in stats
        ]
        return cls(tuple(features), *zip(*parameters, strict=True))

    @classmethod
    def from_document(cls, document: dict) -> Scaler:
        """Deserialize a scaler from the output of `to_document`."""
        return cls(
            tuple(document["features"]),
            tuple(document["centers"]),
            tuple(document["spreads"]),
        )

    @classmethod
    def from_table(cls, scalers: DataFrame, model_name: str) -> Scaler:
        """Load a model's scaler from a table with one row per model and input."""
        rows = (
            scalers.filter(col("model_name") == model_name)
            .orderBy("input_no")
            .take(MAX_INPUTS + 1)
        )
        if not rows:
            raise LookupError(f"there is no scaler for model {model_name!r}")
        if len(rows) > MAX_INPUTS:
            raise ValueError(f"model {model_name!r} has more than {MAX_INPUTS} inputs")
        return cls(
            *(
                tuple(row[name] for row in rows)
                for name in ("feature", "center", "spread")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaler:
        """Load the latest scaler saved in the folder."""
        document = load_document(spark, folder)
        if document is None:
            raise FileNotFoundError(f"there is no scaler in {folder}")
        return cls.from_document(document)

    def to_document(self) -> dict:
        """Serialize the scaler to a JSON-compatible dict."""
        return asdict(self)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler as the latest version in the folder."""
        save_document(spark, folder, self.to_document())

    def rounded(self, digits: int = 9) -> Scaler:
        """Return a copy rounded to `digits` significant digits, as the trailing digits depend on summation order."""

        def round_values(values: Sequence[float]) -> tuple[float, ...]:
            return tuple(float(f"{value:.{digits}g}") for value in values)

        return Scaler(
            self.features, round_values(self.centers), round_values(self.spreads)
        )

    def scale(self, input_cols: Sequence[str] | None = None) -> list[Column]:
        """Return the scaled feature columns. `input_cols` overrides which columns are scaled."""
        parameters = zip(
            input_cols or self.features, self.centers, self.spreads, strict=True
        )
        return [(col(name) - center) / spread for name, center, spread in parameters]
