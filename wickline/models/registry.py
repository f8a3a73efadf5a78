"""A registry that stores versioned models and tracks which one is serving."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wickline.models.ensemble import DirectionModel
from wickline.sources.files import load_document, save_document


class ModelRegistry:
    """A folder of named models. The serving record always points to a specific, fully saved version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, name: str, model: DirectionModel, serve: bool = False) -> None:
        """Save a new version of the named model, then promote it to serving if `serve` is set."""
        version = model.save(self.spark, f"{self.folder}/models/{name}")
        if serve:
            promotion = (load_document(self.spark, f"{self.folder}/serving") or {}).get(
                "promotion", 0
            ) + 1
            record = {"name": name, "version": version, "promotion": promotion}
            save_document(self.spark, f"{self.folder}/serving", record)

    def serving_name(self) -> str | None:
        """Return the name of the serving model, or None if there isn't one."""
        return (load_document(self.spark, f"{self.folder}/serving") or {}).get("name")

    def serving_version(self) -> int:
        """Return the latest promotion number, counted from 1 across all model names."""
        return self._record()["promotion"]

    def serving(self, version: int | None = None) -> DirectionModel:
        """Load the current serving model, or an earlier one by its serving version."""
        record = self._record(version)
        return DirectionModel.load(
            self.spark, f"{self.folder}/models/{record['name']}", record["version"]
        )

    def _record(self, version: int | None = None) -> dict:
        record = load_document(self.spark, f"{self.folder}/serving", version)
        if record is None:
            raise FileNotFoundError(f"no model serves in {self.folder}")
        return record
