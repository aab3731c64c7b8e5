"""Store versioned models and track the active version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from staycast.models.risk_model import IncompleteModelError, RiskModel
from staycast.sources.versions import (
    committed_versions,
    current_version,
    has_version,
    new_version,
    open_version,
)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry with model versions in `<root>/models` and activation history in `<root>/active`."""

    spark: SparkSession
    root: str

    def register(self, model: RiskModel, metrics: Mapping[str, Any]) -> str:
        """Save a model with its metrics and return the version name."""
        with new_version(self.spark, f"{self.root}/models") as version:
            model.save(version.path("model"))
            version.notes.update(metrics)
        return version.name

    def versions(self) -> dict[str, dict[str, Any]]:
        """Return the metrics of each committed version, newest first."""
        committed = committed_versions(self.spark, f"{self.root}/models")
        return {version.name: version.notes for version in committed}

    def activate(self, name: str) -> None:
        """Set the active model version, which must already be committed."""
        if open_version(self.spark, f"{self.root}/models", name) is None:
            raise IncompleteModelError(
                f"{self.root} has no complete model version {name}"
            )
        with new_version(self.spark, f"{self.root}/active") as activation:
            activation.notes["model"] = name

    def has_active(self) -> bool:
        return has_version(self.spark, f"{self.root}/active")

    def active_version(self) -> str:
        return current_version(self.spark, f"{self.root}/active").notes["model"]

    def active_path(self) -> str:
        """Return the active model's path, for `RiskModel.load` and the scoring jobs."""
        return f"{self.root}/models/{self.active_version()}/model"
