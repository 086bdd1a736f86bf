"""Registry of versioned random forest models for streaming inference."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skytally.jobs.selection import select_models
from skytally.learning.classifier import FOREST, Classifier
from skytally.learning.model_folder import ModelFolder
from skytally.learning.tuning import Search
from skytally.operators.catalogue import Catalogue
from skytally.sources.folders import list_names


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model folders under ``path``, each available once its forest is fully saved."""

    spark: SparkSession
    path: str

    def retrain(self, catalogue: Catalogue, search: Search = Search()) -> int:
        """Run model selection on the current catalogue and return the new version number."""
        version = max(self._started_versions(), default=0) + 1
        select_models(catalogue, self.folder(version).path, search, families=[FOREST])
        return version

    def latest_version(self) -> int:
        """Return the latest completed version, skipping in-progress and interrupted runs."""
        for version in sorted(self._started_versions(), reverse=True):
            if self.folder(version).is_finished(FOREST):
                return version
        raise ValueError(f"{self.path} holds no finished forest")

    def load(self, version: int) -> Classifier:
        """Load a version's preprocessor and forest."""
        return self.folder(version).load_classifier(FOREST)

    def folder(self, version: int) -> ModelFolder:
        """Return the folder containing a version's models and report."""
        return ModelFolder(self.spark, f"{self.path}/{version:06d}")

    def _started_versions(self) -> list[int]:
        return [
            int(name) for name in list_names(self.spark, self.path) if name.isdigit()
        ]
