"""Storage for model artifacts written by training and read by scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.learning.classifier import FOREST, MODEL_TYPES, Classifier, TreeModel
from skytally.learning.preparation import Preprocessor
from skytally.sources import folders

PIPELINE_DIR = "pipeline"
REPORT_FILE = "params.json"

_REPORT_SCHEMA = (
    "model_id STRING, numTrees INT, impurity STRING, maxDepth INT, maxBins INT, "
    "n_usable BIGINT, n_test BIGINT, AUC DOUBLE"
)


@dataclass(frozen=True)
class ModelFolder:
    """A folder with ``pipeline/`` and one model per family (``dt/``, ``rf/``) in MLlib format.

    Each family's ``params.json`` is written after its model and serves as a completion marker.
    """

    spark: SparkSession
    path: str

    def save_preparation(self, preprocessor: Preprocessor) -> None:
        """Save the preprocessor shared by all models in the folder."""
        preprocessor.save(f"{self.path}/{PIPELINE_DIR}")

    def load_preparation(self) -> Preprocessor:
        """Load the shared preprocessor."""
        return Preprocessor.load(f"{self.path}/{PIPELINE_DIR}")

    def save_model(self, family: str, model: TreeModel) -> None:
        """Save a family's model, failing if one already exists."""
        model.save(f"{self.path}/{family}")

    def load_model(self, family: str) -> TreeModel:
        """Load a family's model."""
        return MODEL_TYPES[family].load(f"{self.path}/{family}")

    def load_classifier(self, family: str = FOREST) -> Classifier:
        """Load the preprocessor and a family's model for scoring."""
        return Classifier(self.load_preparation(), self.load_model(family))

    def write_report(
        self, family: str, model: TreeModel, metrics: Mapping[str, Any]
    ) -> None:
        """Write all model parameters, including defaults, and the test metrics as JSON."""
        parameters = {
            param.name: value for param, value in model.extractParamMap().items()
        }
        report = {"model_id": family, **dict(sorted(parameters.items())), **metrics}
        folders.write_json(self.spark, self._report_path(family), report)

    def read_report(self, family: str) -> dict[str, Any]:
        """Read the full report of a finished model family."""
        return folders.read_json(self.spark, self._report_path(family))

    def is_finished(self, family: str) -> bool:
        """Return whether the family's model and report have both been written."""
        return folders.exists(self.spark, self._report_path(family))

    def finished_families(self) -> list[str]:
        """Return the families whose model and report have both been written."""
        return [family for family in MODEL_TYPES if self.is_finished(family)]

    def reports(self) -> DataFrame:
        """Return the main fields of the saved reports, one row per finished family."""
        paths = [self._report_path(family) for family in self.finished_families()]
        return self.spark.read.json(
            paths, _REPORT_SCHEMA, multiLine=True, mode="FAILFAST"
        ).select(
            "model_id",
            F.coalesce("numTrees", F.lit(1)).alias("num_trees"),
            "impurity",
            F.col("maxDepth").alias("max_depth"),
            F.col("maxBins").alias("max_bins"),
            "n_usable",
            "n_test",
            F.col("AUC").alias("auc"),
        )

    def _report_path(self, family: str) -> str:
        return f"{self.path}/{family}/{REPORT_FILE}"
