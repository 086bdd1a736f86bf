"""Preprocess catalogue rows for training: label indexing and feature scaling."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.catalogue import Catalogue
from skytally.operators.class_index import CLASS_INDEX, count_classes

FEATURES = "features"
SCALED_FEATURES = "scaled_features"


def fit_class_index(usable: Catalogue) -> StringIndexerModel:
    """Index the catalogue's two classes from 0 by descending frequency, skipping absent classes.

    Ties are broken by UTF-8 byte order, consistent with string ordering elsewhere in the project.
    ``StringIndexer`` would compare UTF-16 code units instead.
    """
    label_col = usable.label
    counts_df = count_classes(
        usable.rows.where(F.col(label_col).isin(*usable.classes)), label_col
    )
    sorted_df = counts_df.orderBy(F.desc("n"), label_col).select(
        F.col(label_col).cast("string")
    )
    labels = [label for (label,) in sorted_df.take(len(usable.classes))]
    return StringIndexerModel.from_labels(
        labels, label_col, CLASS_INDEX, handleInvalid="error"
    )


def class_name(indexer: StringIndexerModel, class_index: Column) -> Column:
    """Map class indexes back to their names."""
    return F.get(
        F.lit(list(indexer.labels)).cast("array<string>"), class_index.cast("int")
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted MLlib pipeline for label indexing, feature assembly and scaling."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, usable: Catalogue, scale: bool = True) -> Self:
        """Fit on usable rows, scaling features by sample standard deviation without centring.

        A feature whose standard deviation is zero or undefined is scaled to 0.
        """
        indexer = fit_class_index(usable)
        df = usable.rows
        if not indexer.labels:
            # The scaler fails on empty input; a dummy row also leaves standard deviations undefined.
            zeros = dict.fromkeys(usable.features, F.lit(0.0))
            df = df.sparkSession.range(1).withColumns(zeros)
        assembler = VectorAssembler(inputCols=usable.features, outputCol=FEATURES)
        scaler = StandardScaler(
            inputCol=FEATURES, outputCol=SCALED_FEATURES, withStd=scale
        )
        return cls(
            PipelineModel(
                [indexer, *Pipeline(stages=[assembler, scaler]).fit(df).stages]
            )
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a preprocessor written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save as a standard MLlib pipeline, failing if the path already exists."""
        self.pipeline.save(path)

    @property
    def index(self) -> StringIndexerModel:
        """The fitted label indexer."""
        return self.pipeline.stages[0]

    @property
    def classes(self) -> tuple[str, ...]:
        """The class names in index order."""
        return tuple(self.index.labels)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns in vector order."""
        return tuple(self.pipeline.stages[1].getInputCols())

    @property
    def divisors(self) -> list[float]:
        """The scaling divisor of each feature; 0 for a constant feature."""
        scaler = self.pipeline.stages[2]
        return (
            scaler.std.toArray().tolist()
            if scaler.getWithStd()
            else [1.0] * len(self.features)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the class index and both feature vectors. Rows must be complete, with known labels."""
        return self.pipeline.transform(df)

    def scale(self, df: DataFrame) -> DataFrame:
        """Add only the ``features`` and ``scaled_features`` vectors; no label is required."""
        return PipelineModel(self.pipeline.stages[1:]).transform(df)

    def table(self, complete: Catalogue) -> DataFrame:
        """Return the key, ``class_index`` (null if unknown) and one column per scaled feature."""
        lenient_indexer = self.index.copy({self.index.handleInvalid: "keep"})
        prepared_df = lenient_indexer.transform(self.scale(complete.rows))
        valid_index = F.when(
            F.col(CLASS_INDEX) < len(self.classes), F.col(CLASS_INDEX).cast("int")
        )
        return prepared_df.withColumn(
            "values", vector_to_array(SCALED_FEATURES)
        ).select(
            complete.key,
            valid_index.alias(CLASS_INDEX),
            *[F.col("values")[i].alias(name) for i, name in enumerate(self.features)],
        )
