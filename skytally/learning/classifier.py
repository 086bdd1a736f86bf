"""MLlib decision tree and random forest classifiers, paired with their fitted preprocessors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.numbers import is_finite
from skytally.learning.preparation import (
    CLASS_INDEX,
    SCALED_FEATURES,
    Preprocessor,
    class_name,
)
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import cached
from skytally.operators.requests import request_keys_for

TREE = "dt"
FOREST = "rf"
ESTIMATORS = {TREE: DecisionTreeClassifier, FOREST: RandomForestClassifier}
MODEL_TYPES = {
    TREE: DecisionTreeClassificationModel,
    FOREST: RandomForestClassificationModel,
}

# Concurrent fits use the idle time between tree levels, but each one caches its own binned copy
# of the training rows.
PARALLEL_FITS_SETTING = "spark.skytally.parallelFits"
DEFAULT_PARALLEL_FITS = 5
# A fit caches a few hundred bytes per row, so this nearly fills a typical core's storage memory.
HELD_ROWS_PER_CORE = 1_500_000

# Beyond this depth, caching each row's node ID per tree is faster than traversing from the root
# at every level. It uses more storage and produces the same trees.
_MAX_WALKED_DEPTH = 5
# MLlib limits depth to 30, so only a fit with several passes per level writes checkpoints.
_REMEMBER_NODES = {"cacheNodeIds": True, "checkpointInterval": 32}

TreeModel = DecisionTreeClassificationModel | RandomForestClassificationModel
Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class ModelSpec:
    """Hyperparameters for a Gini decision tree (``dt``) or a 20-tree random forest (``rf``)."""

    family: str
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 123

    def fit(self, prepared_df: DataFrame) -> TreeModel:
        """Fit a model on the output of :meth:`Preprocessor.apply`."""
        is_deep_forest = self.family == FOREST and self.max_depth > _MAX_WALKED_DEPTH
        estimator = ESTIMATORS[self.family](
            labelCol=CLASS_INDEX,
            featuresCol=SCALED_FEATURES,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
            **(_REMEMBER_NODES if is_deep_forest else {}),
        )
        # A newly fitted forest's training summary references the session, which is not serializable
        # once any of its jobs has used an Observation. A copy has the same trees and no summary.
        return estimator.fit(prepared_df).copy()


@dataclass(frozen=True)
class Classifier:
    """A preprocessor and model that together predict class labels from feature columns."""

    preparation: Preprocessor
    model: TreeModel

    @classmethod
    def fit(cls, train_set: Catalogue, spec: ModelSpec, scale: bool = True) -> Self:
        """Fit both the preprocessor and the model on the same usable rows."""
        preprocessor = fit_binary_preprocessor(train_set, scale)
        return cls(preprocessor, spec.fit(preprocessor.apply(train_set.rows)))

    @property
    def request_keys(self) -> dict[str, str]:
        """Mapping from feature column to request key."""
        return request_keys_for(self.preparation.features)

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances (normalized mean decrease in impurity), in feature order."""
        values = self.model.featureImportances.toArray().tolist()
        return dict(zip(self.preparation.features, values))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``votes`` (see :func:`with_raw_predictions`) and ``prediction`` to complete rows."""
        scored_df = with_raw_predictions(self.preparation.scale(rows), self.model)
        prediction = predicted_label(self.preparation).alias("prediction")
        return scored_df.select(*rows.columns, "votes", prediction)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to all rows; it is null where a feature is missing or not finite."""
        features = self.preparation.features
        is_complete = F.col("complete")
        # The assembler fails on missing values, so zero-fill those rows and null their prediction.
        filled_df = rows.withColumn("complete", is_finite(*features)).select(
            F.struct(*rows.columns).alias("original"),
            is_complete,
            *[F.expr(f"if(complete, `{name}`, 0) AS `{name}`") for name in features],
        )
        prediction = F.when(is_complete, F.col("prediction")).alias("prediction")
        return self.predict(filled_df).select("original.*", prediction)


def fit_binary_preprocessor(train_set: Catalogue, scale: bool = True) -> Preprocessor:
    """Fit a preprocessor, raising ``ValueError`` unless both classes are present."""
    preprocessor = Preprocessor.fit(train_set, scale)
    if len(preprocessor.classes) != 2:
        raise ValueError(
            f"training needs usable rows of both {train_set.classes}; found {preprocessor.classes}"
        )
    return preprocessor


def require_both_classes(prepared_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows, or raise if a class is missing, since MLlib would still report an AUC."""
    min_index, max_index = prepared_df.agg(
        F.min(CLASS_INDEX), F.max(CLASS_INDEX)
    ).first()
    if min_index == max_index:
        raise ValueError(
            f"the {split_name} rows lack a class, so they cannot judge a model"
        )
    return prepared_df


def model_auc(
    model: TreeModel, prepared_df: DataFrame, rank_by: str = "rawPrediction"
) -> float:
    """Compute the exact ROC AUC from the minority class's raw score or ``probability``."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=rank_by, labelCol=CLASS_INDEX, numBins=0
    )
    return evaluator.evaluate(model.transform(prepared_df))


def with_raw_predictions(
    prepared_df: DataFrame, model: TreeModel, name: str = "votes"
) -> DataFrame:
    """Add raw scores by class index: a tree's leaf counts, or a forest's summed probabilities."""
    raw_prediction = vector_to_array(model.getRawPredictionCol())
    return model.transform(prepared_df).select(
        *prepared_df.columns, raw_prediction.alias(name)
    )


def with_raw_predictions_per_model(
    prepared_df: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Return one row per input row and model, with ``model_no`` and ``votes``, in a single scan."""
    names = [f"votes_{model_no}" for model_no in range(len(models))]
    scored_df = prepared_df
    for name, model in zip(names, models):
        scored_df = with_raw_predictions(scored_df, model, name)
    return scored_df.select(
        *prepared_df.columns, F.posexplode(F.array(*names)).alias("model_no", "votes")
    )


def predicted_label(preprocessor: Preprocessor) -> Column:
    """Return the class label with the most ``votes``; ties resolve to the more frequent class."""
    return class_name(preprocessor.index, F.col("votes")[1] > F.col("votes")[0])


def class_probability(preprocessor: Preprocessor, name: str) -> Column:
    """Return the named class's mean leaf probability by normalizing ``votes``."""
    votes = F.col("votes")
    return votes[preprocessor.classes.index(name)] / (votes[0] + votes[1])


@contextmanager
def in_cache(catalogue: Catalogue) -> Iterator[Catalogue]:
    """Cache a catalogue within the context so that iterative training reads its source once.

    Partitioning is preserved. At each tree level, every task shuffles a histogram per active node
    regardless of its row count, so adding partitions would only multiply that work.
    """
    with cached(catalogue.rows) as rows:
        yield catalogue.with_rows(rows)


def cache_training_rows(catalogue: Catalogue) -> AbstractContextManager[Catalogue]:
    """Cache only what training needs: the key, label and feature columns of the usable rows."""
    usable_df = catalogue.usable().rows.select(
        catalogue.key, catalogue.label, *catalogue.features
    )
    return in_cache(catalogue.with_rows(usable_df))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    rows_per_fit: int = 0,
) -> list[Result]:
    """Run the Spark jobs of several fits concurrently, under the caller's job group.

    Unless set in the session config, concurrency decreases as ``rows_per_fit`` grows. Large fits
    would otherwise evict each other's cached rows to disk and reread them at every tree level.
    """
    capacity = (
        HELD_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(rows_per_fit, 1)
    )
    default_threads = max(1, min(capacity, DEFAULT_PARALLEL_FITS))
    n_threads = int(spark.conf.get(PARALLEL_FITS_SETTING, str(default_threads)))
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
