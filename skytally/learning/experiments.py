"""Train models and evaluate them on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw, assign_split
from skytally.learning.classifier import (
    FOREST,
    Classifier,
    ModelSpec,
    fit_binary_preprocessor,
    run_in_parallel,
    model_auc,
    require_both_classes,
    cache_training_rows,
    class_probability,
)
from skytally.learning.preparation import SCALED_FEATURES
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import (
    checkpoint_to_shared_folder,
    create_small_dataframe,
)
from skytally.operators.roc import roc_auc

DEFAULT_FOREST = ModelSpec(FOREST)
DEEP_FOREST = ModelSpec(FOREST, max_depth=10, max_bins=30)

_CURVE_SCHEMA = (
    "train_percent INT, n_usable BIGINT, n_train BIGINT, n_test BIGINT, train_auc DOUBLE, "
    "test_auc DOUBLE"
)


@dataclass(frozen=True)
class HoldOutResult:
    """A fitted classifier, the usable rows with a ``split`` column, and the test set AUC."""

    classifier: Classifier
    rows: DataFrame
    test_auc: float


def fit_with_hold_out(
    usable: Catalogue, spec: ModelSpec, test_fraction: float = 0.3
) -> HoldOutResult:
    """Randomly split usable rows and fit the preprocessor and model on the training set only."""
    split = assign_split(
        _draw(usable, spec), {"train": 1 - test_fraction, "test": test_fraction}
    )
    split_df = usable.rows.withColumn("split", split)
    classifier = Classifier.fit(
        usable.with_rows(split_df.where(F.col("split") == "train")), spec
    )
    test_df = classifier.preparation.apply(split_df.where(F.col("split") == "test"))
    test_auc = model_auc(classifier.model, require_both_classes(test_df, "test"))
    return HoldOutResult(classifier, split_df, test_auc)


def score_with_hold_out(
    catalogue: Catalogue, spec: ModelSpec = DEFAULT_FOREST
) -> DataFrame:
    """Score every usable row with a model fitted on the training split.

    The result has ``split``, ``share`` (positive class probability), ``prediction`` and
    ``test_auc``.
    """
    with cache_training_rows(catalogue) as usable:
        result = fit_with_hold_out(usable, spec)
    return result.classifier.predict(result.rows).select(
        usable.key,
        usable.label,
        "split",
        class_probability(result.classifier.preparation, usable.classes[1]).alias(
            "share"
        ),
        "prediction",
        F.lit(result.test_auc).alias("test_auc"),
    )


def cross_validate(
    catalogue: Catalogue, spec: ModelSpec = DEFAULT_FOREST, n_folds: int = 5
) -> DataFrame:
    """Return each usable row's ``fold``, out-of-fold probability (``share``) and ``fold_auc``."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    with cache_training_rows(catalogue) as usable:
        fold = F.floor(_draw(usable, spec) * n_folds).cast("int")

        def score_fold(fold_no: int) -> DataFrame:
            classifier = Classifier.fit(usable.where(fold != fold_no), spec)
            return classifier.predict(usable.rows.where(fold == fold_no)).select(
                usable.key,
                usable.label,
                F.lit(fold_no).alias("fold"),
                class_probability(classifier.preparation, usable.classes[1]).alias(
                    "score"
                ),
            )

        fold_dfs = run_in_parallel(usable.rows.sparkSession, score_fold, range(n_folds))
        scored_df = checkpoint_to_shared_folder(reduce(DataFrame.unionByName, fold_dfs))
    auc_rows = roc_auc(
        scored_df.withColumn("positive", usable.is_positive), ["fold"]
    ).collect()
    auc_by_fold = {row.fold: row.auc for row in auc_rows}
    fold_aucs = F.lit([auc_by_fold.get(i) for i in range(n_folds)]).cast(
        "array<double>"
    )
    probabilities_df = scored_df.withColumnRenamed("score", "share")
    return probabilities_df.withColumn("fold_auc", F.get(fold_aucs, "fold"))


def learning_curve(
    catalogue: Catalogue,
    spec: ModelSpec = DEEP_FOREST,
    percents: Sequence[int] = (10, 25, 50, 100),
    test_fraction: float = 0.2,
) -> DataFrame:
    """Compute training and test AUC for models fitted on nested subsets of the training set."""
    spark = catalogue.rows.sparkSession
    train_fraction = 1 - test_fraction
    cutoffs = [train_fraction * (percent / 100) for percent in percents]
    with cache_training_rows(catalogue) as usable:
        rand = _draw(usable, spec)
        preprocessor = fit_binary_preprocessor(usable.where(rand < train_fraction))
        prepared_df = preprocessor.apply(usable.rows)
        test_df = require_both_classes(
            prepared_df.where(rand >= train_fraction), "test"
        )

        def evaluate_subset(cutoff: float) -> tuple[int, float, float]:
            train_df = prepared_df.where(rand < cutoff)
            model = spec.fit(train_df)
            return (
                train_df.count(),
                model_auc(model, train_df),
                model_auc(model, test_df),
            )

        metrics = run_in_parallel(spark, evaluate_subset, cutoffs)
        n_usable, n_test = usable.rows.agg(
            F.count("*"), F.count_if(rand >= train_fraction)
        ).first()
    curve_rows = [
        (percent, n_usable, n_train, n_test, train_auc, test_auc)
        for percent, (n_train, train_auc, test_auc) in zip(percents, metrics)
    ]
    return create_small_dataframe(spark, curve_rows, _CURVE_SCHEMA)


def feature_importance(
    catalogue: Catalogue, spec: ModelSpec = DEFAULT_FOREST
) -> DataFrame:
    """Fit on all usable rows and rank features by ``importance``, breaking ties by column order."""
    with cache_training_rows(catalogue) as usable:
        importances = Classifier.fit(usable, spec).importances
    ranked_features = sorted(importances, key=lambda name: -importances[name])
    return create_small_dataframe(
        catalogue.rows.sparkSession,
        [
            (name, importances[name], rank)
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature STRING, importance DOUBLE, rank INT",
    )


def eliminate_features(
    catalogue: Catalogue,
    spec: ModelSpec = DEFAULT_FOREST,
    min_features: int = 3,
    validation_fraction: float = 0.2,
) -> DataFrame:
    """Run recursive feature elimination until ``min_features`` remain.

    Returns one row per ``round_no`` and remaining ``feature``, with its ``importance`` and the
    round's ``validation_auc``. ``weakest`` flags the least important feature (the last on a tie).
    """
    if not 1 <= min_features <= len(catalogue.features):
        raise ValueError(
            f"cannot keep {min_features} of {len(catalogue.features)} features"
        )
    round_importances, eval_args = [], []
    with cache_training_rows(catalogue) as usable:
        is_training = _draw(usable, spec) < 1 - validation_fraction
        indexer = fit_binary_preprocessor(usable.where(is_training), scale=False).index
        indexed_df = indexer.transform(usable.rows)
        require_both_classes(indexed_df.where(~is_training), "validation")
        remaining = list(usable.features)
        while len(remaining) >= min_features:
            # Trees are scale-invariant, so the remaining columns are assembled without scaling.
            assembler = VectorAssembler(inputCols=remaining, outputCol=SCALED_FEATURES)
            assembled_df = assembler.transform(indexed_df)
            model = spec.fit(assembled_df.where(is_training))
            round_importances.append(
                dict(zip(remaining, model.featureImportances.toArray().tolist()))
            )
            eval_args.append((model, assembled_df.where(~is_training)))
            remaining = [
                name
                for name in remaining
                if name != _least_important_feature(round_importances[-1])
            ]
        aucs = run_in_parallel(
            indexed_df.sparkSession, lambda args: model_auc(*args), eval_args
        )
    report_rows = [
        (round_no, name, importance, name == _least_important_feature(importances), auc)
        for round_no, (importances, auc) in enumerate(
            zip(round_importances, aucs), start=1
        )
        for name, importance in importances.items()
    ]
    return create_small_dataframe(
        catalogue.rows.sparkSession,
        report_rows,
        "round_no INT, feature STRING, importance DOUBLE, weakest BOOLEAN, validation_auc DOUBLE",
    )


def _least_important_feature(importances: dict[str, float]) -> str:
    return min(reversed(importances), key=importances.get)


def _draw(catalogue: Catalogue, spec: ModelSpec) -> Column:
    return random_draw(F.col(catalogue.key), spec.seed)
