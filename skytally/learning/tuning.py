"""Grid search over tree depth and bin count for each model family, scored by validation AUC."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw, assign_split
from skytally.learning.classifier import (
    FOREST,
    TREE,
    ModelSpec,
    fit_binary_preprocessor,
    run_in_parallel,
    model_auc,
    cache_training_rows,
)
from skytally.learning.preparation import CLASS_INDEX, SCALED_FEATURES, Preprocessor
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import cached, create_small_dataframe

FAMILIES = (TREE, FOREST)
SPLIT_NAMES = ("fit", "validation", "test")

_SCORES_SCHEMA = (
    "model_id STRING, max_depth INT, max_bins INT, n_usable BIGINT, n_fit BIGINT, "
    "n_validation BIGINT, validation_auc DOUBLE, chosen BOOLEAN"
)


@dataclass(frozen=True)
class Search:
    """Grid search settings: the hyperparameter grid, split fractions and score column for AUC.

    ``validation_share`` is a fraction of the rows left after the test split. A single tree's raw
    prediction is a leaf's class count, so ranking by ``probability`` tends to give it a higher AUC.
    """

    depths: Sequence[int] = (3, 10)
    bins: Sequence[int] = (10, 30)
    seed: int = 12345
    test_share: float = 0.2
    validation_share: float = 0.2
    rank_by: Literal["rawPrediction", "probability"] = "rawPrediction"

    @property
    def has_rivals(self) -> bool:
        """Whether the grid has more than one candidate."""
        return len(self.grid(TREE)) > 1

    def grid(self, family: str) -> list[ModelSpec]:
        """Return the family's candidate specs, ordered by depth and then bin count."""
        param_grid = product(sorted(set(self.depths)), sorted(set(self.bins)))
        return [ModelSpec(family, depth, bins, self.seed) for depth, bins in param_grid]

    def part(self, key_col: str) -> Column:
        """Assign each row to the ``fit``, ``validation`` or ``test`` split.

        The first two together form the training set.
        """
        train_fraction = 1 - self.test_share
        weights = {
            "fit": train_fraction * (1 - self.validation_share),
            "validation": train_fraction * self.validation_share,
            "test": self.test_share,
        }
        return assign_split(random_draw(F.col(key_col), self.seed), weights)


def split_size_aggregates(usable: Catalogue) -> list[Column]:
    """Build the ``n_<split>`` and ``n_<split>_positive`` aggregates over the ``part`` column."""
    aggregates = []
    for split in SPLIT_NAMES:
        in_split = F.col("part") == split
        aggregates.append(F.count_if(in_split).alias(f"n_{split}"))
        aggregates.append(
            F.count_if(in_split & usable.is_positive).alias(f"n_{split}_positive")
        )
    return aggregates


def require_both_classes_in_split(split: str, sizes: Mapping[str, int]) -> None:
    """Raise if the counts from :func:`split_size_aggregates` show a split is missing a class.

    MLlib would still report an AUC in that case.
    """
    if not 0 < sizes[f"n_{split}_positive"] < sizes[f"n_{split}"]:
        raise ValueError(f"the {split} rows lack a class, so they cannot judge a model")


def cache_prepared_rows(
    preprocessor: Preprocessor, df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache the model inputs so fits and evaluations do not repeat splitting and preprocessing."""
    return cached(preprocessor.apply(df).select("part", CLASS_INDEX, SCALED_FEATURES))


def evaluate_candidates(
    prepared_df: DataFrame, config: Search, families: Sequence[str]
) -> dict[ModelSpec, float]:
    """Fit each candidate on the ``fit`` split and return its AUC on the ``validation`` split."""
    fit_df = prepared_df.where(F.col("part") == "fit")
    validation_df = prepared_df.where(F.col("part") == "validation")
    specs = [spec for family in families for spec in config.grid(family)]
    slowest_first = sorted(
        specs, key=lambda spec: (spec.family != FOREST, -spec.max_depth)
    )

    def evaluate(spec: ModelSpec) -> tuple[ModelSpec, float]:
        return spec, model_auc(spec.fit(fit_df), validation_df, config.rank_by)

    aucs = dict(
        run_in_parallel(
            prepared_df.sparkSession, evaluate, slowest_first, fit_df.count()
        )
    )
    return {spec: aucs[spec] for spec in specs}


def select_best_spec(aucs: dict[ModelSpec, float], family: str) -> ModelSpec:
    """Return the family's highest-AUC spec, breaking ties by smaller depth, then fewer bins."""
    candidates = [spec for spec in aucs if spec.family == family]
    return min(
        candidates, key=lambda spec: (-aucs[spec], spec.max_depth, spec.max_bins)
    )


def tune(
    prepared_df: DataFrame, config: Search, families: Sequence[str]
) -> list[ModelSpec]:
    """Return the best spec for each family, skipping evaluation if there is only one candidate."""
    if not config.has_rivals:
        return [config.grid(family)[0] for family in families]
    aucs = evaluate_candidates(prepared_df, config, families)
    return [select_best_spec(aucs, family) for family in families]


def grid_scores(
    catalogue: Catalogue, config: Search = Search(), families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Return every candidate's ``validation_auc``, flagging each family's best as ``chosen``."""
    with cache_training_rows(catalogue) as usable:
        split_df = usable.rows.withColumn("part", config.part(usable.key))
        preprocessor = fit_binary_preprocessor(usable)
        sizes = split_df.agg(*split_size_aggregates(usable)).first().asDict()
        require_both_classes_in_split("validation", sizes)
        with cache_prepared_rows(preprocessor, split_df) as prepared_df:
            aucs = evaluate_candidates(prepared_df, config, families)
    counts = (
        sum(sizes[f"n_{name}"] for name in SPLIT_NAMES),
        sizes["n_fit"],
        sizes["n_validation"],
    )
    best_specs = {select_best_spec(aucs, family) for family in families}
    score_rows = [
        (spec.family, spec.max_depth, spec.max_bins, *counts, auc, spec in best_specs)
        for spec, auc in aucs.items()
    ]
    return create_small_dataframe(
        catalogue.rows.sparkSession, score_rows, _SCORES_SCHEMA
    )
