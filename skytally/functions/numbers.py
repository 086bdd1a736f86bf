"""Small numeric expressions shared by the catalogue and model code."""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare model scores at nine decimal places so the summation order of trees cannot break a tie.
SCORE_SCALE = 1_000_000_000
# Split gains within this tolerance are treated as equal.
GAIN_TOLERANCE = 1e-12

Counts = TypeVar("Counts", Column, np.ndarray)


def is_finite(*col_names: str) -> Column:
    """Check that none of the named columns is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    predicate = " AND ".join(f"abs(`{name}`) < double('inf')" for name in col_names)
    return F.expr(f"coalesce({predicate}, false)")


def quantize_score(score: Column) -> Column:
    """Round ``score`` to nine decimal places, scaled to a whole number by ``SCORE_SCALE``."""
    return F.rint(score * SCORE_SCALE)


def gini_gain(
    left_positive: Counts,
    left_negative: Counts,
    total_positive: Counts,
    total_negative: Counts,
) -> Counts:
    """Compute a split's decrease in Gini impurity, weighting each child by its size."""
    parent = _weighted_impurity(total_positive, total_negative)
    left = _weighted_impurity(left_positive, left_negative)
    right = _weighted_impurity(
        total_positive - left_positive, total_negative - left_negative
    )
    return (parent - left - right) / (total_positive + total_negative)


def _weighted_impurity(positive: Counts, negative: Counts) -> Counts:
    # The epsilon avoids division by zero for an empty node and is lost to rounding otherwise.
    return positive * 2.0 * negative / (positive + negative + 1e-300)
