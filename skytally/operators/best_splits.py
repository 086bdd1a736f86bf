"""Find each feature's best Gini split across all of its values, using exact counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import GAIN_TOLERANCE, gini_gain
from skytally.operators.catalogue import Catalogue
from skytally.operators.order_statistics import BucketedFeatures
from skytally.operators.ranking import with_rank


def best_split_per_feature(catalogue: Catalogue) -> DataFrame:
    """Return each feature's best ``threshold``, its ``gain`` and the left and right class counts.

    Only usable rows are counted. Rows at or below the threshold go left, and ties in gain go to
    the smallest threshold. Constant features have no split and are omitted.
    """
    counts = BucketedFeatures.of(catalogue.usable()).running_counts(_prune_buckets)
    splits = (
        counts.selectExpr(
            "feature_no",
            "bucket",
            "value AS threshold",
            "negative_so_far AS left_negative",
            "positive_so_far AS left_positive",
            "all_negative",
            "all_positive",
        )
        .where("left_positive + left_negative < all_positive + all_negative")
        .withColumn("gain", _gain("left_positive", "left_negative"))
    )
    # Merge splits with equal gain within each bucket, leaving only a few candidates per feature.
    # The left counts increase with the threshold, so all three minimums come from the same split.
    candidates = (
        _filter_near_best_gain(splits, "feature_no", "bucket")
        .groupBy("feature_no", "bucket", "gain", "all_positive", "all_negative")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("threshold", "left_positive", "left_negative")
            ]
        )
    )
    ranked = with_rank(
        _filter_near_best_gain(candidates, "feature_no"), ["threshold"], ["feature_no"]
    )
    return ranked.where("rank = 1").select(
        catalogue.feature_name().alias("feature"),
        "threshold",
        "gain",
        "left_negative",
        "left_positive",
        F.expr("all_negative - left_negative AS right_negative"),
        F.expr("all_positive - left_positive AS right_positive"),
    )


def _prune_buckets(buckets: DataFrame) -> DataFrame:
    """Drop buckets in which no threshold can match the best split at a bucket boundary.

    Gain is convex in the two left-side class counts, so within a bucket it is bounded by its value
    at the corners, where each class in the bucket falls entirely on one side of the split.
    """
    corner_gains = [
        _gain(left_positive, left_negative)
        for left_positive in ("positive_so_far", "positive_so_far - n_positive")
        for left_negative in ("negative_so_far", "negative_so_far - n_negative")
    ]
    best_boundary_gain = F.max(corner_gains[0]).over(Window.partitionBy("feature_no"))
    with_shortfall = buckets.withColumn(
        "shortfall", best_boundary_gain - F.greatest(*corner_gains)
    )
    return with_shortfall.where(F.col("shortfall") <= 2 * GAIN_TOLERANCE)


def _gain(left_positive: str, left_negative: str) -> Column:
    return gini_gain(
        *map(F.expr, (left_positive, left_negative, "all_positive", "all_negative"))
    )


def _filter_near_best_gain(splits: DataFrame, *keys: str) -> DataFrame:
    with_best_gain = splits.withColumn(
        "best_gain", F.max("gain").over(Window.partitionBy(*keys))
    )
    return with_best_gain.where(F.col("gain") >= F.col("best_gain") - GAIN_TOLERANCE)
