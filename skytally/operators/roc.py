"""ROC curves and AUC for rows with a ``score`` and a boolean ``positive`` label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import SCORE_SCALE, quantize_score

# Scores in [0, 1] fall into 10,001 buckets, each with at most 100,000 distinct scores.
_UNITS_PER_BUCKET = 100_000
# Binned AUC starts from 100,001 equal-width cells covering [0, 1].
_UNITS_PER_CELL = 10_000


def class_counts() -> list[Column]:
    """Return the aggregate expressions ``n_positive`` and ``n_negative``."""
    return [
        F.expr("count_if(positive) AS n_positive"),
        F.expr("count_if(NOT positive) AS n_negative"),
    ]


def roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    also_count: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ``auc``, overall or per group, comparing scores at nine decimal places.

    ``also_count`` maps output column names to predicates whose rows are counted in the same pass.
    """
    extras = [
        F.count_if(condition).alias(name)
        for name, condition in (also_count or {}).items()
    ]
    quantized_score = quantize_score(F.col("score")).alias("value")
    value_counts = scored.groupBy(*by, quantized_score).agg(*class_counts(), *extras)
    bucket = F.floor(F.col("value") / _UNITS_PER_BUCKET)
    return auc_from_counts(value_counts.withColumn("bucket", bucket), by)


def auc_from_counts(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``auc`` from :func:`class_counts` per ``value``.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half; it is null if either class is absent. ``bucket`` must be non-decreasing in
    ``value``. Pairs are counted with cumulative sums, first over the values within each bucket and
    then over bucket totals, so no pairs are materialized and no task sorts an entire group.
    """
    bucket_totals = _aggregate_pair_wins(
        _with_tie_credit(value_counts), [*by, "bucket"], "value"
    )
    return _with_auc(_aggregate_pair_wins(bucket_totals, by, "bucket"))


def binned_auc(scored: DataFrame, max_bins: int = 1000) -> DataFrame:
    """Estimate the ``auc`` of scores in [0, 1] from ``n_bins`` roughly equal-frequency bins.

    Scores are counted in fine equal-width cells, which are then merged by cumulative count.
    Bins are therefore narrow where scores are dense, which is where merging would lose accuracy.
    """
    cell = F.floor(quantize_score(F.col("score")) / _UNITS_PER_CELL)
    cells = scored.groupBy(cell.alias("cell")).agg(*class_counts())
    size = F.col("n_positive") + F.col("n_negative")
    midrank = F.sum(size).over(Window.orderBy("cell")) - size / 2
    bins = (
        cells.withColumn(
            "bin", F.floor(max_bins * midrank / F.sum(size).over(Window.partitionBy()))
        )
        .groupBy("bin")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
        )
        .withColumn("n_bins", F.lit(1))
    )
    auc_df = _with_auc(_aggregate_pair_wins(_with_tie_credit(bins), [], "bin"))
    return auc_df.withColumn("n_bins", F.col("n_bins").cast("int"))


def roc_curve(scored: DataFrame, steps: int = 1000) -> DataFrame:
    """Compute true and false positive counts, their rates and ``precision`` at each threshold.

    A row is predicted positive when its score is at least ``step_no / steps``.
    """
    all_steps = scored.sparkSession.range(steps + 1, numPartitions=1).toDF("step_no")
    step_counts = (
        scored.select(_threshold_index(steps).alias("step_no"), "positive")
        .unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step_no")
        .agg(*class_counts())
    )
    desc_window = Window.orderBy(F.desc("step_no"))
    global_window = Window.partitionBy()
    tp = F.sum("n_positive").over(desc_window)
    fp = F.sum("n_negative").over(desc_window)
    return step_counts.select(
        F.col("step_no").cast("int"),
        tp.alias("n_true"),
        fp.alias("n_false"),
        F.try_divide(tp, F.sum("n_positive").over(global_window)).alias("true_rate"),
        F.try_divide(fp, F.sum("n_negative").over(global_window)).alias("false_rate"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )


def calibration(scored: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute ``mean_score`` and ``positive_rate`` for each non-empty bin of scores in [0, 1].

    Bins are equal-width and ``band_no`` is the 0-based bin index. Where the two means agree, scores
    are calibrated and can be interpreted as probabilities.
    """
    bin_index = F.least(_threshold_index(n_bins), F.lit(n_bins - 1))
    return scored.groupBy(bin_index.cast("int").alias("band_no")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("positive").cast("int")).alias("positive_rate"),
    )


def _threshold_index(steps: int) -> Column:
    """Return the largest k such that the score, at nine decimals, is at least ``k / steps``."""
    return F.floor(quantize_score(F.col("score")) * steps / SCORE_SCALE)


def _with_tie_credit(counts: DataFrame) -> DataFrame:
    # Use doubles, because pair counts overflow a 64-bit integer at a few billion rows.
    return counts.withColumn(
        "wins", F.lit(0.5) * F.col("n_positive") * F.col("n_negative")
    )


def _aggregate_pair_wins(
    counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum counts per group, crediting each positive a win per negative lower in ``order_col``."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("n_negative").over(window).cast("double"), F.lit(0.0)
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name not in (*by, order_col)
    ]
    with_wins = counts.withColumn(
        "wins", F.col("wins") + F.col("n_positive") * negatives_below
    )
    return with_wins.groupBy(*by).agg(*sums)


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return totals.withColumn("auc", F.try_divide("wins", n_pairs)).drop("wins")
