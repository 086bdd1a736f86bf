"""Approximate word statistics from sketches, with memory use independent of vocabulary size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.words import whitespace_words
from skytally.operators.layout import sketch_merge_bucket
from skytally.operators.word_counts import explode_words

# A frequent-items sketch tracking m words has an error below 2.7 / m of all occurrences, so a
# capacity of this factor / min_share keeps the error under a seventh of the threshold.
_SKETCH_CAPACITY_FACTOR = 20
# Theta sketches of 2^14 hashes have a standard error of 0.8%, and are exact below that size.
_LG_NOMINAL_ENTRIES = 14


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every word with at least ``min_share`` of all occurrences, and none below half that.

    Returns ``word``, ``n_estimate`` (accurate to a fifth of the threshold) and the exact ``total``.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie in (0, 1], not {min_share}")
    capacity = math.ceil(_SKETCH_CAPACITY_FACTOR / min_share)
    partial_sketches = (
        explode_words(lines.select(sketch_merge_bucket(), "line_text"), ["lane"])
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {capacity})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return merged.select(
        F.inline(candidates).alias("word", "n_estimate"), "total"
    ).where(F.col("n_estimate") >= 0.75 * min_share * F.col("total"))


def vocabulary_growth(lines: DataFrame, day_col: str) -> DataFrame:
    """Compute exact ``n_words`` and estimated ``distinct_day`` and ``distinct_so_far`` per day.

    A theta sketch keeps the smallest hashes, so the estimates depend only on which words occur,
    not on their order or duplicates. The cumulative union reads one sketch per day.
    """
    partial_sketches = (
        lines.select(day_col, sketch_merge_bucket(), "line_text")
        .select(
            day_col,
            "lane",
            F.explode_outer(whitespace_words(F.col("line_text"))).alias("word"),
        )
        .groupBy(day_col, "lane")
        .agg(
            F.count("word").alias("n_words"),
            F.theta_sketch_agg("word", _LG_NOMINAL_ENTRIES).alias("sketch"),
        )
    )
    union = F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)
    daily = partial_sketches.groupBy(day_col).agg(
        F.sum("n_words").alias("n_words"), union.alias("sketch")
    )
    return daily.select(
        day_col,
        "n_words",
        F.theta_sketch_estimate("sketch").alias("distinct_day"),
        F.theta_sketch_estimate(union.over(Window.orderBy(day_col))).alias(
            "distinct_so_far"
        ),
    )
