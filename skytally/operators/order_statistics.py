"""Per-feature quantiles and cumulative counts, computed without a single-partition sort.

A quantile sketch splits each feature into buckets of roughly equal size. It only partitions the
work: bucket counts are exact, and the relevant buckets are then aggregated by distinct value.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import checkpoint_to_shared_folder, sketch_merge_bucket
from skytally.operators.roc import class_counts

MAX_BUCKETS = 16_384
# A KLL sketch of this size has a normalized rank error of about 0.02%.
_SKETCH_SIZE = 16_384


def approximate_edges(catalogue: Catalogue, n_bins: int) -> DataFrame:
    """Estimate the edges between ``n_bins`` equal-frequency bins per ``feature``, in one pass.

    Every ``edge`` is an observed value of the feature, and ``n`` is the exact row count.
    """
    edges = _build_quantile_sketches(catalogue).select(
        "feature_no", "n", F.posexplode(_quantile_edges(n_bins)).alias("index", "edge")
    )
    return edges.select(
        catalogue.feature_name().alias("feature"),
        F.expr("index + 1 AS edge_no"),
        "edge",
        "n",
    )


def with_buckets(catalogue: Catalogue, edges: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``bucket_0``, ``bucket_1``, etc.: the number of edges below each feature's value."""
    # Bucketizer intervals are left-closed; shifting edges up by one ULP makes them right-closed.
    splits = [
        sorted(
            {
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in feature_edges),
                math.inf,
            }
        )
        for feature_edges in edges
    ]
    names = [f"bucket_{index}" for index in range(len(splits))]
    bucketizer = Bucketizer(
        inputCols=catalogue.features, outputCols=names, splitsArray=splits
    )
    bucketed = bucketizer.transform(catalogue.rows)
    return bucketed.withColumns({name: F.expr(f"int({name})") for name in names})


@dataclass(frozen=True)
class BucketedFeatures:
    """Long-format ``feature_no``, ``bucket``, ``value`` and ``positive`` for ``n`` valid rows."""

    values: DataFrame
    n: int

    @classmethod
    def of(cls, catalogue: Catalogue) -> Self:
        """Eagerly sketch the features and assign buckets, whose count and size grow as sqrt(n)."""
        sketches = checkpoint_to_shared_folder(_build_quantile_sketches(catalogue))
        n = max((row.n for row in sketches.select("n").collect()), default=0)
        n_buckets = min(math.isqrt(n) // 4 + 2, MAX_BUCKETS)
        edges = dict(
            sketches.select("feature_no", _quantile_edges(n_buckets)).collect()
        )
        # Empty input produces no edges, so default to an arbitrary one.
        bucket_edges = [
            edges.get(index, [0.0]) for index in range(len(catalogue.features))
        ]
        structs_sql = ", ".join(
            f"struct({index} AS feature_no, bucket_{index} AS bucket, double(`{name}`) AS value)"
            for index, name in enumerate(catalogue.features)
        )
        values = with_buckets(catalogue, bucket_edges).select(
            F.expr(f"inline(array({structs_sql}))"),
            catalogue.is_positive.alias("positive"),
        )
        return cls(values, n)

    def running_counts(
        self, bucket_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute cumulative counts per distinct value in the buckets ``bucket_filter`` selects.

        Both bucket rows and value rows have ``n_positive``, ``positive_so_far`` (including the
        current row) and ``all_positive``, plus the equivalent columns for negatives.
        """
        totals = self.values.groupBy("feature_no", "bucket").agg(*class_counts())
        buckets = totals.selectExpr(
            "*",
            *_expand_for_both_classes(
                "sum(n_{0}) OVER (PARTITION BY feature_no ORDER BY bucket) AS {0}_so_far",
                "sum(n_{0}) OVER (PARTITION BY feature_no) AS all_{0}",
            ),
        )
        offsets = bucket_filter(buckets).selectExpr(
            "feature_no",
            "bucket",
            *_expand_for_both_classes("{0}_so_far - n_{0} AS {0}_before", "all_{0}"),
        )
        cumulative_exprs = _expand_for_both_classes(
            "{0}_before + sum(n_{0}) OVER (PARTITION BY feature_no, bucket ORDER BY value)"
            " AS {0}_so_far"
        )
        # The broadcast side has at most MAX_BUCKETS rows per feature. Checkpoint it first, because
        # a full table scan would exceed Spark's broadcast timeout.
        return (
            self.values.join(
                F.broadcast(checkpoint_to_shared_folder(offsets)),
                ["feature_no", "bucket"],
            )
            .groupBy(*offsets.columns, "value")
            .agg(*class_counts())
            .selectExpr("*", *cumulative_exprs)
        )


def exact_quantiles(
    catalogue: Catalogue, n_quantiles: int, indices: Sequence[int]
) -> dict[str, list[float]]:
    """Return each feature's values at ranks ``ceil(k * n / n_quantiles)`` for k in ``indices``.

    Ranks are ascending and 1-based. Empty input gives an empty result.
    """
    bucketed = BucketedFeatures.of(catalogue)
    if not bucketed.n:
        return {}
    # Each bucket or value covers exactly the k in [first_k, last_k], which may be empty.
    cum_count = "positive_so_far + negative_so_far"
    first_k = (
        f"({cum_count} - n_positive - n_negative) * {n_quantiles} div {bucketed.n} + 1"
    )
    last_k = f"({cum_count}) * {n_quantiles} div {bucketed.n}"
    indices_sql = ", ".join(map(str, indices))
    contains_quantile = (
        f"exists(array({indices_sql}), k -> k BETWEEN {first_k} AND {last_k})"
    )
    quantile_rows = (
        bucketed.running_counts(lambda buckets: buckets.where(contains_quantile))
        .where(f"{first_k} <= {last_k}")
        .selectExpr("feature_no", f"explode(sequence({first_k}, {last_k}))", "value")
        .collect()
    )
    quantile_lookup = {(feature_no, k): value for feature_no, k, value in quantile_rows}
    return {
        name: [quantile_lookup[feature_no, k] for k in indices]
        for feature_no, name in enumerate(catalogue.features)
    }


def _expand_for_both_classes(*templates: str) -> list[str]:
    return [
        template.format(label)
        for template in templates
        for label in ("positive", "negative")
    ]


def _build_quantile_sketches(catalogue: Catalogue) -> DataFrame:
    sketch_aggs_sql = ", ".join(
        f"kll_sketch_agg_double(double(`{name}`), {_SKETCH_SIZE})"
        for name in catalogue.features
    )
    return (
        catalogue.rows.select(sketch_merge_bucket(), *catalogue.features)
        .groupBy("lane")
        .agg(F.expr(f"array({sketch_aggs_sql}) AS sketches"))
        .select(F.posexplode("sketches").alias("feature_no", "sketch"))
        .groupBy("feature_no")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
    )


def _quantile_edges(n_bins: int) -> Column:
    ranks = ", ".join(f"{edge_no / n_bins}D" for edge_no in range(1, n_bins))
    return F.kll_sketch_get_quantile_double("sketch", F.expr(f"array({ranks})"))
