"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import (
    null_safe_join,
    materialize_with_metric,
    with_group_aggregates,
)


def find_connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``. The result is materialized in
    ``scratch_dir`` and has one row per node, excluding each component's minimum. The edge count
    never grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    edges, n_changed = materialize_with_metric(
        edges.select("node", "root"), F.count("*"), scratch_dir
    )
    while n_changed:
        next_edges = _small_star(_large_star(edges))
        edges, n_changed = materialize_with_metric(
            next_edges, F.count_if("moved"), scratch_dir
        )
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge whose root has smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
    return (
        null_safe_join(edges, min_neighbours, ["root"])
        .groupBy("node", F.coalesce("above", "root").alias("root"))
        .agg(F.bool_or(F.col("above").isNotNull()).alias("moved"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root and connect its other roots to that minimum."""
    is_extra_root = F.col("root") != F.col("least")
    return with_group_aggregates(edges, ["node"], least=F.min("root")).select(
        F.when(is_extra_root, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | is_extra_root).alias("moved"),
    )
