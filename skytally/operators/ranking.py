"""Ranking, top-k and running totals that avoid shuffling a large group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.layout import checkpoint_to_shared_folder

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256


def with_rank(df: DataFrame, order: Order, by: Order = ()) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Use only for groups known to be small."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle. Spark does this
    automatically up to its window group limit threshold; for larger ``k``, groups are salted and
    ranked in two stages.
    """
    if k < 1:
        raise ValueError(f"a top list needs at least one place, not {k}")
    if not by:
        return with_rank(df.orderBy(*order).limit(k), order)
    in_top_k = F.col("rank") <= k
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), _NUM_SALTS)
        df = with_rank(df, order, [*by, salt]).where(in_top_k).drop("rank")
    return with_rank(df, order, by).where(in_top_k)


def with_running_total(df: DataFrame, order: Order, weight_col: str) -> DataFrame:
    """Add a global ``rank``, ``running_total`` and ``total``; ``order`` must be a total ordering.

    Rows are range-partitioned and numbered within each partition, then offset by the totals of
    preceding partitions (one offset row per shuffle partition). ``weight_col`` must be a non-null
    integer column. Where the weight is constant within a partition, as in the long tail of a
    vocabulary, the running total is a product; only the other partitions are reshuffled and summed.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Every job resamples the range bounds, so checkpoint to give all consumers the same partitions.
    partitioned = checkpoint_to_shared_folder(sorted_df.withColumns(id_cols))
    with_offsets = partitioned.join(
        F.broadcast(_range_offsets(partitioned, weight_col)), "part"
    )
    local_rank = F.col("serial") - F.col("first_serial") + 1
    local_running_total = F.sum(weight_col).over(
        Window.partitionBy("part").orderBy("serial")
    )
    uniform = with_offsets.where("is_even").withColumn(
        "in_range", local_rank * F.col(weight_col)
    )
    non_uniform = with_offsets.where(~F.col("is_even")).withColumn(
        "in_range", local_running_total
    )
    return uniform.union(non_uniform).select(
        *df.columns,
        (F.col("rows_before") + local_rank).alias("rank"),
        (F.col("weight_before") + F.col("in_range")).alias("running_total"),
        "total",
    )


def _range_offsets(partitioned: DataFrame, weight_col: str) -> DataFrame:
    """Compute each partition's row and weight offsets, and whether its weights are uniform."""
    partition_stats = partitioned.groupBy("part").agg(
        F.count("*").alias("size"),
        F.sum(weight_col).alias("weight"),
        F.min("serial").alias("first_serial"),
        (F.min(weight_col) == F.max(weight_col)).alias("is_even"),
    )
    cumulative_window = Window.orderBy("part")
    return checkpoint_to_shared_folder(partition_stats).select(
        "part",
        "first_serial",
        "is_even",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("rows_before"),
        (F.sum("weight").over(cumulative_window) - F.col("weight")).alias(
            "weight_before"
        ),
        F.sum("weight").over(Window.partitionBy()).alias("total"),
    )
