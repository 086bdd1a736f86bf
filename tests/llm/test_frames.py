from pyspark.sql import functions as F

from skytally.llm.frames import with_group_aggregates, with_shuffled_rank
from tests.support import get_physical_plan, collect_sorted_rows, settings

SKEW_SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def skewed_df(spark):
    """Create a DataFrame in which a third of the rows have a null key."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    with settings(spark, SKEW_SPLIT_SETTINGS):
        totals = with_group_aggregates(skewed_df(spark), ["key"], n=F.count("*"))
        assert all(
            row.n == (10_000 if row.key is None else 1) for row in totals.collect()
        )
    assert "skew=true" in get_physical_plan(totals)


def test_hot_key_ranks_are_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = with_shuffled_rank(skewed_df(spark), ["key"], seed=1).where(
            "key IS NULL"
        )
        ranks, partition_ids = zip(
            *collect_sorted_rows(ranked.select("rank", F.spark_partition_id()))
        )
    assert ranks == tuple(range(10_000)) and len(set(partition_ids)) > 1
