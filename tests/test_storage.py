from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally.operators.layout import (
    broadcast_if_small,
    cached,
    checkpoint_to_shared_folder,
    fits_broadcast,
    repartition_for_parallelism,
)
from skytally.operators.word_counts import add_counts
from skytally.session import temporary_defaults
from skytally.sources import folders
from skytally.sources.merge_table import MergeTable
from tests.support import get_physical_plan, collect_sorted_rows, settings, table

COUNTS_SCHEMA = "word STRING, n BIGINT"


@pytest.fixture
def open_table(spark, output):
    return lambda **options: MergeTable(
        spark, output, COUNTS_SCHEMA, ["word"], add_counts, **options
    )


@pytest.fixture
def batch(spark):
    return lambda **counts: table(spark, counts.items(), COUNTS_SCHEMA, partitions=1)


def test_new_table_is_empty(open_table):
    assert open_table().read().columns == ["word", "n"]
    assert collect_sorted_rows(open_table().read()) == []


def test_merge_is_idempotent_after_compaction_and_reopening(open_table, batch):
    counts_table = open_table()
    assert counts_table.merge(batch(a=1, b=2), "monday")
    assert counts_table.merge(batch(a=10), "feed", 0)
    assert counts_table.merge(batch(c=5), "feed", 1)
    counts_table.compact()
    reopened_table = open_table()
    assert not reopened_table.merge(batch(a=1, b=2), "monday")
    assert not reopened_table.merge(batch(a=10), "feed", 0)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 11), ("b", 2), ("c", 5)]
    assert "Exchange" not in get_physical_plan(reopened_table.read())
    assert len(reopened_table.unused_parts()) == 3


def test_failed_write_preserves_last_committed_state(open_table, batch):
    counts_table = open_table()
    counts_table.merge(batch(a=1), "first")
    failing_df = batch(a=5).withColumn("n", F.raise_error("stopped").cast("bigint"))
    with pytest.raises(PySparkException, match="stopped"):
        counts_table.merge(failing_df, "second")
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    assert open_table().merge(batch(a=5), "second")
    assert collect_sorted_rows(counts_table.read()) == [("a", 6)]


def test_uncommitted_data_is_ignored(open_table, batch, output):
    open_table().merge(batch(a=1), "first")
    batch(a=100).write.parquet(f"{output}/parts/uncommitted")
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    assert open_table().unused_parts() == [f"{output}/parts/uncommitted"]


def test_small_batches_are_compacted_without_rewriting_large_part(
    spark, open_table, batch, output
):
    counts_table = open_table(max_parts=3)
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS word", "id AS n")
    counts_table.merge(large_df, "start")
    (large_part,) = Path(output, "parts").iterdir()
    for sequence in range(6):
        counts_table.merge(batch(a=1), "feed", sequence)
    parts = {
        Path(urlparse(file).path).parent for file in counts_table.read().inputFiles()
    }
    assert large_part in parts
    assert len(parts) <= 3
    assert collect_sorted_rows(
        counts_table.read().where("word IN ('a', 'absent')")
    ) == [("a", 6)]


def test_read_after_small_upsert_uses_broadcast_anti_join(spark, open_table):
    counts_table = open_table()
    large_df = spark.range(20_000).selectExpr(
        "string(nullif(id, 9)) AS word", "id AS n"
    )
    counts_table.merge(large_df, "start")
    counts_table.merge(
        table(spark, [("7", 100), (None, 200), ("new", 1)], COUNTS_SCHEMA, 1), "change"
    )
    assert "LeftAnti, BuildRight" in get_physical_plan(counts_table.read())
    expected = {str(n): n for n in range(20_000) if n != 9} | {
        "7": 107,
        None: 209,
        "new": 1,
    }
    for _ in range(2):
        rows = collect_sorted_rows(counts_table.read())
        assert (len(rows), dict(rows)) == (len(expected), expected)
        counts_table.compact()


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in get_physical_plan(
            df.join(broadcast_if_small(df, 100), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(broadcast_if_small(df, 99), "id")
        )


def test_fits_broadcast_accounts_for_row_size(spark):
    assert fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("word"))
    )
    assert not fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 10**6).alias("word"))
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_for_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        repartition_for_parallelism(spark.range(100, numPartitions=parallelism + 1))
    )


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(10)) as df:
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_checkpoint_is_independent_of_source_and_cache(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    checkpointed_df = checkpoint_to_shared_folder(
        spark.read.parquet(str(tmp_path / "source"))
    )
    (tmp_path / "source").rename(tmp_path / "elsewhere")
    spark.catalog.clearCache()
    assert checkpointed_df.count() == 10


def test_scratch_folder_is_under_shared_root_and_removed_on_exit(spark):
    with folders.scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(folders.shared_root(spark))
        folders.write_json(spark, f"{scratch_dir}/note.json", {"é": 1})
        assert folders.read_json(spark, f"{scratch_dir}/note.json") == {"é": 1}
        with pytest.raises(FileExistsError):
            folders.write_json(spark, f"{scratch_dir}/note.json", {})
    assert not folders.exists(spark, scratch_dir)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.shared_root(configured_session) == "hdfs:///shared"


def test_temporary_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    with temporary_defaults(
        spark, {"spark.sql.shuffle.partitions": "99", "example.key": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("example.key") == "on"
    assert spark.conf.get("example.key", None) is None
