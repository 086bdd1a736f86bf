"""Tests that results are unchanged when tasks fail and are retried, e.g. after executor loss."""

from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skytally.operators.ranking import with_running_total
from skytally.operators.word_counts import add_counts
from skytally.sources.merge_table import MergeTable
from skytally.streaming.job import StreamJob, deduplicate_stream, merge_into
from skytally.streaming.replay import replay
from tests.support import collect_sorted_rows


def failing_once(rows):
    """Return the rows unchanged, injecting a failure at the end of each task's first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed by the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


@pytest.fixture
def counts(spark):
    return spark.range(1, 101, numPartitions=3).selectExpr(
        "string(id) AS word", "id AS n"
    )


def test_ranks_are_consecutive_after_retry(counts):
    ranked_df = with_running_total(failing_once(counts), [F.asc("n")], "n")
    assert collect_sorted_rows(ranked_df.select("rank", "running_total")) == [
        (rank, rank * (rank + 1) // 2) for rank in range(1, 101)
    ]


def test_running_totals_with_tied_counts_are_correct_after_retry(counts):
    long_tail_df = counts.withColumn("n", F.greatest(F.col("n") - 90, F.lit(2)))
    expected = sorted(long_tail_df.collect(), key=lambda row: (-row.n, row.word))
    totals = accumulate(row.n for row in expected)
    ranked_df = with_running_total(
        failing_once(long_tail_df), [F.desc("n"), "word"], "n"
    )
    assert collect_sorted_rows(ranked_df.select("rank", "word", "running_total")) == [
        (rank, row.word, total)
        for rank, (row, total) in enumerate(zip(expected, totals), start=1)
    ]


def test_merge_discards_output_of_failed_attempts(spark, counts, output):
    table = MergeTable(spark, output, "word STRING, n BIGINT", ["word"], add_counts)
    table.merge(failing_once(counts), "batch")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(counts)


def test_retry_does_not_drop_new_rows_as_duplicates(spark, counts, output):
    table = MergeTable(spark, f"{output}/table", "word STRING, n BIGINT", ["word"])

    class DeduplicationJob(StreamJob):
        def writers(self, stream):
            return {
                "table": merge_into(
                    deduplicate_stream(stream, "word"), table, failing_once
                )
            }

        def result(self):
            return table.read()

    assert collect_sorted_rows(
        replay(DeduplicationJob(spark, output), counts.union(counts))
    ) == collect_sorted_rows(counts)
