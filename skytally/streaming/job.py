"""Shared streaming job infrastructure: checkpoints, triggers and an exactly-once table sink.

No job sets a watermark, because every row must be counted however late it arrives. State is
therefore kept on disk, in RocksDB or in the output tables, and never has to fit in memory.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.session import is_local, temporary_defaults
from skytally.sources.merge_table import MergeTable

STREAM_SOURCE = "stream"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates a result in the ``output`` folder from a stream of ``input_table`` rows.

    Checkpoints are stored in the same folder, so a new job with the same ``output`` resumes where
    the previous one stopped.
    """

    input_table: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Every state partition commits files in every batch, so use just one per core locally.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        queries = []
        with temporary_defaults(
            stream.sparkSession, settings
        ), ExitStack() as on_failure:
            for name, writer in self.writers(stream).items():
                checkpoint = f"{self.output}/progress/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop the others."""
        active_queries = self.start(stream, every)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, however far apart its duplicates arrive. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if and only if all its rows so far arrived in
    the same batch. Batches are identified by their start time, which Spark preserves on retry.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    aggregated = timestamped.groupBy(key).agg(
        *[F.first(name).alias(name) for name in stream.columns if name != key],
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return aggregated.where("is_new").select(*stream.columns)


def merge_into(
    stream: DataFrame,
    table: MergeTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Return a writer that merges each batch's new and updated rows into ``table`` exactly once."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.merge(transform_batch(batch), STREAM_SOURCE, batch_id):
            # The batch was merged before a restart, but must still run to update the state store.
            batch.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(merge_batch)


def latest_counts(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a table ``combine`` function that keeps the latest running counts for each key.

    Running counts never decrease, so the maximum is the latest value.
    """

    def combine(df: DataFrame) -> DataFrame:
        max_counts = [
            F.max(name).alias(name) for name in df.columns if name not in key_cols
        ]
        return df.groupBy(*key_cols).agg(*max_counts)

    return combine
