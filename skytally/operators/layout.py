"""Partitioning, caching, checkpointing and broadcast helpers. None of them add or drop rows."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.session import temporary_defaults
from skytally.sources.folders import shared_root

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024**2
SKETCH_MERGE_BUCKETS = 256

# Let AQE coalesce small shuffle partitions in cached plans, as it does in uncached ones.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if at least half of the cores would be idle.

    Only worthwhile before expensive per-row work. A large scan is returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk within a ``with`` block. Lost partitions are recomputed.

    A DataFrame that the caller has already cached stays cached on exit.
    """
    if df.is_cached:
        yield df
        return
    with temporary_defaults(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Scan ``df`` to check whether it is within the broadcast row and byte limits."""
    as_text = F.concat_ws("", *[df[name].cast("string") for name in df.columns])
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(F.octet_length(as_text))).first()
    return n_rows <= max_rows and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into each filter that references it, but
    Spark cannot push a filter on a generator's output below the generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def sketch_merge_bucket() -> Column:
    """Return a grouping key for a two-stage merge, so no task receives every partial sketch."""
    return F.pmod(F.spark_partition_id(), SKETCH_MERGE_BUCKETS).alias("lane")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
