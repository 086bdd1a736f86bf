"""Skew-tolerant DataFrame helpers for joins, ranking and materialization."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skytally.operators.layout import broadcast_if_small
from skytally.session import temporary_defaults
from skytally.sources.folders import work_folder
from skytally.sources.tables import write_table

_MATERIALIZE_CONF = {
    # Shuffle files are never read again once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold a full batch in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    If ``scratch_dir`` is given, the data is written there and deleted along with that directory.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else work_folder(spark, "corpus")
    )
    with temporary_defaults(spark, _MATERIALIZE_CONF):
        return write_table(df, path)


def materialize_with_metric(
    df: DataFrame, metric: Column, scratch_dir: str | None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and observe an integer aggregate during the write; null becomes 0."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, metric.alias("figure")), scratch_dir
    )
    return materialized, observation.get.get("figure") or 0


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same names."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` and ``right`` on ``keys`` using null-safe equality.

    A null-safe join reshuffles both sides, even if ``right`` was just grouped by the join keys.
    That plan lets adaptive query execution (AQE) split a skewed key across tasks.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates to each row, avoiding a window that would put a group in one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return null_safe_join(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def with_shuffled_rank(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a zero-based pseudorandom ``rank`` per group, determined only by the seed and row values.

    Each group is split into hash ranges, ranked separately and offset by the preceding row count.
    """
    range_bits = shuffle_partitions(df).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    hashed = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_draw": row_hash,
            "_range": F.shiftright(row_hash, 64 - range_bits),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    range_counts = hashed.groupBy("_group", "_range").count()
    offsets = range_counts.select(
        "_group", "_range", (running_count - F.col("count")).alias("_before")
    )
    range_window = Window.partitionBy("_group", "_range").orderBy("_draw", *df.columns)
    rank = F.col("_before") + F.row_number().over(range_window) - 1
    # A sort-merge join leaves rows partitioned by group and hash range, as the window requires.
    with_offsets = hashed.join(offsets.hint("merge"), ["_group", "_range"])
    return with_offsets.select(*df.columns, rank.alias("rank"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``id_col`` value, with all its columns.

    Rows with a null ID are dropped. For duplicate IDs, a row with the greatest content is kept.
    """
    valid_df = df.where(F.col(id_col).isNotNull())
    duplicate_ids = valid_df.groupBy(id_col).count().where(F.col("count") > 1)
    if not duplicate_ids.count():
        return valid_df
    max_row = F.max_by(
        F.struct("*"), F.struct(content_col, F.to_json(F.struct("*")))
    ).alias("row")
    deduplicated = (
        filter_by_ids(valid_df, duplicate_ids, id_col)
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return exclude_ids(valid_df, duplicate_ids, id_col).unionByName(deduplicated)


def filter_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return rows whose ``id_col`` is in ``ids``, broadcasting small ID sets to avoid a shuffle."""
    return null_safe_join(
        df, broadcast_if_small(ids.select(id_col)), [id_col], "left_semi"
    )


def exclude_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return rows whose ``id_col`` is not in ``ids``."""
    return null_safe_join(
        df, broadcast_if_small(ids.select(id_col)), [id_col], "left_anti"
    )


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
