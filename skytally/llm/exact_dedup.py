"""Exact deduplication by assigning IDs to text blocks and then to pairs of IDs.

Fixed-size blocks are sorted, and each distinct block gets an integer ID. Adjacent IDs are paired
and encoded in the same way, level by level, until each document has a single ID (Karp, Miller and
Rosenberg, 1972). Hashes are only used for partitioning, so a hash collision cannot make two
different texts compare equal.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import (
    null_safe_join,
    deduplicate_by_id,
    shuffle_partitions,
    materialize,
    materialize_with_metric,
    text_bytes,
    with_group_aggregates,
    exclude_ids,
)
from skytally.sources.folders import scratch_folder

BLOCK_BYTES = 4096

_SORT_BUCKETS = 1 << 20
_COPIES_PER_SALT = 128
# Any block outside the N most frequent accounts for less than 1/N of all blocks.
_MAX_SALTED_BLOCKS = 100_000
_MAX_LEVELS = 64


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with byte-identical ``text`` and mark the largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document, and no rows
    for empty input. Null text equals empty text, and texts are compared in full at any length.
    Rows with a null ID are dropped, and rows that share an ID are deduplicated to the one with the
    greatest text. Other columns are ignored.
    """
    return _group_duplicates(
        assign_content_ids(
            deduplicate_by_id(docs.select("doc_id", "text")), block_bytes
        )
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _group_duplicates(assign_content_ids(docs, block_bytes)).where(
        ~F.col("kept")
    )
    return exclude_ids(docs, materialize(duplicates.select("doc_id")))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each unique ``doc_id`` an integer ``identity`` shared only by identical texts."""
    if block_bytes < 1:
        raise ValueError(f"a block needs at least one byte, not {block_bytes}")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        block_ids, max_width = _assign_block_ids(
            _split_into_blocks(docs, block_bytes), scratch_dir
        )
        levels = [block_ids]
        while max_width > 1:
            levels.append(materialize(_assign_pair_ids(levels[-1]), scratch_dir))
            max_width = (max_width + 1) // 2
        # Identical texts have the same number of blocks, so they finish at the same level.
        content_ids_by_level = (
            level_ids.where(F.col("width") == 1).select(
                "doc_id", (F.col("name") * _MAX_LEVELS + level).alias("identity")
            )
            for level, level_ids in enumerate(levels)
        )
        return materialize(reduce(DataFrame.union, content_ids_by_level))


def _group_duplicates(content_ids: DataFrame) -> DataFrame:
    groups = with_group_aggregates(
        content_ids, ["identity"], keep_id=F.max("doc_id"), group_size=F.count("*")
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return groups.select("doc_id", "keep_id", "group_size", is_kept.alias("kept"))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` rows (at least one), each a ``block`` at index ``place``."""
    num_blocks = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast(
        "int"
    )
    block = F.substring("data", F.col("place") * block_bytes + 1, F.lit(block_bytes))
    return (
        docs.select("doc_id", text_bytes().alias("data"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select("doc_id", "place", num_blocks.alias("width"), block.alias("block"))
    )


def _assign_block_ids(blocks: DataFrame, scratch_dir: str) -> tuple[DataFrame, int]:
    """Assign block IDs in one shuffle of the block bytes, and compute the maximum ``width``.

    Frequent blocks are salted across several tasks to avoid skew, and get an ID from each task.
    One representative per ID is kept, then identical blocks are remapped to their minimum ID.
    """
    blocks = blocks.withColumn("hash", F.xxhash64("block"))
    num_salts = F.least(
        F.ceil(F.col("count") / _COPIES_PER_SALT), F.lit(shuffle_partitions(blocks))
    )
    hot_keys = (
        blocks.groupBy("hash")
        .count()
        .where(F.col("count") > _COPIES_PER_SALT)
        .orderBy(F.desc("count"), "hash")
        .limit(_MAX_SALTED_BLOCKS)
        .select("hash", num_salts.alias("salts"))
    )
    salt = F.pmod(F.xxhash64("doc_id", "place"), F.col("salts"))
    salted = blocks.join(F.broadcast(hot_keys), "hash", "left")
    bucket_window = Window.partitionBy("bucket").orderBy("block")
    is_first_copy = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    representative = F.when(F.col("salts").isNotNull() & is_first_copy, F.col("block"))
    block_ids, max_width = materialize_with_metric(
        _with_rank_id(salted, ["block"], F.xxhash64("hash", salt)).select(
            "doc_id", "place", "width", "name", representative.alias("block")
        ),
        F.max("width"),
        scratch_dir,
    )
    representatives = block_ids.where(F.col("block").isNotNull()).select(
        "name", "block"
    )
    id_mapping = with_group_aggregates(
        representatives, ["block"], alias=F.min("name")
    ).drop("block")
    canonical_ids = null_safe_join(block_ids, id_mapping, ["name"]).select(
        "doc_id", "place", "width", F.coalesce("alias", "name").alias("name")
    )
    return canonical_ids, max_width


def _assign_pair_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level for documents with multiple IDs. A leftover ID is paired with null."""
    is_left = F.col("place") % 2 == 0
    pairs = (
        level_ids.where(F.col("width") > 1)
        .groupBy(
            "doc_id",
            F.shiftright("place", 1).alias("place"),
            F.shiftright(F.col("width") + 1, 1).alias("width"),
        )
        .agg(
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            F.max(F.when(~is_left, F.col("name"))).alias("right"),
        )
    )
    pair_keys = ["left", "right"]
    pair_ids = _with_rank_id(
        pairs.select(*pair_keys).distinct(), pair_keys, F.xxhash64(*pair_keys)
    )
    return null_safe_join(pairs, pair_ids, pair_keys).select(
        "doc_id", "place", "width", "name"
    )


def _with_rank_id(
    df: DataFrame, sort_cols: list[str], bucket_hash: Column
) -> DataFrame:
    """Add ``bucket`` from ``bucket_hash``, and an ID ``name`` from the bucket and rank in it."""
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*sort_cols))
        .cast("long")
    )
    bucketed = df.withColumn("bucket", F.pmod(bucket_hash, F.lit(_SORT_BUCKETS)))
    return bucketed.withColumn("name", rank * _SORT_BUCKETS + F.col("bucket"))
