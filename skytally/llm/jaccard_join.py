"""An exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Two matching sets share a prefix token under every total ordering of the shingles, so a pair is only
verified against the actual words if it passes the filter for every ordering. Since only connected
components are needed, pairs that are already connected are skipped:

1. Prune documents with no shared prefix token, and deduplicate identical shingle sets.
2. Group the rest into bounded tiles by their most frequent prefix token and compare within each
   tile. This connects most of a near-duplicate cluster at a cost linear in its size.
3. Partition the documents into bounded blocks. Two blocks form a tile if, under every ordering,
   they share a token between documents that are not yet connected. This finds all remaining edges.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunk_slices
from skytally.llm.components import find_connected_components
from skytally.llm.frames import (
    null_safe_join,
    deduplicate_by_id,
    filter_by_ids,
    materialize,
    materialize_with_metric,
    text_bytes,
    with_group_aggregates,
    exclude_ids,
)
from skytally.llm.shingle_counts import ShingleCounts
from skytally.llm.shingles import Similarity
from skytally.llm.tasks import Batches, map_batches, iter_row_groups
from skytally.operators.layout import broadcast_if_small, repartition_for_parallelism
from skytally.sources.folders import scratch_folder

_BLOCK_SHINGLES = 250_000
_MEMBERS_SCHEMA = "doc_id BIGINT, text BINARY, size BIGINT, digest BINARY, prefixes ARRAY<ARRAY<BIGINT>>"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Matching and partitioning settings. Only ``shingle_words`` and ``threshold`` affect results."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_documents: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if min(self.shingle_words, self.orders, self.block_documents) < 1:
            raise ValueError(
                "shingle_words, orders and block_documents must be at least 1"
            )

    @property
    def similarity(self) -> Similarity:
        return Similarity(
            self.shingle_words, Fraction(self.threshold).limit_denominator()
        )


def near_duplicate_components(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words for a shingle
    counts as one shingle; a null or blank text has none and matches nothing. Texts are never
    truncated, and the similarity threshold is inclusive. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and
    empty input returns no rows.
    """
    return _compute_components(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the lowest-id document in each of the :func:`near_duplicate_components`, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _compute_components(docs, config).where(
        F.col("doc_id") != F.col("component_id")
    )
    return exclude_ids(docs, duplicates)


def _compute_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    texts = repartition_for_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )
    counts = ShingleCounts(texts, config.similarity)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_stats = counts.per_document(texts, scratch_dir)
        candidates = doc_stats.where(F.col("shared").isNotNull())
        candidates = filter_by_ids(texts, candidates).join(candidates, "doc_id")
        members = materialize(_with_prefixes(candidates, counts, config), scratch_dir)
        canonical_ids = with_group_aggregates(
            members, ["digest"], first=F.min("doc_id")
        )
        canonical_ids = materialize(
            canonical_ids.select("doc_id", "first"), scratch_dir
        )
        canonical_docs = filter_by_ids(
            members, canonical_ids.where(F.col("doc_id") == F.col("first"))
        )
        roots = _connect_members(canonical_docs, config, scratch_dir).toDF(
            "first", "root"
        )
        component_id = F.coalesce("root", "first", "doc_id").alias("component_id")
        docs_with_roots = doc_stats.join(
            null_safe_join(canonical_ids, roots, ["first"]), "doc_id", "left"
        )
        return materialize(
            docs_with_roots.select(
                "doc_id", F.col("size").alias("n_shingles"), component_id
            )
        )


def _with_prefixes(
    candidates: DataFrame, counts: ShingleCounts, config: JaccardJoinConfig
) -> DataFrame:
    """Add a ``digest`` of each document's shingle set and its ``prefixes`` under every ordering."""
    similarity = config.similarity

    def compute_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = similarity.hashed_sets(batch["text"])
        shingle_sets = np.split(hashes, offsets[1:-1])
        frequencies = map(counts.frequencies, shingle_sets, batch["shared"].to_pylist())
        prefixes = [
            list(similarity.prefixes(*pair, config.orders))
            for pair in zip(shingle_sets, frequencies)
        ]
        digests = [hashlib.sha256(shingle_set).digest() for shingle_set in shingle_sets]
        columns = {name: batch[name] for name in ("doc_id", "text", "size")}
        return pa.record_batch({**columns, "digest": digests, "prefixes": prefixes})

    def process_batches(batches: Batches) -> Batches:
        return (
            compute_prefixes(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    return map_batches(candidates, process_batches, _MEMBERS_SCHEMA)


def _connect_members(
    members: DataFrame, config: JaccardJoinConfig, scratch_dir: str
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller id."""
    postings = materialize(_shared_postings(members, config.similarity), scratch_dir)
    blocking_keys = postings.groupBy("doc_id", "size", "order").agg(
        F.max_by("token", F.struct("holders", "token")).alias("family")
    )
    blocking_keys = materialize(_with_block(blocking_keys, config), scratch_dir)
    # Each additional ordering splits a large group differently, which connects its blocks.
    tile_assignments = blocking_keys.where(
        (F.col("order") == 0) | (F.col("blocks") > 1)
    ).select(
        "doc_id",
        F.col("block").alias("tile"),
        F.col("doc_id").alias("label"),
        F.lit(None).cast("long").alias("side"),
    )
    roots = find_connected_components(
        _verify_candidates(tile_assignments, members, config.similarity), scratch_dir
    )
    blocks = materialize(
        _assign_component_blocks(
            blocking_keys.where(F.col("order") == 0), roots, config
        ),
        scratch_dir,
    )
    postings = postings.join(broadcast_if_small(blocks), "doc_id")
    tile_assignments = _assign_candidate_tiles(postings, config, scratch_dir)
    edges, n_edges = materialize_with_metric(
        _verify_candidates(tile_assignments, members, config.similarity),
        F.count("*"),
        scratch_dir,
    )
    return (
        find_connected_components(roots.union(edges), scratch_dir) if n_edges else roots
    )


def _shared_postings(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return postings for prefix tokens with a document frequency (``holders``) above one.

    ``reach`` is the positional filter bound. If a token is the first that two sets share, only
    tokens from that position onward can overlap, and ``reach`` is the largest size the other set
    can have while still meeting the threshold.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_match_size = F.expr(
        f"(size - place) * {numerator + denominator} div {numerator} - size"
    )
    postings = (
        members.select(
            "doc_id", "size", F.posexplode("prefixes").alias("order", "prefix")
        )
        .select(
            "doc_id", "size", "order", F.posexplode("prefix").alias("place", "token")
        )
        .select("doc_id", "size", "order", "token", max_match_size.alias("reach"))
    )
    token_counts = postings.groupBy("token").agg(F.count("*").alias("holders"))
    return null_safe_join(
        postings, token_counts.where(F.col("holders") > 1), ["token"], "inner"
    )


def _with_block(df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Hash-partition each ``family`` into enough ``blocks`` to bound document and shingle counts."""
    required_blocks = F.greatest(
        F.count("*") / config.block_documents, F.sum("size") / _BLOCK_SHINGLES
    )
    salt = F.pmod(F.xxhash64("family", "doc_id"), F.col("blocks"))
    with_block_counts = with_group_aggregates(
        df, ["family"], blocks=F.ceil(required_blocks)
    )
    return with_block_counts.withColumn("block", F.xxhash64("family", salt))


def _assign_component_blocks(
    blocking_keys: DataFrame, roots: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each document's ``block`` and its current component's ``label`` and size (``weight``).

    Large components get dedicated blocks, which never need to be compared with each other.
    """
    labelled = blocking_keys.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select("doc_id", "size", "family", F.coalesce("root", "doc_id").alias("label"))
    with_weights = with_group_aggregates(labelled, ["label"], weight=F.count("*"))
    is_large = F.col("weight") >= config.block_documents
    group_key = F.when(is_large, F.col("label")).otherwise(F.col("family"))
    block_assignments = _with_block(
        with_weights.withColumn("family", group_key), config
    )
    return block_assignments.select("doc_id", "block", "label", "weight")


def _assign_candidate_tiles(
    postings: DataFrame, config: JaccardJoinConfig, scratch_dir: str
) -> DataFrame:
    """Assign documents to a ``tile`` for each block pair that passes every ordering's filter."""
    block_pairs = materialize(
        _find_candidate_block_pairs(postings, scratch_dir), scratch_dir
    )
    tiles = block_pairs.groupBy("low", "high").agg(
        F.size(F.collect_set("order")).alias("orders")
    )
    tiles = tiles.where(F.col("orders") == config.orders)
    tile_lookup = null_safe_join(
        block_pairs.where(F.col("order") == 0), tiles, ["low", "high"], "left_semi"
    ).select(
        "token",
        F.xxhash64("low", "high").alias("tile"),
        (F.col("low") != F.col("high")).alias("two_sided"),
        F.explode(F.array_distinct(F.array("low", "high"))).alias("block"),
    )
    side = F.when(F.col("two_sided"), F.col("block")).alias("side")
    tile_assignments = postings.where(F.col("order") == 0).join(
        tile_lookup, ["token", "block"]
    )
    return tile_assignments.select("doc_id", "tile", "label", side).distinct()


def _find_candidate_block_pairs(postings: DataFrame, scratch_dir: str) -> DataFrame:
    """Find block pairs (``low``, ``high``) in which unconnected documents share a ``token``.

    At least one block must contain a document outside the token's largest component, so the blocks
    of a large near-duplicate cluster are never paired with each other.
    """
    cross_component_tokens = (
        postings.groupBy("token")
        .agg(
            F.max_by("label", "weight").alias("heaviest"),
            (F.min("label") < F.max("label")).alias("disputed"),
        )
        .where("disputed")
    )
    block_postings = (
        null_safe_join(postings, cross_component_tokens, ["token"], "inner")
        .groupBy("order", "token", "heaviest", "block")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
        )
    )
    block_postings = materialize(block_postings, scratch_dir)
    outside_largest_component = block_postings.where(
        ~F.col("label").eqNullSafe(F.col("heaviest"))
    )
    is_connected = F.coalesce(F.col("a.label") == F.col("b.label"), F.lit(False))
    within_size_bounds = (F.col("a.size") <= F.col("b.reach")) & (
        F.col("b.size") <= F.col("a.reach")
    )
    return (
        outside_largest_component.alias("a")
        .join(block_postings.alias("b"), ["token", "order"])
        .where(within_size_bounds & ~is_connected)
        .select(
            "order",
            "token",
            F.least("a.block", "b.block").alias("low"),
            F.greatest("a.block", "b.block").alias("high"),
        )
    )


def _verify_candidates(
    tile_assignments: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each tile and return edges from each merged label (``node``) to its smaller ``root``."""

    def verify_tiles(batches: Batches) -> Batches:
        tiles = (list(rows) for _, rows in iter_row_groups(batches, "tile"))
        edges = (edge for tile in tiles for edge in _verify_tile(tile, similarity))
        nodes, roots = np.fromiter(edges, np.dtype((np.int64, 2))).T
        yield pa.record_batch({"node": nodes, "root": roots})

    tile_members = (
        tile_assignments.join(members, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "size")
    )
    return map_batches(tile_members, verify_tiles, "node BIGINT, root BIGINT")


def _verify_tile(tile: list[dict], similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs and merge the matches with union-find.

    Rows must be sorted by ascending size. Rows with the same non-null ``side`` are not compared.
    """
    parents = {member["label"]: member["label"] for member in tile}
    prefixes = [[set(prefix) for prefix in member["prefixes"]] for member in tile]

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    @cache
    def get_shingles(index: int) -> set:
        return similarity.exact_set(tile[index]["text"])

    for i, larger in enumerate(tile):
        min_size = larger["size"] - similarity.slack(larger["size"])
        for j in reversed(range(i)):
            smaller = tile[j]
            if smaller["size"] < min_size:
                break
            if larger["side"] is not None and larger["side"] == smaller["side"]:
                continue
            roots = find_root(larger["label"]), find_root(smaller["label"])
            if roots[0] == roots[1] or any(
                map(set.isdisjoint, prefixes[i], prefixes[j])
            ):
                continue
            if similarity.links(get_shingles(i), get_shingles(j)):
                parents[max(roots)] = min(roots)
    return ((label, find_root(label)) for label in parents if parents[label] != label)
