"""Corpus-wide shingle frequencies: approximate for common shingles, near-exact for the rest.

All shingles are first counted in a fixed-size hash table. Those in a hot bucket are *common* and
use the bucket's count as an estimate. The rest cannot skew a task, so they are shuffled and counted
by *tag*, a prefix of their hash. Tags are long enough that collisions are rare. Colliding shingles
share a count, which affects prefix filter selectivity but never which documents match.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.llm.arrays import mix_hash64, run_starts, iter_chunk_slices
from skytally.llm.frames import materialize
from skytally.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    build_records,
    compute_num_shards,
)
from skytally.llm.shingles import Similarity
from skytally.llm.tasks import Batches, map_batches, iter_row_groups
from skytally.sources.folders import scratch_folder

_HASH_BITS = 20
_STRIPES = 256
# A bucket is hot if its count exceeds twice the mean by more than this.
_HOT_KEY_THRESHOLD = 64
_SHINGLES_PER_SHARD = 4_000_000

# Six bytes give more than ten possible tags per shingle in 100 TB of text.
_FINGERPRINT_DTYPE = "S6"
_POSTING_DTYPE = np.dtype(
    [("tag", _FINGERPRINT_DTYPE), ("doc_id", "i8"), ("size", "u4")]
)
_POSTING_COUNTS_DTYPE = np.dtype(
    [*_POSTING_DTYPE.descr, ("holders", "u4"), ("private", "u4")]
)
_SHARED_SHINGLE_DTYPE = np.dtype([("tag", _FINGERPRINT_DTYPE), ("holders", "u4")])


class ShingleCounts:
    """Shingle frequencies over the binary ``text`` column of ``texts``."""

    def __init__(self, texts: DataFrame, similarity: Similarity) -> None:
        bucket_counts = _build_count_table(texts, similarity)
        num_shards = compute_num_shards(
            texts, int(bucket_counts.sum()), _SHINGLES_PER_SHARD
        )
        bucket_counts[
            bucket_counts <= 2 * bucket_counts.mean() + _HOT_KEY_THRESHOLD
        ] = 0
        self._similarity = similarity
        self._crowded = texts.sparkSession.sparkContext.broadcast(bucket_counts)
        self._holdings = ShardRouter("holding", _POSTING_DTYPE, num_shards)
        self._tallies = ShardRouter("tally", _POSTING_COUNTS_DTYPE, num_shards)

    def per_document(self, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Return each ``doc_id`` with its shingle set ``size`` and packed ``shared`` shingle counts.

        ``shared`` is null if too many shingles are unique to the document for it to match another.
        """
        postings = map_batches(
            texts.sortWithinPartitions("doc_id"), self._send_holdings, PAYLOAD_SCHEMA
        )
        schema = "doc_id BIGINT, size BIGINT, shared BINARY"
        with scratch_folder(texts.sparkSession) as temp_dir:
            posting_counts = materialize(
                self._holdings.reduce(postings, self._count, PAYLOAD_SCHEMA), temp_dir
            )
            return materialize(
                self._tallies.reduce(posting_counts, self._sum_up, schema), scratch_dir
            )

    def frequencies(self, hashes: np.ndarray, shared: bytes) -> np.ndarray:
        """Return the frequencies of a document's sorted shingles, consistent across documents."""
        counts = np.frombuffer(shared, _SHARED_SHINGLE_DTYPE)
        estimates = self._estimate(hashes)
        tags = _numbers(_hashes_to_tags(hashes))
        shared_tags = _numbers(counts["tag"])
        positions = np.searchsorted(tags, shared_tags)
        is_match = tags.take(positions, mode="clip") == shared_tags
        doc_freqs = np.ones(len(tags))
        doc_freqs[positions[is_match]] = counts["holders"][is_match]
        return np.where(
            estimates > 0, estimates, doc_freqs[np.searchsorted(tags, tags)]
        )

    def _estimate(self, hashes: np.ndarray) -> np.ndarray:
        return self._crowded.value[_cell_indices(hashes)]

    def _send_holdings(self, batches: Batches) -> Batches:
        """Emit rare-shingle postings, plus a sentinel per ``doc_id`` so no document is dropped."""
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                hashes, offsets = self._similarity.hashed_sets(batch["text"][chunk])
                doc_ids = batch["doc_id"][chunk].to_numpy()
                sizes = np.diff(offsets)
                is_rare = self._estimate(hashes) == 0
                rows = np.arange(len(doc_ids))
                tags = _hashes_to_tags(np.append(hashes[is_rare], mix_hash64(doc_ids)))
                rows = np.append(np.repeat(rows, sizes)[is_rare], rows)
                postings = build_records(
                    _POSTING_DTYPE, tag=tags, doc_id=doc_ids[rows], size=sizes[rows]
                )
                yield self._holdings.pack(postings, _numbers(tags))

    def _count(self, postings: np.ndarray) -> Batches:
        """Emit, per document, each shared shingle's frequency and the number of unshared shingles."""
        tags = _numbers(postings["tag"])
        order = np.argsort(tags)
        tag_counts = np.diff(run_starts(tags[order]), append=len(postings))
        doc_freqs = np.empty(len(postings), np.uint32)
        doc_freqs[order] = np.repeat(tag_counts, tag_counts)
        shared = np.flatnonzero(doc_freqs > 1)
        singletons = np.flatnonzero(doc_freqs == 1)
        doc_starts = run_starts(postings["doc_id"][singletons])
        rows = np.append(shared, singletons[doc_starts])
        posting_counts = build_records(
            _POSTING_COUNTS_DTYPE,
            doc_id=postings["doc_id"][rows],
            size=postings["size"][rows],
        )
        posting_counts["tag"][: len(shared)] = postings["tag"][shared]
        posting_counts["holders"][: len(shared)] = doc_freqs[shared]
        posting_counts["private"][len(shared) :] = np.diff(
            doc_starts, append=len(singletons)
        )
        yield self._tallies.pack(posting_counts, posting_counts["doc_id"])

    def _sum_up(self, posting_counts: np.ndarray) -> Batches:
        order = np.argsort(posting_counts["doc_id"], kind="stable")
        doc_starts = run_starts(posting_counts["doc_id"][order])
        doc_ids, sizes = (
            posting_counts[name][order[doc_starts]].astype(np.int64)
            for name in ("doc_id", "size")
        )
        singleton_counts = (
            np.add.reduceat(
                posting_counts["private"][order].astype(np.int64), doc_starts
            )
            - 1
        )
        candidate_mask = (sizes > 0) & (
            singleton_counts <= self._similarity.slack(sizes)
        )
        tags = posting_counts["tag"][order]
        doc_freqs = posting_counts["holders"][order]
        counts = build_records(_SHARED_SHINGLE_DTYPE, tag=tags, holders=doc_freqs)
        is_shared = doc_freqs > 0
        shared = [
            counts[start:end][is_shared[start:end]].tobytes() if is_candidate else None
            for (start, end), is_candidate in zip(
                pairwise([*doc_starts, len(order)]), candidate_mask
            )
        ]
        yield pa.record_batch(
            {"doc_id": doc_ids, "size": sizes, "shared": pa.array(shared, "binary")}
        )


def _build_count_table(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count shingles per hash bucket in each partition, then sum the tables in parallel by stripe."""

    def count_partition(batches: Batches) -> Batches:
        bucket_counts = np.zeros(1 << _HASH_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                np.add.at(
                    bucket_counts,
                    _cell_indices(similarity.hashes(batch["text"][chunk])[0]),
                    1,
                )
        if bucket_counts.any():
            stripes = [
                stripe.tobytes()
                for stripe in np.split(bucket_counts.astype(np.uint32), _STRIPES)
            ]
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def sum_stripes(batches: Batches) -> Batches:
        for stripe, rows in iter_row_groups(batches, "stripe"):
            total = sum(
                np.frombuffer(row["counts"], np.uint32).astype(float) for row in rows
            )
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [total.astype("f4").tobytes()]}
            )

    schema = "stripe BIGINT, counts BINARY"
    partial_counts = map_batches(texts.select("text"), count_partition, schema)
    sorted_counts = partial_counts.repartition("stripe").sortWithinPartitions("stripe")
    bucket_counts = np.zeros((_STRIPES, (1 << _HASH_BITS) // _STRIPES), np.float32)
    for stripe, totals in map_batches(sorted_counts, sum_stripes, schema).collect():
        bucket_counts[stripe] = np.frombuffer(totals, np.float32)
    return bucket_counts.ravel()


def _cell_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(">u8").view("S8").astype(_FINGERPRINT_DTYPE)


def _numbers(tags: np.ndarray) -> np.ndarray:
    """Convert tags to order-preserving integers, which sort much faster."""
    return tags.astype("S8").view(">u8").astype(np.uint64)
