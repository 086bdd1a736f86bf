"""Find and remove repeated substrings using a suffix array sharded across the cluster.

Two suffixes with a long common prefix start with the same window, so their fragments share a key
(see :mod:`skytally.llm.fragments`). The suffix array therefore splits into independent buckets:

1. Shuffle only keys and locations to find the fragments with duplicate keys.
2. Materialize the text segments that contain them and shuffle their fragments into buckets. Each
   bucket's LCP interval tree yields the repeat groups.
3. To avoid skew, partition fragments with a hot key by location across all shards. The windows that
   occur first in their shard are then rekeyed by their full content and compared in a second pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    concat_bytes,
    concat_ranges,
    run_starts,
    iter_chunk_slices,
)
from skytally.llm.fragments import (
    extract_fragments,
    hash_at,
    max_fragment_length,
    padded_rows,
)
from skytally.llm.frames import (
    null_safe_join,
    deduplicate_by_id,
    materialize,
    text_bytes,
)
from skytally.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    build_records,
    compute_num_shards,
)
from skytally.llm.suffix_array import Occurrences, find_repeats
from skytally.llm.tasks import Batches, map_batches
from skytally.operators.layout import repartition_for_parallelism
from skytally.sources.folders import scratch_folder

_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("start", "u4"),
    ("length", "u2"),
    ("echoes", "u4"),
    ("period", "u2"),
]
_LOCATION_DTYPE = np.dtype(_LOCATION_FIELDS)
_OCCURRENCE_DTYPE = np.dtype([("key", "i8"), *_LOCATION_FIELDS, ("copies", "u4")])
_KEY_COUNT_DTYPE = np.dtype([("key", "i8"), ("copies", "i8")])
_REPEAT_DTYPE = np.dtype(
    [("first_doc_id", "i8"), ("first_start", "u4"), *_LOCATION_FIELDS]
)
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_DOCUMENT_SPANS_SCHEMA = f"doc_id BIGINT, spans {_SPANS_TYPE}"

_WINDOWS_PER_SEGMENT = 1 << 20
_FRAGMENTS_PER_BATCH = 1 << 15
# Any key outside the top N accounts for less than 1/N of all fragments.
_MAX_HOT_KEYS = 1_000_000


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in bytes, and partitioning settings for the search.

    Each shard covers ``shard_bytes`` of text, and a key is hot if it has more than
    ``bucket_fragments`` fragments. Neither setting affects which bytes are removed.
    """

    min_length: int = 50
    shard_bytes: int = 16 << 20
    bucket_fragments: int = 8192

    def __post_init__(self) -> None:
        if not 1 <= self.min_length <= 1 << 15:
            raise ValueError(
                f"min_length must lie between 1 and 32768, not {self.min_length}"
            )


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of every maximal repeat, in UTF-8 bytes.

    ``first_doc_id``, ``first_start`` and ``length`` identify the group. A repeat that contains a
    more frequent repeat longer than a fragment is reported as the parts on either side of it. A
    repeat with a hot key is reported as one group per shard, plus a group that links their first
    occurrences. Nulls and duplicate ids are handled as in :func:`remove_repeats`.
    """
    texts = _prepare_texts(docs)
    scanner = _RepeatScanner(texts, config)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        repeats = scanner.repeats.rows(scanner.run(texts, scratch_dir))
        exploded = repeats.withColumn("echo", F.explode(F.sequence(F.lit(0), "echoes")))
        start = (F.col("start") + F.col("echo") * F.col("period")).alias("start")
        occurrences = exploded.select(
            "first_doc_id", "first_start", "doc_id", start, "length"
        )
        return materialize(
            _merge_overlapping_groups(materialize(occurrences, scratch_dir))
        )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a lower ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``)
    and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.
    Matches are computed on the original input and never cross document boundaries. Substrings
    repeated only within one document are kept.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = _prepare_texts(docs)
    scanner = _RepeatScanner(texts, config)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        repeats = scanner.run(texts, scratch_dir)
        spans = materialize(
            scanner.repeats.reduce(
                repeats, _find_duplicate_spans, _DOCUMENT_SPANS_SCHEMA
            )
        )
    schema = f"doc_id BIGINT, n_bytes BIGINT, spans {_SPANS_TYPE}, kept BINARY"
    with_spans = texts.join(spans, "doc_id", "left")
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return map_batches(with_spans, _remove_spans, schema)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    deduped = deduplicate_by_id(docs.select("doc_id", "text"))
    return repartition_for_parallelism(
        deduped.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )


def _merge_overlapping_groups(occurrences: DataFrame) -> DataFrame:
    """Rebuild multi-fragment repeats by merging overlapping groups with equal relative offsets."""
    start = F.col("first_start")
    end = F.col("first_start") + F.col("length")
    group_keys = ["first_doc_id", "first_start", "length"]
    layout_hash = F.bit_xor(F.xxhash64("doc_id", F.col("start") - start)).alias(
        "layout"
    )
    window_spec = Window.partitionBy("first_doc_id", "layout").orderBy(start, end)
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_groups = (
        occurrences.groupBy(*group_keys)
        .agg(layout_hash)
        .withColumn("after_gap", prev_max_end < start)
        .withColumn("chain", F.count_if("after_gap").over(window_spec))
        .groupBy("first_doc_id", "layout", "chain")
        .agg(F.min(F.struct(start, "length")).alias("head"), F.max(end).alias("end"))
        .select("first_doc_id", "head.*", "end")
    )
    merged_occurrences = null_safe_join(occurrences, merged_groups, group_keys, "inner")
    return merged_occurrences.withColumn("length", F.col("end") - start).drop("end")


class _RepeatScanner:
    """The stages of a repeat search and the shard routers that shuffle records between them."""

    def __init__(self, texts: DataFrame, config: RepeatSearchConfig) -> None:
        total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        num_shards = compute_num_shards(texts, total_bytes, config.shard_bytes)
        self._window = config.min_length
        self._width = max_fragment_length(config.min_length)
        self._crowded_above = config.bucket_fragments
        self._layout = np.dtype(
            [
                ("key", "i8"),
                *_LOCATION_FIELDS,
                ("crowded", "?"),
                ("text", "u1", (self._width,)),
            ]
        )
        self._sightings = ShardRouter("sighting", _OCCURRENCE_DTYPE, num_shards)
        self._places = ShardRouter("place", _LOCATION_DTYPE, num_shards)
        self._key_counts = ShardRouter("key count", _KEY_COUNT_DTYPE, 1)
        self._fragments = ShardRouter("fragment", self._layout, num_shards)
        self.repeats = ShardRouter("repeat", _REPEAT_DTYPE, num_shards)

    def run(self, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Return all repeat occurrences as packed payloads, sharded by ``doc_id``."""
        full_span = {"start": F.lit(0), "end": F.length("text")}
        sorted_texts = texts.sortWithinPartitions("doc_id").withColumns(full_span)
        occurrences = map_batches(
            self._stretches(sorted_texts), self._sight, PAYLOAD_SCHEMA
        )
        duplicates = materialize(
            self._sightings.reduce(occurrences, self._recurring, PAYLOAD_SCHEMA),
            scratch_dir,
        )
        key_counts = self._key_counts.rows(duplicates).orderBy(F.desc("copies"), "key")
        top_keys = key_counts.limit(_MAX_HOT_KEYS).toArrow()["key"].to_numpy()
        hot_keys = texts.sparkSession.sparkContext.broadcast(top_keys)
        spans = self._places.reduce(duplicates, _merge_spans, _DOCUMENT_SPANS_SCHEMA)
        with_spans = texts.join(spans, "doc_id").select(
            "doc_id", "text", F.inline("spans")
        )
        segments = materialize(self._stretches(with_spans), scratch_dir)
        fragments = map_batches(
            segments, lambda batches: self._copy_out(batches, hot_keys), PAYLOAD_SCHEMA
        )
        first_pass = materialize(
            self._fragments.reduce(fragments, self._scan_shard, PAYLOAD_SCHEMA),
            scratch_dir,
        )
        return first_pass.union(
            self._fragments.reduce(first_pass, self._scan_shard, PAYLOAD_SCHEMA)
        )

    def _stretches(self, spans: DataFrame) -> DataFrame:
        """Split ``text[start:end]`` into bounded segments, with each window in exactly one."""
        overlap = self._window - 1
        segment_start = F.col("first")
        segment_starts = F.sequence(
            "start", F.col("end") - self._window, F.lit(_WINDOWS_PER_SEGMENT)
        )
        length = F.least(
            F.col("end") - segment_start, F.lit(_WINDOWS_PER_SEGMENT + overlap)
        )
        segment = F.substring(
            "text", (segment_start + 1).cast("int"), length.cast("int")
        )
        return (
            spans.where(F.col("end") - F.col("start") > overlap)
            .withColumn("first", F.explode(segment_starts))
            .select("doc_id", segment_start.alias("start"), segment.alias("text"))
        )

    def _cut(self, batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
        """Yield the fragments of each chunk of segments, including ``text`` if ``dtype`` has it."""
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            data, offsets = concat_bytes(rows["text"])
            fields = extract_fragments(data, offsets, self._window)._asdict()
            row_idx = fields.pop("text_number")
            start = fields.pop("start")
            if "text" in dtype.names:
                buffer_starts = offsets[row_idx] + start
                fields["text"] = padded_rows(
                    data, buffer_starts, fields["length"], self._width
                )
            doc_ids = rows["doc_id"].to_numpy()
            segment_starts = rows["start"].to_numpy()
            yield build_records(
                dtype,
                doc_id=doc_ids[row_idx],
                start=segment_starts[row_idx] + start,
                **fields,
            )

    def _sight(self, batches: Batches) -> Batches:
        """Pre-aggregate key counts per chunk and route one record per key to that key's shard.

        The remaining records are known duplicates. They get a zero count and are routed by location.
        """
        for occurrences in self._cut(batches, _OCCURRENCE_DTYPE):
            order = np.argsort(occurrences["key"])
            key_starts = run_starts(occurrences["key"][order])
            occurrences["copies"][order[key_starts]] = np.diff(
                key_starts, append=len(occurrences)
            )
            yield self._sightings.pack(
                occurrences,
                np.where(
                    occurrences["copies"],
                    occurrences["key"],
                    _location_partition_key(occurrences),
                ),
            )

    def _recurring(self, occurrences: np.ndarray) -> Batches:
        order = np.argsort(occurrences["key"])
        keys = occurrences["key"][order]
        counts = occurrences["copies"][order].astype(np.int64)
        key_starts = run_starts(keys)
        totals = np.add.reduceat(counts, key_starts)
        is_duplicate = (counts == 0) | np.repeat(
            totals > 1, np.diff(key_starts, append=len(keys))
        )
        locations = occurrences[np.sort(order[is_duplicate])]
        yield self._places.pack(locations, locations["doc_id"])
        is_hot = totals > self._crowded_above
        hot_key_counts = build_records(
            _KEY_COUNT_DTYPE, key=keys[key_starts[is_hot]], copies=totals[is_hot]
        )
        yield self._key_counts.pack(hot_key_counts, hot_key_counts["key"])

    def _copy_out(self, batches: Batches, hot_keys: Broadcast[np.ndarray]) -> Batches:
        for fragments in self._cut(batches, self._layout):
            fragments["crowded"] = np.isin(fragments["key"], hot_keys.value)
            partition_keys = np.where(
                fragments["crowded"],
                _location_partition_key(fragments),
                fragments["key"],
            )
            yield self._fragments.pack(fragments, partition_keys)

    def _scan_shard(self, shard: np.ndarray) -> Batches:
        repeats = []
        for fragments in _iter_bucket_batches(shard):
            occurrences = find_repeats(
                fragments["text"], fragments["length"], fragments["key"], self._window
            )
            repeats.append(self._name_groups(fragments, occurrences))
            is_duplicate = repeats[-1]["doc_id"] > repeats[-1]["first_doc_id"]
            windows = self._undecided_windows(
                fragments, Occurrences(*(x[is_duplicate] for x in occurrences))
            )
            yield self._fragments.pack(windows, windows["key"])
        repeats = np.concatenate(repeats)
        yield self.repeats.pack(repeats, repeats["doc_id"])

    def _name_groups(
        self, fragments: np.ndarray, occurrences: Occurrences
    ) -> np.ndarray:
        """Label each occurrence with its group's first location.

        ``fragments`` must be sorted by location.
        """
        positions = occurrences.fragment * self._width + occurrences.offset
        first_positions = np.minimum.reduceat(positions, run_starts(occurrences.group))[
            occurrences.group
        ]
        first_fragment, first_offset = np.divmod(first_positions, self._width)
        return build_records(
            _REPEAT_DTYPE,
            first_doc_id=fragments["doc_id"][first_fragment],
            first_start=fragments["start"][first_fragment] + first_offset,
            doc_id=fragments["doc_id"][occurrences.fragment],
            start=fragments["start"][occurrences.fragment] + occurrences.offset,
            length=occurrences.length,
            echoes=fragments["echoes"][occurrences.fragment],
            period=fragments["period"][occurrences.fragment],
        )

    def _undecided_windows(
        self, fragments: np.ndarray, duplicates: Occurrences
    ) -> np.ndarray:
        """Return the windows of hot-key fragments not found in an earlier document of this shard."""
        if not fragments["crowded"].any():
            return fragments[:0]
        window_counts = np.where(
            fragments["crowded"], fragments["length"] - self._window + 1, 0
        )
        is_unmatched = np.arange(self._width) < window_counts[:, None]
        starts = duplicates.fragment * self._width + duplicates.offset
        is_unmatched.flat[
            concat_ranges(starts, duplicates.length - self._window + 1)
        ] = False
        rows, offsets = np.nonzero(is_unmatched)
        data = fragments["text"].ravel()
        starts = rows * self._width + offsets
        return build_records(
            self._layout,
            key=hash_at(data, starts, self._window),
            doc_id=fragments["doc_id"][rows],
            start=fragments["start"][rows] + offsets,
            length=self._window,
            echoes=fragments["echoes"][rows],
            period=fragments["period"][rows],
            text=padded_rows(
                data, starts, np.full(len(rows), self._window), self._width
            ),
        )


def _location_partition_key(records: np.ndarray) -> np.ndarray:
    """Return a partition key that distributes records as evenly as their source text."""
    return records["doc_id"] + records["start"] // _WINDOWS_PER_SEGMENT


def _iter_bucket_batches(shard: np.ndarray) -> Iterator[np.ndarray]:
    """Split a shard by key into batches small enough to sort, each ordered by document and start."""
    order = np.lexsort((shard["start"], shard["doc_id"]))
    batch_ids = shard["key"][order] % (1 + len(shard) // _FRAGMENTS_PER_BATCH)
    return (
        shard.take(order[batch_ids == batch_id]) for batch_id in np.unique(batch_ids)
    )


def _find_duplicate_spans(repeats: np.ndarray) -> Batches:
    """Return the merged spans of occurrences that also appear in an earlier document."""
    return _merge_spans(repeats[repeats["doc_id"] > repeats["first_doc_id"]])


def _merge_spans(locations: np.ndarray) -> Batches:
    """Merge overlapping or adjacent locations into maximal spans per document."""
    if not len(locations):
        return
    doc_ids, doc_idx = np.unique(locations["doc_id"], return_inverse=True)
    # Put the document index in the high 32 bits so spans from different documents never merge.
    starts = (doc_idx << 32) + locations["start"]
    ends = starts + locations["length"] + locations["echoes"] * locations["period"]
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = np.append(run_starts(starts >> 32), len(starts))
    yield pa.record_batch(
        {"doc_id": doc_ids, "spans": pa.ListArray.from_arrays(offsets, spans)}
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            rows, sizes, cleaned_texts = batch[chunk], [], []
            for text, spans in zip(rows["text"].to_pylist(), rows["spans"].to_pylist()):
                starts = [0, *(span["end"] for span in spans)]
                ends = [*(span["start"] for span in spans), len(text)]
                sizes.append(len(text))
                cleaned_texts.append(
                    b"".join([text[start:end] for start, end in zip(starts, ends)])
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": sizes,
                    "spans": rows["spans"],
                    "kept": cleaned_texts,
                }
            )
