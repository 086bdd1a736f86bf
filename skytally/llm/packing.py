"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time, longest piece first, and
then swaps its shortest piece for two unpacked ones that leave less free space. Pieces of equal
length are interchangeable, so the packing plan for the whole corpus is computed from the length
histogram. Spark then assigns the pieces to the planned slots.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import concat_ranges, iter_chunk_slices
from skytally.llm.frames import materialize, text_bytes, with_shuffled_rank
from skytally.llm.tasks import Batches, map_batches
from skytally.llm.tokenizing import encoder_for
from skytally.operators.layout import (
    create_small_dataframe,
    repartition_for_parallelism,
)

CAPACITY = 4096

_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_SLOTS_SCHEMA = (
    "length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence BIGINT, "
    "first_sequence BIGINT, first_offset BIGINT"
)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``capacity`` tokens.

    Each ``text`` is tokenized in full and terminated with ``end_id``. Only documents longer than a
    sequence are split, into full-length pieces and a remainder. Returns one row per piece with
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    words), ``sequence_id`` and ``offset``. ``with_ids`` adds ``ids`` for :func:`assemble_sequences`.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates, and
    null ids are preserved. Pieces of equal length are assigned deterministically by hash. Other
    columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(
            f"a sequence needs room for at least one token, not {capacity}"
        )
    pieces = materialize(_pieces(docs, vocabulary_path, end_id, capacity, with_ids))
    counts = dict(pieces.groupBy("length").count().collect())
    slots = create_small_dataframe(
        docs.sparkSession, _assign_slots(best_two_fit(counts, capacity)), _SLOTS_SCHEMA
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        with_shuffled_rank(pieces, ["length"], seed=0)
        .join(F.broadcast(slots), "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (piece counts by length), each with the number of sequences using it.

    A pattern repeats until too few pieces of one of its lengths remain. That leaves fewer of that
    length than fit in a sequence, and each later shortage at least halves them. There are therefore
    fewer than ``4 * capacity`` patterns, regardless of the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        pattern = Counter(_fill_sequence(remaining.copy(), capacity))
        repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    lengths, free_space = [], capacity
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(candidates[-1])
        count = min(int(remaining[longest]), free_space // longest)
        lengths += [longest] * count
        remaining[longest] -= count
        free_space -= longest * count
    if (
        free_space
        and sum(pair := _find_best_pair(remaining, free_space + lengths[-1]))
        > lengths[-1]
    ):
        lengths[-1:] = pair
    return lengths


def _find_best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two remaining lengths that best fill ``free_space``, or ``[]`` if no pair fits.

    Ties go to the most balanced pair, which saves the short pieces for later.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    longer_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_indices = np.flatnonzero(longer_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best = shorter_indices[
        np.argmax(lengths[shorter_indices] + lengths[longer_indices[shorter_indices]])
    ]
    return [int(lengths[longer_indices[best]]), int(lengths[best])]


def _assign_slots(
    patterns: Iterator[tuple[Counter[int], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield a slot row per pattern and length, with its rank range among pieces of that length."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * count
        sequence_id += repeats


def _pieces(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    content = Path(vocabulary_path).read_text(encoding="utf-8")
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = encoder_for(vocabulary.value).encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        counts = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        piece_indices = concat_ranges(0 * counts, counts)
        piece_offsets = np.append(
            doc_offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(piece_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                piece_offsets, ids.astype(np.int32)
            )
        return pa.record_batch(columns)

    def process_batches(batches: Batches) -> Batches:
        return (
            tokenize_and_split(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    texts = repartition_for_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )
    return map_batches(
        texts,
        process_batches,
        _PIECES_SCHEMA + (", ids ARRAY<INT>" if with_ids else ""),
    )
