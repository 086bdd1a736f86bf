"""Find maximal repeats among a bucket's fragments using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array, and
these intervals nest as a tree. A single stack-based pass traverses it bottom-up (Abouelhoda, Kurtz
and Ohlebusch, 2004). Each interval's prefix is right-maximal, so it is a maximal repeat if the bytes
preceding its suffixes are not all equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import sizes_to_offsets, concat_ranges
from skytally.llm.fragments import padded_rows

_NO_BYTE = -1


class Occurrences(NamedTuple):
    """Repeat occurrences, each at a byte ``offset`` within a fragment, sorted by ``group``."""

    group: np.ndarray
    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_repeats(
    texts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, min_length: int
) -> Occurrences:
    """Find all maximal repeats of at least ``min_length`` bytes in zero-padded rows of ``texts``.

    Identical fragments are deduplicated into a single leaf before sorting. Fragments with different
    ``keys`` share no window, so a fragment with a unique key needs no sorting.
    """
    text_ids = _dense_key_ids(_sort_keys(texts, lengths))
    counts = np.bincount(text_ids)
    order = np.argsort(text_ids, kind="stable")
    id_starts = sizes_to_offsets(counts)[:-1]
    unique_rows = order[id_starts]
    texts = texts[unique_rows]
    lengths = lengths[unique_rows].astype(np.int64)
    _, bucket_ids, bucket_sizes = np.unique(
        keys[unique_rows], return_inverse=True, return_counts=True
    )
    window_counts = np.where(bucket_sizes[bucket_ids] > 1, lengths - min_length + 1, 0)
    rows, offsets, lcp = enhanced_suffix_array(texts, lengths, window_counts)

    prev_bytes = np.where(
        offsets > 0, texts[rows, offsets - 1].astype(np.int16), _NO_BYTE
    )
    intervals = maximal_intervals(lcp, prev_bytes, min_length)
    starts, ends, depths = np.fromiter(intervals, np.dtype((np.int64, 3))).T
    suffix_idx = concat_ranges(starts, ends - starts)

    # A duplicated fragment is itself a repeat, unless an interval already represents that string.
    is_leaf = counts > 1
    is_leaf[rows[np.maximum(lcp[:-1], lcp[1:]) == lengths[rows]]] = False
    leaves = np.flatnonzero(is_leaf)
    widths = np.concatenate((ends - starts, np.ones_like(leaves)))
    rows = np.concatenate((rows[suffix_idx], leaves))
    offsets = np.concatenate((offsets[suffix_idx], np.zeros_like(leaves)))
    group_ids = np.repeat(np.repeat(np.arange(len(widths)), widths), counts[rows])
    return Occurrences(
        group_ids,
        order[concat_ranges(id_starts[rows], counts[rows])],
        np.repeat(offsets, counts[rows]),
        np.concatenate((depths, lengths[leaves]))[group_ids],
    )


def enhanced_suffix_array(
    texts: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the first ``counts`` suffixes of each row and return their rows, offsets and LCP array.

    ``lcp[i]`` is the common prefix length of suffixes ``i - 1`` and ``i``, and is 0 at both ends.
    """
    width = texts.shape[1]
    rows = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(0 * counts, counts)
    suffix_lengths = lengths[rows] - offsets
    suffixes = padded_rows(texts.ravel(), rows * width + offsets, suffix_lengths, width)
    order = np.argsort(_sort_keys(suffixes, suffix_lengths), kind="stable")
    suffixes = suffixes[order]
    suffix_lengths = suffix_lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    match_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    lcp = np.zeros(len(order) + 1, np.int64)
    lcp[1:-1] = np.minimum(
        match_lengths, np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    return rows[order], offsets[order], lcp


def maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and prefix length of each LCP interval whose ``prev_bytes`` differ.

    A suffix with no preceding byte is treated as different from all others.
    """
    depths = np.where(lcp >= min_length, lcp, 0)
    cumulative_changes = sizes_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _NO_BYTE)
    ).tolist()
    boundaries = np.flatnonzero(depths[1:] != depths[:-1]) + 1
    stack = [(0, 0)]
    for end, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if cumulative_changes[end - 1] > cumulative_changes[start]:
                yield start, end, length
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _sort_keys(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode padded rows as byte strings, appending the length to tell padding from zero bytes."""
    keys = np.hstack((rows, lengths.astype(">u2").view(np.uint8).reshape(-1, 2)))
    return keys.view(f"S{keys.shape[1]}").ravel()


def _dense_key_ids(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode byte strings as dense, zero-based ids."""
    values = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    )
    return values.dictionary_encode().indices.to_numpy()
