"""Split texts into fragments by minimizer, so identical byte windows get the same key.

A window's *seed* is its minimizer: the half-length substring with the smallest hash. Adjacent
windows usually share a seed, and each such run is a *fragment*. Every window belongs to exactly
one fragment, keyed by a hash of the seed. In text with a short period, such as a line of dashes,
consecutive identical fragments are run-length encoded, with the repeat count in ``echoes``.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import mix_hash64, run_starts

_WINDOWS_PER_BATCH = 1 << 15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Fragments(NamedTuple):
    """Fragment positions in their texts. Each repeats ``echoes`` more times, ``period`` apart."""

    text_number: np.ndarray
    start: np.ndarray
    length: np.ndarray
    echoes: np.ndarray
    period: np.ndarray
    key: np.ndarray


def max_fragment_length(window_size: int) -> int:
    """Return the length of a fragment whose seed ends its first window and starts its last."""
    return 2 * window_size - _seed_length(window_size)


def extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Fragments:
    """Extract fragments from the concatenated texts in ``data``, delimited by ``offsets``."""
    change_points, seed_starts = _seed_changes(data, window_size)
    past_last_window = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate((change_points, offsets, past_last_window)), kind="stable"
    )
    split_points = split_points[run_starts(split_points)]
    text_ids = np.searchsorted(offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < past_last_window[text_ids]
    starts = split_points[:-1][in_bounds]
    text_ids = text_ids[in_bounds]
    seed_starts = seed_starts[np.searchsorted(change_points, starts, "right") - 1]
    keys = hash_at(data, seed_starts, _seed_length(window_size))
    window_counts = np.diff(split_points)[in_bounds]
    lengths = window_counts + window_size - 1
    first_indices = np.flatnonzero(
        ~_matches_previous_fragment(data, starts, lengths, keys, text_ids)
    )
    repeats = np.diff(first_indices, append=len(keys)) - 1
    text_ids = text_ids[first_indices]
    starts = starts[first_indices] - offsets[text_ids]
    periods = window_counts[first_indices] * (repeats > 0)
    return Fragments(
        text_ids,
        starts,
        lengths[first_indices],
        repeats,
        periods,
        keys[first_indices].view(np.int64),
    )


def hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset."""
    words = _words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _word_offsets(length):
        hashes = mix_hash64(hashes + (words[starts + offset] << _surplus_bits(length)))
    return hashes


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the byte slices given by ``starts`` and ``lengths`` as zero-padded matrix rows."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]
    return rows


def _matches_previous_fragment(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of fragments that are byte-identical to the previous one in the same text."""
    candidates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    candidates = candidates[
        (lengths[candidates] == lengths[candidates - 1])
        & (text_ids[candidates] == text_ids[candidates - 1])
    ]
    words = _words(data)
    is_repeat = np.zeros(len(keys), bool)
    for offset in range(0, lengths[candidates].max(initial=0), 8):
        offsets = np.clip(lengths[candidates] - 8, 0, offset)
        candidates = candidates[
            words[starts[candidates] + offsets]
            == words[starts[candidates - 1] + offsets]
        ]
    is_repeat[candidates] = True
    return is_repeat


def _seed_changes(data: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the seed changes, and the start offset of each new seed."""
    seed_length = _seed_length(window_size)
    num_candidates = window_size - seed_length + 1
    offsets = _word_offsets(seed_length)
    factors = (
        mix_hash64(np.arange(1, len(offsets) + 1)) | np.uint64(1)
    ) << _surplus_bits(seed_length)
    words = _words(data)
    seed_starts = np.empty(max(len(data) - window_size + 1, 0), np.uint32)
    for batch_start in range(0, len(seed_starts), _WINDOWS_PER_BATCH):
        count = (
            min(_WINDOWS_PER_BATCH, len(seed_starts) - batch_start) + num_candidates - 1
        )
        chunk = words[batch_start : batch_start + count + offsets[-1]].copy()
        hashes = sum(
            chunk[offset : offset + count] * factor
            for offset, factor in zip(offsets, factors)
        )
        # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
        minima = (hashes & ~_LOW_32_MASK) | np.arange(
            batch_start, batch_start + count, dtype=np.uint64
        )
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        seed_starts[batch_start : batch_start + len(minima)] = minima
    change_points = run_starts(seed_starts)
    return change_points, seed_starts[change_points].astype(np.int64)


def _seed_length(window_size: int) -> int:
    return max((window_size - 1) // 2, 1)


def _words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray((len(data),), "<u8", np.pad(data, (0, 8)), strides=(1,))


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the words covering ``length`` bytes. The last two may overlap."""
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _surplus_bits(length: int) -> int:
    return 8 * max(8 - length, 0)
