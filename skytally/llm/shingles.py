"""Word shingling and prefix filtering under multiple global orderings."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skytally.llm.arrays import sizes_to_offsets, mix_hash64, concat_ranges, split_words

_GRADE_BITS = 6


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of ``words``-word shingles reaches ``threshold``."""

    words: int
    threshold: Fraction

    def slack(self, size: int) -> int:
        """Return how many of a set's ``size`` shingles can be missing from a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator

    def links(self, left: set, right: set) -> bool:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = len(left & right)
        return overlap * denominator >= numerator * (len(left) + len(right) - overlap)

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of ``text``, which must contain at least one word."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every shingle in binary ``texts``, and per-text offsets."""
        unique_words, codes, offsets = split_words(texts)
        lowercased = map(bytes.lower, unique_words.to_numpy(zero_copy_only=False))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64)[
            codes
        ]
        lengths = np.diff(offsets)
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        starts = sizes_to_offsets(lengths + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for shift, multiplier in enumerate(_odd_multipliers(self.words)):
            hashes += padded[shift : shift + len(hashes)] * multiplier
        counts = np.maximum(lengths - self.words + 1, np.minimum(lengths, 1))
        return hashes[concat_ranges(starts[:-1], counts)], sizes_to_offsets(counts)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`hashes`, but sort and deduplicate each text's hashes."""
        hashes, offsets = self.hashes(texts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        positions = np.flatnonzero(is_first)
        return hashes[positions[:-1]], np.searchsorted(positions, offsets)

    def prefixes(
        self, hashes: np.ndarray, frequencies: np.ndarray, num_orderings: int
    ) -> np.ndarray:
        """Return a shingle set's prefix tokens, one row per global ordering.

        Every ordering puts rare shingles first, bucketing frequencies by powers of two, and breaks
        ties within a bucket with its own hash permutation.
        """
        frequency_bits = np.frexp(frequencies)[1].astype(np.uint64) << (
            64 - _GRADE_BITS
        )
        tokens = (
            frequency_bits
            | (hashes * _odd_multipliers(num_orderings)[:, None]) >> _GRADE_BITS
        )
        return np.sort(tokens)[:, : self.slack(len(hashes)) + 1].astype(np.int64)


@cache
def _odd_multipliers(count: int) -> np.ndarray:
    return mix_hash64(np.arange(1, count + 1)) | np.uint64(1)
