"""An error-correcting output code (ECOC) text classifier over hashed character n-grams.

Each class has a codeword, and one logistic classifier predicts each bit (Dietterich and Bakiri,
1995). Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the codeword with the lowest
loss, weighting each bit by its training accuracy on that class.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from skytally.llm.arrays import sizes_to_offsets, mix_hash64

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
_NGRAMS_PER_BATCH = 1 << 14
_MAX_EXHAUSTIVE_CLASSES = 6
_EPOCHS = 2
_TEXTS_PER_STEP = 256
_LEAST_STEPS = 60
_RATE = 0.5


@dataclass(frozen=True)
class OutputCodeClassifier:
    """A fitted error-correcting output code classifier.

    ``codes`` and ``trust`` (the decoding weights) have one row per class, and ``weights`` has one
    row per hash bucket. All three have one column per bit.

    Margins grow with a text's n-gram count up to ``full_length``, the maximum seen in training.
    Longer texts are normalized to that length to avoid overconfidence on long mixed texts.
    """

    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    full_length: int

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return class probabilities for each text; the nearest codeword scores highest."""
        return self.decode(
            _margins(self.weights, *_hash_ngrams(texts), self.full_length)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins to class probabilities."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        losses = (
            loss_if_set @ (self.trust * self.codes).T
            + loss_if_clear @ (self.trust * ~self.codes).T
        )
        # The bits in which two codewords differ all estimate the same odds.
        losses *= self.codes.shape[1] / _min_hamming_distance(self.codes)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_output_code_classifier(
    texts: Sequence[str], labels: np.ndarray
) -> OutputCodeClassifier:
    """Train on ``texts`` and their ``labels``, which must be contiguous class indices from 0."""
    rng = np.random.default_rng(0)
    codes = generate_codewords(labels.max() + 1, rng)
    batch_indices = np.array_split(
        rng.permutation(len(texts)), 1 + len(texts) // _TEXTS_PER_STEP
    )
    batches = [
        (*_hash_ngrams([texts[row] for row in rows]), labels[rows])
        for rows in batch_indices
    ]
    full_length = max(np.diff(offsets).max() for _, offsets, _ in batches)
    weights = _fit_bit_classifiers(batches, codes, full_length)
    num_correct = np.ones(codes.shape)
    for buckets, offsets, batch_labels in batches:
        np.add.at(
            num_correct,
            batch_labels,
            (_margins(weights, buckets, offsets, full_length) > 0)
            == codes[batch_labels],
        )
    return OutputCodeClassifier(
        codes,
        weights,
        num_correct / num_correct.sum(axis=1, keepdims=True),
        int(full_length),
    )


def generate_codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Generate an exhaustive code for few classes, or the best-separated random code for many."""
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, max(1 << (num_classes - 1), 2))
        return (splits >> np.arange(num_classes)[:, None]) & 1 == 1
    balanced_splits = np.tile(
        np.arange(num_classes) % 2 == 0, (int(10 * np.log2(num_classes)), 1)
    ).T
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(100)),
        key=_min_hamming_distance,
    )


def _min_hamming_distance(codes: np.ndarray) -> int:
    mismatches = codes.astype(float) @ ~codes.T
    distances = (mismatches + mismatches.T)[np.triu_indices(len(codes), 1)]
    return int(distances.min(initial=codes.shape[1]))


def _fit_bit_classifiers(
    batches: list[tuple], codes: np.ndarray, full_length: int
) -> np.ndarray:
    """Fit logistic regression for all bits at once, using AdaGrad over the observed hash buckets."""
    is_observed = np.zeros(1 << _HASH_BITS, bool)
    for buckets, _, _ in batches:
        is_observed[buckets] = True
    bucket_to_row = np.cumsum(is_observed) - 1
    weights = np.zeros((is_observed.sum(), codes.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-2)
    for buckets, offsets, labels in batches * max(
        _EPOCHS, _LEAST_STEPS // len(batches)
    ):
        buckets, sizes = bucket_to_row[buckets], np.diff(offsets)
        predicted = 0.5 + 0.5 * np.tanh(
            _margins(weights, buckets, offsets, full_length) / 2
        )
        errors = (predicted - codes[labels]) / np.sqrt(sizes)[:, None]
        bit_gradients = [
            np.bincount(buckets, np.repeat(bit_errors, sizes), len(weights))
            for bit_errors in errors.T
        ]
        gradient = np.column_stack(bit_gradients).astype(np.float32)
        # Bucket 0 holds n-grams without letters, which would bias texts in an unknown script.
        gradient[0] = 0
        squared_grad_sum += gradient**2
        weights -= _RATE * gradient / np.sqrt(squared_grad_sum)
    all_weights = np.zeros((len(is_observed), codes.shape[1]), np.float32)
    all_weights[is_observed] = weights
    return all_weights


def _margins(
    weights: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, full_length: int
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    ones = np.ones(_NGRAMS_PER_BATCH, np.float32)
    for text_index, (start, end) in enumerate(pairwise(offsets.tolist())):
        for batch_start in range(start, end, _NGRAMS_PER_BATCH):
            batch = buckets[batch_start : min(batch_start + _NGRAMS_PER_BATCH, end)]
            sums[text_index] += ones[: len(batch)] @ weights.take(batch, axis=0)
    sizes = np.diff(offsets)
    return sums * (np.sqrt(np.minimum(sizes, full_length)) / sizes)[:, None]


def _hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram hash buckets of all texts, and each text's offsets into them.

    Letters are lowercased, and each run of non-letters collapses to a single separator.
    """
    padding = " " * _MAX_NGRAM_LENGTH
    starts = sizes_to_offsets([len(text) + len(padding) + 1 for text in texts])
    joined = "".join([f"{padding}{text} " for text in texts]) + padding
    letters = _letter_table().take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    # Keep all the padding before each text so that no n-gram spans two texts.
    keep_mask[starts[:, None] + np.arange(len(padding))] = True
    positions = np.flatnonzero(keep_mask)
    letters = letters[positions]
    offsets = np.searchsorted(positions, starts)
    base, *factors = (
        mix_hash64(np.arange(1, _MAX_NGRAM_LENGTH + 2)).astype(np.uint32) | 1
    )
    hashes = np.zeros(offsets[-1], np.uint32)
    buckets = np.empty((offsets[-1], len(factors)), np.uint32)
    for shift, factor in enumerate(factors):
        hashes = hashes * base + letters[shift : shift + len(hashes)]
        buckets[:, shift] = (hashes * factor) >> (32 - _HASH_BITS)
    return buckets.ravel(), offsets * len(factors)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.zeros(len(characters), np.uint32)
    is_letter = np.strings.isalpha(characters)
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table
