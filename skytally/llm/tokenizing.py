"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import itertools
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skytally.llm.arrays import sizes_to_offsets, concat_ranges, split_words

_MEMORY_BYTES = 96 << 20

# Normalizers and split pattern used by lowercasing word vocabularies. They drop all whitespace,
# so a text's token ids are the concatenation of its words' ids.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Fast path for Latin letters followed by punctuation: the steps above only lowercase the letters
# and split off the punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to U+0100 and above.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}


class TextEncoder:
    """Tokenizes full texts without adding special tokens."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of binary ``texts``, and per-text offsets."""
        decoded = (
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        )
        ids = list(map(self._ids, decoded))
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), offsets

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Equivalent to :class:`TextEncoder` for word vocabularies, but caches token ids per word."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__(vocabulary)
        self._merge = self._tokenizer.model.tokenize
        self._known = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unique_words, codes, text_offsets = split_words(texts)
        cached_words, ids, offsets = self._known
        # Build the hash table on the chunk's words and probe with the cached ones to keep it small.
        hits = pc.index_in(cached_words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cached_words) + np.arange(len(misses))
        new_ids, new_offsets = super().encode(unique_words.take(misses))
        cached_words = pa.concat_arrays([cached_words, unique_words.take(misses)])
        ids, offsets = np.append(ids, new_ids), np.append(
            offsets, len(ids) + new_offsets[1:]
        )
        if cached_words.nbytes + ids.nbytes + offsets.nbytes <= _MEMORY_BYTES:
            self._known = cached_words, ids, offsets
        starts = offsets[cache_idx][codes]
        sizes = (offsets[cache_idx + 1] - offsets[cache_idx])[codes]
        return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[text_offsets]

    def _ids(self, text: str) -> list[int]:
        word_match = _PLAIN_WORD.fullmatch(text)
        if not word_match:
            return super()._ids(text)
        letters = word_match[1].lower()
        punctuation = word_match[2]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        tokens = self._merge(letters)
        if punctuation:
            tokens += self._merge(punctuation)
        return [token.id for token in tokens]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> TextEncoder:
    """Return the encoder for a vocabulary file's JSON content, cached per worker across tasks."""
    config = json.loads(vocabulary)
    is_word_vocabulary = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
    return WordEncoder(vocabulary) if is_word_vocabulary else TextEncoder(vocabulary)
