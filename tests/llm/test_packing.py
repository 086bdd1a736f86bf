import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.packing import assemble_sequences, best_two_fit, pack_documents
from skytally.llm.tokenizing import WordEncoder, encoder_for
from tests.llm.support import (
    collect_by_id,
    random_text,
    texts_table,
    with_clashing_columns,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    encoder = encoder_for(Path(tokenizer_path()).read_text(encoding="utf-8"))
    assert isinstance(encoder, WordEncoder)
    return encoder, Tokenizer.from_file(tokenizer_path())


TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=3),
    st.text(st.characters(max_codepoint=255), max_size=4),
    st.sampled_from(
        [" ", "\n", "It", "'s", "ÉÍß", "J\u030c", "ΟΣ", ".", "?!", "<|endoftext|>"]
    ),
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_cached_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_best_two_fit_replaces_shortest_chunk_with_two_chunks():
    # Greedy packing would pick 5 + 4 first and then need two more sequences.
    patterns = list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert patterns == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**10)))
def test_packing_plan_is_compact_and_covers_every_chunk(counts):
    patterns = list(best_two_fit(counts, 40))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(length * count for length, count in pattern.items()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(patterns) < 4 * 40


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_every_document(spark, name):
    rows = [(seed, random_text(seed, seed % 23)) for seed in range(200)]
    rows += [
        (200, None),
        (201, random_text(1, 30_000)),
        (202, "a " * 63),
        (203, "a " * 64),
    ]
    rows += [(None, "no id"), *[(204, "taken twice")] * 2]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i // 64, i, *token_ids[i : i + 64])
            for i in range(0, len(token_ids), 64)
        )

    docs = with_clashing_columns(texts_table(spark, rows))
    chunks = pack_documents(
        docs, tokenizer_path(name), end_id=1, capacity=64, with_ids=True
    )
    sequences = collect_by_id(assemble_sequences(chunks), "sequence_id")
    actual, seq_lengths = Counter(), Counter()
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        token_ids = sequences[chunk.sequence_id].ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        actual[chunk.doc_id, chunk.piece, chunk.start, *token_ids] += 1
    assert actual == expected
    assert (
        max(seq_lengths.values()) == 64
        and len(seq_lengths) <= 1.01 * seq_lengths.total() / 64
    )


def test_handles_empty_table(spark):
    assert (
        pack_documents(texts_table(spark, []), tokenizer_path(), end_id=1).collect()
        == []
    )
