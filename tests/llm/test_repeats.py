import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.fragments import extract_fragments
from skytally.llm.repeats import RepeatSearchConfig, remove_repeats, find_repeat_groups
from skytally.llm.suffix_array import find_repeats
from tests.llm.support import (
    collect_by_id,
    apply_random_edits,
    random_text,
    texts_table,
    with_clashing_columns,
)


def brute_force(texts, window):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[i : i + window] for i in range(len(data) - window + 1)]
        removal_mask = bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen:
                removal_mask[start : start + window] = b"x" * window
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, x in zip(data, removal_mask) if not x),
        )
    return results


def collect_removal_results(docs, config=RepeatSearchConfig()):
    return {
        doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in collect_by_id(remove_repeats(docs, config)).items()
    }


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(), RepeatSearchConfig(50, 4000, bucket_fragments=3)]
)
def test_removal_matches_brute_force(spark, search):
    rng = random.Random(4)
    passage = random_text(0, 60) + " größer 😀 " + random_text(1, 10)
    texts = [random_text(seed, 40) for seed in range(2, 30)]
    texts += [
        f"{random_text(n, n % 9)} {apply_random_edits(passage, n, n % 4)} {random_text(-n, 5)}"
        for n in range(60)
    ]
    texts += [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 400] * 2
    texts += ["ab" * 90, "ba" * 30, "\0" * 70] * 2
    texts += [
        f"{n}{'abcab'[: n % 5 + 1] * n}{'abc' * (n % 31)}" for n in range(10, 90, 3)
    ]
    rng.shuffle(texts)
    assert collect_removal_results(texts_table(spark, texts), search) == brute_force(
        texts, 50
    )


@pytest.mark.parametrize(("window", "bucket_fragments"), [(1, 9), (12, 5), (17, 1000)])
def test_matches_brute_force_on_binary_alphabet_across_window_sizes(
    spark, window, bucket_fragments
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(150))) for _ in range(120)]
    config = RepeatSearchConfig(window, bucket_fragments=bucket_fragments)
    assert collect_removal_results(texts_table(spark, texts), config) == brute_force(
        texts, window
    )


def test_ignores_boundary_spanning_and_intra_document_matches(spark):
    first = random_text(1, 20)[:40]
    second = random_text(2, 20)[:40]
    third = random_text(3, 30)
    result = collect_removal_results(
        texts_table(spark, [first, second, first + second, third * 2]).coalesce(1)
    )
    assert all(spans == [] for _, spans, _ in result.values())


def test_removes_repeat_at_end_of_long_text(spark):
    long_text = random_text(5, 900_000, vocabulary=10**6)
    result = collect_removal_results(texts_table(spark, [long_text[-80:], long_text]))
    assert result[1] == (
        len(long_text),
        [(len(long_text) - 80, len(long_text))],
        long_text[:-80].encode(),
    )


def test_long_single_character_run_yields_few_fragments(spark):
    run = "=" * 5_000_000
    data = np.frombuffer(run[:100_000].encode(), np.uint8)
    assert len(extract_fragments(data, np.array([0, len(data)]), 50).key) == 1
    result = collect_removal_results(texts_table(spark, [run[:50], f"a{run}b"]))
    assert result[1] == (len(run) + 2, [(1, len(run) + 1)], b"ab")


def test_repeat_group_lists_all_occurrences_of_full_passage(spark):
    long_passage = random_text(6, 200)[:700]
    short_passage = random_text(8, 20)[:50]
    texts = [
        f"{'<[({'[i] * i}{long_passage}{'>])}'[i]}{short_passage * (i > 1)}"
        for i in range(4)
    ]
    groups = sorted(map(tuple, find_repeat_groups(texts_table(spark, texts)).collect()))
    assert groups[:4] == [(0, 0, i, i, 700) for i in range(4)]
    assert groups[4:] == [(2, 703, 2, 703, 50), (2, 703, 3, 704, 50)]


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=3, max_size=8), min_size=2, max_size=7))
def test_interval_scan_finds_exactly_the_maximal_repeats(texts):
    texts = [*texts, "xyz"]
    occurrences_by_substring = defaultdict(set)
    for row, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((row, start, end - start))
    expected = [
        sorted(occurrences)
        for occurrences in occurrences_by_substring.values()
        if len(
            {
                texts[row][offset - 1] if offset else row
                for row, offset, _ in occurrences
            }
        )
        > 1
        and len(
            {
                texts[row][offset + size :][:1] or row
                for row, offset, size in occurrences
            }
        )
        > 1
    ]
    matrix = np.array([list(text.encode().ljust(8, b"\0")) for text in texts], np.uint8)
    lengths = np.array([len(text) for text in texts])
    groups = defaultdict(list)
    for group, *occurrence in zip(
        *find_repeats(matrix, lengths, np.zeros(len(texts)), 3)
    ):
        groups[group].append(tuple(occurrence))
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text = random_text(7, 30)
    rows = [(-3, text), (-3, text), (None, text), (2**62, text), (2**62, "")]
    assert collect_removal_results(with_clashing_columns(texts_table(spark, rows))) == {
        -3: (len(text), [], text.encode()),
        2**62: (len(text), [(0, len(text))], b""),
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert collect_removal_results(texts_table(spark, texts)) == brute_force(texts, 50)
