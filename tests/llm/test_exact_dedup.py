import random
from collections import defaultdict

import pytest

from skytally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import texts_table, with_clashing_columns
from tests.support import collect_sorted_rows


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 4096])
def test_groups_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(400)]
    texts += [None, "", " ", "\0", "\0\0", "A", "é", "é", "ab ", "😀", "😀"]
    assert collect_sorted_rows(
        find_exact_duplicates(texts_table(spark, texts), block_bytes)
    ) == brute_force(texts)


def test_bucket_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr("skytally.llm.exact_dedup._SORT_BUCKETS", 1)
    texts = ["abcd", "cdab", "abcd", "abc", "ab", "abab"]
    assert collect_sorted_rows(
        find_exact_duplicates(texts_table(spark, texts), 2)
    ) == brute_force(texts)


def test_salting_does_not_split_duplicate_group(spark):
    texts = [
        "the same page, again" if i % 3 else f"the same page, {i}" for i in range(1500)
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(texts_table(spark, texts), 8)
    ) == brute_force(texts)


def test_long_texts_are_compared_in_full(spark):
    prefix = "0123456789" * 500_000
    texts = [prefix + "a", prefix + "b", prefix + "a", prefix]
    assert collect_sorted_rows(
        find_exact_duplicates(texts_table(spark, texts))
    ) == brute_force(texts)


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [(1, "b"), (1, "b"), (2, "a"), (2, "b"), (None, "b"), (3, None), (3, None)]
    docs = with_clashing_columns(texts_table(spark, rows))
    assert collect_sorted_rows(find_exact_duplicates(docs)) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text", "kept")) == [
        (2, "b", "extra"),
        (3, None, "extra"),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(texts_table(spark, [])).collect() == []
