import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from skytally.llm.components import find_connected_components
from skytally.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from skytally.llm.shingles import Similarity
from tests.llm.support import (
    apply_random_edits,
    random_text,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table


def brute_force(texts, config):
    shingles = []
    threshold = Fraction(str(config.threshold))
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - config.shingle_words + 1, 1) if words else 0)
        shingles.append({tuple(words[i : i + config.shingle_words]) for i in starts})
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and overlap >= threshold * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i]) for i in range(len(texts))]


def assert_matches_brute_force(spark, texts, config):
    expected = brute_force(texts, config)
    assert (
        collect_sorted_rows(
            near_duplicate_components(texts_table(spark, texts), config)
        )
        == expected
    )
    return expected


@pytest.mark.parametrize(
    ("join", "tags_collide"),
    [
        (JaccardJoinConfig(3, 0.9, block_documents=5), False),
        (JaccardJoinConfig(), False),
        (JaccardJoinConfig(), True),
    ],
)
def test_matches_brute_force_above_and_below_threshold(
    spark, monkeypatch, join, tags_collide
):
    class CollidingTagSimilarity(Similarity):
        def hashes(self, texts):
            hashes, offsets = Similarity.hashes(self, texts)
            return hashes & 0xFFF0_0000_0000_FFFF, offsets

    if tags_collide:
        monkeypatch.setattr(
            "skytally.llm.jaccard_join.Similarity", CollidingTagSimilarity
        )
    rng, texts = random.Random(2), []
    for group, size in enumerate([150, 30, 9, 4, 3, 2, 2, 2, 1, 1]):
        base = "A shared opening line\n" + random_text(group, rng.randrange(80, 160))
        texts += [
            apply_random_edits(base, rng.random(), rng.randrange(7))
            for _ in range(size)
        ]
    texts += [
        None,
        "",
        " \t",
        "One",
        "oNE\n",
        "one two",
        "one\vtwo",
        "É",
        "é",
        "one two",
    ]
    rng.shuffle(texts)
    expected = assert_matches_brute_force(spark, texts, join)
    assert 20 < len({label for _, _, label in expected}) < 180


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_matches_brute_force_on_dense_sets_with_small_vocabulary(spark, threshold):
    texts = [random_text(seed, 1 + seed % 14, vocabulary=30) for seed in range(300)]
    assert_matches_brute_force(
        spark, texts, JaccardJoinConfig(1, threshold, block_documents=4)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h"]
    expected = assert_matches_brute_force(spark, texts, JaccardJoinConfig(1, 0.9))
    assert [label for _, _, label in expected] == [0, 0, 2]


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(1, 150_000)
    suffix = random_text(2, 150_000)
    full_text = f"{prefix} {suffix}"
    texts = [
        full_text,
        apply_random_edits(full_text, 3, 500),
        f"{prefix} {random_text(4, 150_000)}",
    ]
    assert [
        label
        for _, _, label in assert_matches_brute_force(spark, texts, JaccardJoinConfig())
    ] == [0, 0, 2]


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (-7, text + " more"),
        (None, text),
        (9, "a"),
        (9, None),
    ]
    docs = with_clashing_columns(texts_table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "size")) == [
        (-7, "extra"),
        (9, "extra"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert_matches_brute_force(spark, texts, JaccardJoinConfig())


def test_connected_components_converge_on_long_chain(spark, tmp_path):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (301, 300)
    ] * 2
    roots = find_connected_components(
        table(spark, edges, "node BIGINT, root BIGINT"), str(tmp_path)
    )
    assert collect_sorted_rows(roots) == [(node, 0) for node in range(1, 200)] + [
        (301, 300)
    ]
