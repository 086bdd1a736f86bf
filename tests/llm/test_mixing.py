import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm.mixing import (
    fit_budget,
    mix_sources,
    repeat_documents,
    assign_cyclic_weights,
)
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, settings, table

DOCS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=5),
    st.integers(0, 400),
)
def test_fit_budget_finds_closest_subset_sum(counts, budget):
    sizes = np.array(list(counts), int)
    available = np.array(list(counts.values()), int)
    selected = fit_budget(sizes, available, budget, np.random.default_rng(0))
    subset_sums = [
        sizes @ choice for choice in itertools.product(*map(range, available + 1))
    ]
    assert abs(sizes @ selected - budget) == min(
        abs(total - budget) for total in subset_sums
    )
    assert ((0 <= selected) & (selected <= available)).all()


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(1, 3000)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, rel=1e-3)


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng, rows = random.Random(6), []
    for source, n_words in [("a", 1000), ("b", 20_000), ("c", 9000), (None, 50_000)]:
        while n_words:
            size = min(rng.randint(1, 60), n_words)
            rows.append((len(rows), source, "word\t " * size))
            n_words -= size
    docs = table(spark, rows, DOCS_SCHEMA)
    weights = assign_cyclic_weights(docs, [3, 1, 2])
    assert collect_sorted_rows(weights) == [
        (None, 3.0),
        ("a", 3.0),
        ("b", 1.0),
        ("c", 2.0),
    ]
    mixed = collect_sorted_rows(mix_sources(docs, weights, volume=1.5))
    words_by_source = Counter()
    # Of the 120,000-word budget, a and c hit their upsampling caps; the other 100,000 are split 1:3.
    targets = {"a": 2000, "b": 25_000, "c": 18_000, None: 75_000}
    for _, source, size, _, target, copies, n_words in mixed:
        assert (
            target == targets[source] and copies in (1, 2) and n_words == copies * size
        )
        words_by_source[source] += n_words
    assert words_by_source == targets
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert (
            collect_sorted_rows(mix_sources(docs.repartition(5), weights, volume=1.5))
            == mixed
        )
    assert collect_sorted_rows(mix_sources(docs, weights, volume=1.5, seed=1)) != mixed


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        *[(3, "a", "x\u00a0y z")] * 2,
        (None, "a", "lost"),
    ]
    rows += [(4, "blank", ""), (5, "unweighted", "x"), (6, "long", "x " * 3_000_000)]
    docs = with_clashing_columns(table(spark, rows, DOCS_SCHEMA))
    weights = table(
        spark,
        [("a", 1.0), ("blank", 1.0), ("long", 1.0), ("absent", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix_sources(docs, weights, volume=5)
    assert collect_sorted_rows(mixed.select("doc_id", "size", "copies")) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (4, 0, 0),
        (5, 1, 0),
        (6, 3_000_000, 2),
    ]
    repeated = repeat_documents(docs, mixed)
    assert repeated.columns == docs.columns
    assert (
        collect_sorted_rows(repeated.select("doc_id", "copies"))
        == [(3, "extra")] * 2 + [(6, "extra")] * 2
    )


def test_handles_empty_table(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
