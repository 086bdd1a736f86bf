import random
import re
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from skytally.functions.words import (
    folded,
    lines_of,
    single_space_words,
    whitespace_words,
)
from skytally.operators import word_counts, word_sketches
from skytally.operators.ranking import top
from skytally.plans import words as queries
from tests.support import (
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
)

EDGE_CASE_TEXT = strategies.text(" \t\f\v\xa0 aA'\\é🌊", max_size=12)


def tokenize(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def apply(spark, column_fn, texts):
    result_df = make_lines_df(spark, texts).select(
        "line_no", column_fn(F.col("line_text"))
    )
    return [value for _, value in sorted(result_df.collect())]


def generate_zipf_lines(n_lines, seed=1):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.15))}" for _ in range(20))
        for _ in range(n_lines)
    ]


def test_tokenizers_differ_on_padding_tabs_and_empty_lines(spark):
    lines = ["", " a  b ", "a\tb\fc", "a\vb\xa0c", "Sea sea."]
    assert apply(spark, whitespace_words, lines) == [
        [],
        ["a", "b"],
        ["a", "b", "c"],
        ["a\vb\xa0c"],
        ["Sea", "sea."],
    ]
    assert apply(spark, single_space_words, lines) == [
        line.split(" ") for line in lines
    ]


def test_documents_are_split_into_lines_like_text_files(spark):
    texts = [None, "", "\n", "a\r\nb\rc\n", "a\n\n", "a b\x85"]
    assert apply(spark, lines_of, texts) == [
        None,
        None,
        [""],
        ["a", "b", "c"],
        ["a", ""],
        ["a b\x85"],
    ]


def test_normalization_preserves_inner_punctuation_and_combining_marks(spark):
    words = [
        "«It's»,",
        "--",
        "CAFÉ!",
        "(𝕍e-2)",
        "İI",
        "a\x85b\x85",
        "a" + "." * 50_000 + "b",
    ]
    expected = ["it's", "", "café", "𝕍e-2", "i\u0307i", "a\x85b", words[-1]]
    assert apply(spark, folded, words) == expected


@examples(max_examples=8, deadline=None, database=None)
@given(strategies.lists(EDGE_CASE_TEXT, min_size=20, max_size=60))
def test_counts_match_python_reference_for_both_tokenizers(spark, lines):
    whitespace_counts = Counter(word for line in lines for word in tokenize(line))
    space_counts = Counter(word for line in lines for word in line.split(" "))
    counts_df = word_counts.count_under_both_tokenizers(make_lines_df(spark, lines))
    assert collect_sorted_rows(counts_df) == sorted(
        (word, whitespace_counts[word], space_counts[word])
        for word in whitespace_counts | space_counts
    )


def test_document_frequency_counts_each_word_once_per_row(spark):
    lines_df = make_lines_df(spark, ["a a b", "a", " ", None])
    counts_df = word_counts.count_term_and_document_frequency(lines_df, [], "line_text")
    assert collect_sorted_rows(counts_df) == [("a", 3, 2), ("b", 1, 1)]


def test_control_totals_include_files_without_words(spark):
    rows = [(1, "é é b"), (1, " \t"), (1, "c"), (2, "")]
    totals_df = word_counts.control_totals(
        table(spark, rows, "file INT, line_text STRING"), "file"
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 3, 1, 13, 4, 3, 2),
        (2, 1, 1, 1, 0, 0, 0),
    ]


def test_ties_are_broken_by_utf8_bytes_not_utf16_code_units(spark):
    counts_df = word_counts.count_words(make_lines_df(spark, ["🌊 ｖ a Z the the"]))
    ranked_rows = word_counts.top_words(counts_df, 4).collect()
    assert [tuple(row) for row in ranked_rows] == [
        (1, "the", 2),
        (2, "Z", 1),
        (3, "a", 1),
        (4, "ｖ", 1),
    ]


@pytest.mark.parametrize("spark_limits_up_to", [1000, 2])
def test_top_n_handles_skewed_groups(spark, spark_limits_up_to):
    rows = [(None if value % 50 else "rare", value) for value in range(600)]
    conf = {"spark.sql.optimizer.windowGroupLimitThreshold": spark_limits_up_to}
    with settings(spark, conf):
        ranked_rows = collect_sorted_rows(
            top(table(spark, rows, "g STRING, v INT"), [F.desc("v")], 3, ["g"])
        )
    assert {(group, value) for group, value, rank in ranked_rows if rank == 3} == {
        (None, 597),
        ("rare", 450),
    }
    assert len(ranked_rows) == 6


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data):
    plan = get_physical_plan(queries.top_words_per_file(spark, small_data))
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)


def test_normalization_runs_after_word_aggregation(spark, small_data):
    plan = get_physical_plan(queries.folded_word_count(spark, small_data))
    assert plan.count("regexp_extract") == 1
    assert plan.index("regexp_extract") < plan.rindex("HashAggregate")


def test_ranks_are_consecutive_across_range_partitions(spark):
    lines = generate_zipf_lines(200)
    sorted_counts = sorted(
        Counter(" ".join(lines).split()).items(), key=lambda item: (-item[1], item[0])
    )
    running_totals = accumulate(n for _, n in sorted_counts)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        counts_df = word_counts.count_words(make_lines_df(spark, lines))
        ranked_rows = collect_sorted_rows(word_counts.rank_coverage(counts_df))
    assert ranked_rows == sorted(
        (word, n, rank, running_total, running_total / 4000)
        for rank, ((word, n), running_total) in enumerate(
            zip(sorted_counts, running_totals), start=1
        )
    )


def test_frequent_words_meet_error_bounds_when_vocabulary_exceeds_sketch_capacity(
    spark,
):
    lines = generate_zipf_lines(15_000)
    exact_counts = Counter(" ".join(lines).split())
    total = exact_counts.total()
    assert len(exact_counts) > 40_000
    estimates = collect_sorted_rows(
        word_sketches.frequent_words(make_lines_df(spark, lines))
    )
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in estimates
    }
    for word, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 5000


def test_frequent_words_approx_matches_exact_corpus_counts(spark, small_data):
    exact_counts = dict(
        zip(
            *run_sql(queries.WORD_COUNT_TO_TAB_FILES_SQL, small_data)
            .to_pydict()
            .values()
        )
    )
    estimates = {
        word: n
        for word, n, _ in collect_sorted_rows(
            queries.frequent_words_approx(spark, small_data)
        )
    }
    frequent_counts = {
        word: n
        for word, n in exact_counts.items()
        if n >= sum(exact_counts.values()) / 1000
    }
    assert frequent_counts.items() <= estimates.items()


def test_frequent_words_is_empty_for_blank_text(spark):
    assert (
        collect_sorted_rows(
            word_sketches.frequent_words(make_lines_df(spark, ["", " "]))
        )
        == []
    )


def test_vocabulary_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    lines_by_day = {
        date(2024, 1, 1): [" "],
        date(2024, 1, 2): generate_zipf_lines(6000),
        date(2024, 1, 5): generate_zipf_lines(6000, seed=2),
    }
    rows = [(day, line) for day, lines in lines_by_day.items() for line in lines]

    def estimate_growth(rows, n_partitions):
        lines_df = table(spark, rows, "day DATE, line_text STRING", n_partitions)
        return collect_sorted_rows(word_sketches.vocabulary_growth(lines_df, "day"))

    estimates = estimate_growth(rows, 3)
    vocabulary = set()
    assert [row[0] for row in estimates] == list(lines_by_day)
    for day, n_words, daily_distinct, cumulative_distinct in estimates:
        words = " ".join(lines_by_day[day]).split()
        vocabulary.update(words)
        assert n_words == len(words)
        assert daily_distinct == pytest.approx(len(set(words)), rel=0.05)
        assert cumulative_distinct == pytest.approx(len(vocabulary), rel=0.05)
    reordered_estimates = estimate_growth(rows[::-1] + rows[:500], 5)
    assert [row[2:] for row in reordered_estimates] == [row[2:] for row in estimates]


def test_final_vocabulary_estimate_approximates_exact_size(spark, small_data):
    exact_counts = run_sql(queries.WORD_COUNT_TO_TAB_FILES_SQL, small_data)[
        "n"
    ].to_pylist()
    daily_estimates = collect_sorted_rows(
        queries.vocabulary_growth_approx(spark, small_data)
    )
    assert sum(n_words for _, n_words, _, _ in daily_estimates) == sum(exact_counts)
    assert daily_estimates[-1][-1] == pytest.approx(len(exact_counts), rel=0.05)
