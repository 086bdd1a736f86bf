"""Test AUCs, quantiles, splits and trees against brute-force reference implementations."""

import math

import numpy as np
import pytest

from skytally.learning.exact_tree import grow_tree
from skytally.operators import feature_stats, roc
from skytally.operators.best_splits import best_split_per_feature
from skytally.operators.catalogue import Catalogue
from skytally.operators.order_statistics import approximate_edges, exact_quantiles
from skytally.plans import catalogue as queries
from skytally.plans.sql_parts import FEATURES, USABLE_OBJECTS
from tests.support import (
    assert_rows_close,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    table,
)

SCORES_SCHEMA = "score DOUBLE, positive BOOLEAN"


def make_edge_case_columns(n=700):
    rng = np.random.default_rng(11)
    is_star = rng.random(n) < 0.4
    continuous = rng.normal(size=n) + is_star
    columns = {
        "smooth": continuous,
        "twin": continuous,
        "heaped": np.where(
            rng.random(n) < 0.4, 0.05, rng.normal(size=n).round(1) - is_star
        ),
        "zeros": rng.choice([-0.0, 0.0, 1.0, -9999.0], n),
        "constant": np.full(n, 7.0),
        "extreme": rng.choice([-1e308, 5e-324, np.finfo(float).max], n),
    }
    return columns, is_star


def make_catalogue(spark, columns, is_star):
    rows = [
        (object_id, *values, "star" if star else "galaxy")
        for object_id, (star, *values) in enumerate(zip(is_star, *columns.values()))
    ]
    invalid_rows = [
        (-1, *[math.nan] * len(columns), "star"),
        (-2, *[0.5] * len(columns), None),
    ]
    feature_ddl = ", ".join(f"{name} DOUBLE" for name in columns)
    return Catalogue.of(
        table(
            spark, rows + invalid_rows, f"object_id BIGINT, {feature_ddl}, type STRING"
        )
    )


def compute_split_gain(left_mask, is_star):
    def gini_impurity(labels):
        return 2 * labels.mean() * (1 - labels.mean())

    left = is_star[left_mask]
    right = is_star[~left_mask]
    child_impurity = (
        len(left) * gini_impurity(left) + len(right) * gini_impurity(right)
    ) / len(is_star)
    return gini_impurity(is_star) - child_impurity


def find_best_split(candidates, columns, is_star):
    """Return the first (feature, threshold, gain) within 1e-12 of the maximum gain, or None."""
    splits = [
        (name, threshold, compute_split_gain(columns[name] <= threshold, is_star))
        for name, threshold in candidates
        if columns[name].min() <= threshold < columns[name].max()
    ]
    max_gain = max((gain for *_, gain in splits), default=None)
    return next((split for split in splits if split[2] >= max_gain - 1e-12), None)


def count_by_class(is_star):
    return int((~is_star).sum()), int(is_star.sum())


def brute_force_tree(columns, is_star):
    quantile_indices = [math.ceil(k * len(is_star) / 32) - 1 for k in range(1, 32)]
    candidates = [
        (name, edge)
        for name in columns
        for edge in np.sort(columns[name])[quantile_indices]
    ]

    def build_subtree(node_no, depth, node_mask):
        node_columns = {name: values[node_mask] for name, values in columns.items()}
        best_split = (
            find_best_split(candidates, node_columns, is_star[node_mask])
            if depth < 5
            else None
        )
        if best_split is None or best_split[2] <= 1e-12:
            return [(node_no, depth, None, None, *count_by_class(is_star[node_mask]))]
        name, threshold, _ = best_split
        left_mask = columns[name] <= threshold
        return [
            (node_no, depth, name, threshold, *count_by_class(is_star[node_mask])),
            *build_subtree(2 * node_no, depth + 1, node_mask & left_mask),
            *build_subtree(2 * node_no + 1, depth + 1, node_mask & ~left_mask),
        ]

    return build_subtree(1, 0, np.full(len(is_star), True))


@pytest.fixture(scope="module")
def sky(medium_data):
    usable_pdf = run_sql(USABLE_OBJECTS, medium_data).to_pandas()
    return {name: usable_pdf[name].to_numpy() for name in FEATURES}, (
        usable_pdf.type == "star"
    ).to_numpy()


def test_feature_auc_matches_pairwise_auc(spark):
    columns, is_star = make_edge_case_columns()
    auc_df = feature_stats.single_feature_auc(make_catalogue(spark, columns, is_star))
    assert_rows_close(
        collect_sorted_rows(auc_df.select("feature", "auc")),
        [(name, pairwise_auc(values, is_star)) for name, values in columns.items()],
    )


def test_exact_quantiles_match_order_statistics(spark):
    columns, is_star = make_edge_case_columns()
    usable = make_catalogue(spark, columns, is_star).usable()
    assert exact_quantiles(usable, 2100, [1, 105, 700, 2100]) == {
        name: np.sort(values)[[0, 34, 233, 699]].tolist()
        for name, values in columns.items()
    }


def test_best_split_matches_exhaustive_search(spark):
    columns, is_star = make_edge_case_columns()
    expected = []
    for name, values in columns.items():
        if best_split := find_best_split(
            [(name, value) for value in np.unique(values)], columns, is_star
        ):
            left_mask = values <= best_split[1]
            expected.append(
                (
                    *best_split,
                    *count_by_class(is_star[left_mask]),
                    *count_by_class(is_star[~left_mask]),
                )
            )
    splits_df = best_split_per_feature(make_catalogue(spark, columns, is_star))
    assert_rows_close(collect_sorted_rows(splits_df), expected)


def test_best_split_breaks_zero_gain_ties_by_smallest_threshold(spark):
    columns = {"x": np.repeat(np.arange(100.0), 2)}
    is_star = np.tile([True, False], 100)
    splits_df = best_split_per_feature(make_catalogue(spark, columns, is_star))
    assert_rows_close(collect_sorted_rows(splits_df), [("x", 0.0, 0.0, 1, 1, 99, 99)])


def test_tree_matches_brute_force_on_edge_cases(spark):
    columns, is_star = make_edge_case_columns()
    tree_df = grow_tree(make_catalogue(spark, columns, is_star))
    assert_rows_close(collect_sorted_rows(tree_df), brute_force_tree(columns, is_star))


def test_tree_matches_brute_force_on_catalogue(spark, medium_data, sky):
    tree_df = queries.tree_grow_by_levels(spark, medium_data)
    assert_rows_close(collect_sorted_rows(tree_df), brute_force_tree(*sky))


def test_split_candidates_are_observed_values_near_target_ranks(
    spark, medium_data, sky
):
    columns, is_star = sky
    edges = collect_sorted_rows(queries.split_candidates_approx(spark, medium_data))
    assert len(edges) == 310
    for feature, edge_no, edge, n in edges:
        min_rank = (columns[feature] < edge).sum() + 1
        max_rank = (columns[feature] <= edge).sum()
        assert n == len(is_star)
        assert min_rank <= max_rank
        assert min_rank - 1 <= n * edge_no / 32 <= max_rank + 1


def test_bin_edge_rank_error_is_bounded_when_input_exceeds_sketch_capacity(spark):
    n = 1_000_003
    permuted_df = spark.range(n).selectExpr(
        "id AS object_id", f"double(id * 7919 % {n}) AS x", "'' AS type"
    )
    for _, edge_no, edge, _ in collect_sorted_rows(
        approximate_edges(Catalogue.of(permuted_df), 32)
    ):
        assert abs(edge + 1 - n * edge_no / 32) <= n / 1000


@pytest.mark.parametrize(
    "report",
    [
        best_split_per_feature,
        grow_tree,
        lambda catalogue: approximate_edges(catalogue.usable(), 32),
    ],
)
def test_result_is_empty_without_usable_rows(spark, report):
    assert collect_sorted_rows(report(make_catalogue(spark, {"x": []}, []))) == []


def test_feature_auc_is_null_without_usable_rows(spark):
    auc_df = feature_stats.single_feature_auc(make_catalogue(spark, {"x": []}, []))
    assert collect_sorted_rows(auc_df) == [("x", 0, 0, None)]


def test_auc_rounds_scores_to_nine_decimals_and_is_null_for_missing_class(spark):
    rows = [
        ("a", 0.1, False),
        ("a", 0.4 + 1e-12, False),
        ("a", 0.4, True),
        ("a", 0.8, True),
    ]
    scored_df = table(
        spark, [*rows, (None, 0.5, True)], f"part STRING, {SCORES_SCHEMA}"
    )
    assert collect_sorted_rows(roc.roc_auc(scored_df, ["part"])) == [
        (None, 1, 0, None),
        ("a", 2, 2, 0.875),
    ]
    assert collect_sorted_rows(roc.roc_auc(table(spark, [], SCORES_SCHEMA))) == [
        (0, 0, None)
    ]


def test_auc_does_not_overflow_when_pair_count_exceeds_64_bits(spark):
    large_count = 10**12
    schema = "bucket INT, value INT, n_positive BIGINT, n_negative BIGINT"
    counts_df = table(
        spark,
        [(0, 1, large_count, 3 * large_count), (1, 2, 3 * large_count, large_count)],
        schema,
    )
    assert roc.auc_from_counts(counts_df).first().auc == pytest.approx(0.75)


def test_binned_auc_approximates_exact_auc_for_skewed_scores(spark):
    rng = np.random.default_rng(5)
    is_positive = rng.random(3000) < 0.3
    scores = (rng.random(3000) * np.where(is_positive, 1, 0.8)) ** 3
    estimate = roc.binned_auc(
        table(spark, zip(scores, is_positive), SCORES_SCHEMA), max_bins=100
    ).first()
    assert estimate.n_bins <= 100
    assert estimate.auc == pytest.approx(pairwise_auc(scores, is_positive), abs=0.002)


def test_roc_curve_treats_score_at_threshold_as_positive(spark):
    scored_df = table(
        spark, [(0.0, False), (0.5 - 1e-12, True), (0.6, False)], SCORES_SCHEMA
    )
    assert_rows_close(
        collect_sorted_rows(roc.roc_curve(scored_df, steps=2)),
        [
            (0, 1, 2, 1.0, 1.0, 1 / 3),
            (1, 1, 1, 1.0, 0.5, 0.5),
            (2, 0, 0, 0.0, 0.0, None),
        ],
    )
