"""Tests that sky catalogue models are accurate on held-out data and report correct metrics."""

import math

import pytest

from skytally.plans import streams
from skytally.plans import training as queries
from skytally.plans.sql_parts import (
    COMPLETE_OBJECTS,
    FEATURES,
    FOREST_RESPONSES,
    USABLE_OBJECTS,
)
from tests.support import pairwise_auc, run_sql


@pytest.fixture(scope="module")
def usable(medium_data):
    return run_sql(USABLE_OBJECTS, medium_data).to_pandas()


@pytest.fixture(scope="module")
def deployed_answers(medium_data):
    return run_sql(FOREST_RESPONSES, medium_data).to_pandas()


@pytest.fixture
def run(spark, medium_data):
    return lambda query: query(spark, medium_data).toArrow().to_pandas()


def assert_sample_fraction(count, total, fraction):
    assert abs(count - fraction * total) <= 5 * math.sqrt(
        total * fraction * (1 - fraction)
    )


def assert_reported_auc_matches(reported_auc, scores, labels):
    assert list(reported_auc.unique()) == [
        pytest.approx(pairwise_auc(scores, labels == "star"))
    ]


def get_holdout_rows(result, usable, test_fraction):
    assert sorted(result.object_id) == sorted(usable.object_id)
    test_rows = result[result.split == "test"]
    assert_sample_fraction(len(test_rows), len(usable), test_fraction)
    return test_rows


def assert_agrees_with_deployed_forest(responses, deployed_responses):
    joined = responses.merge(
        deployed_responses, on="request_id", suffixes=("", "_deployed")
    )
    assert joined.error.equals(joined.error_deployed)
    assert (joined.prediction.isna() == joined.error.notna()).all()
    valid_rows = joined[joined.error.isna()]
    assert (valid_rows.prediction == valid_rows.prediction_deployed).mean() >= 0.85


def test_tree_train_and_evaluate(run, usable):
    result = run(queries.tree_train_and_evaluate)
    test_rows = get_holdout_rows(result, usable, 0.3)
    assert (test_rows.prediction == test_rows.type).mean() >= 0.89
    assert_reported_auc_matches(result.test_auc, test_rows.score, test_rows.type)
    assert result.leaf.nunique() <= 32
    for _, leaf_rows in result.groupby("leaf"):
        train_rows = leaf_rows[leaf_rows.split == "train"]
        n_stars = (train_rows.type == "star").sum()
        assert set(leaf_rows.score) == {n_stars}
        assert set(leaf_rows.prediction) == {
            "star" if n_stars > len(train_rows) / 2 else "galaxy"
        }


def test_forest_train_and_evaluate(run, usable):
    result = run(queries.forest_train_and_evaluate)
    test_rows = get_holdout_rows(result, usable, 0.3)
    assert_reported_auc_matches(result.test_auc, test_rows.star_share, test_rows.type)
    assert result.test_auc.min() >= 0.94
    assert ((result.star_share > 0.5) == (result.prediction == "star")).all()


def test_model_selection_run(run, usable):
    rows_by_family = dict(list(run(queries.model_selection_run).groupby("model_id")))
    test_sets = {
        family: get_holdout_rows(rows, usable, 0.2)
        for family, rows in rows_by_family.items()
    }
    assert set(test_sets["dt"].object_id) == set(test_sets["rf"].object_id)
    for rows in test_sets.values():
        assert (rows.prediction == rows.type).mean() >= 0.88
        assert_reported_auc_matches(rows.test_auc, rows.score, rows.type)


def test_grid_search_scores(run, usable):
    scores = run(queries.grid_search_scores)
    assert len(scores) == 8
    assert set(scores.n_usable) == {len(usable)}
    assert_sample_fraction(scores.n_fit[0], len(usable), 0.64)
    assert_sample_fraction(scores.n_validation[0], len(usable), 0.16)
    for family, min_auc in {"dt": 0.7, "rf": 0.92}.items():
        candidates = scores[scores.model_id == family]
        assert candidates.validation_auc.min() >= min_auc
        assert list(candidates[candidates.chosen].validation_auc) == [
            candidates.validation_auc.max()
        ]


def test_model_reports_after_restart(run, usable):
    reports = run(queries.model_reports_after_restart).set_index("model_id")
    assert reports.reused.to_dict() == {"dt": True, "rf": False}
    assert reports.num_trees.to_dict() == {"dt": 1, "rf": 20}
    assert set(reports.n_usable) == {len(usable)}
    assert reports.n_test.nunique() == 1
    assert reports.auc["dt"] >= 0.77
    assert reports.auc["rf"] >= 0.94


def test_classify_with_reloaded_models(run, medium_data):
    result = run(queries.classify_with_reloaded_models)
    assert result.same_as_fitted.all()
    assert result.model_id.value_counts().to_dict() == dict.fromkeys(
        ["dt", "rf"], len(run_sql(COMPLETE_OBJECTS, medium_data))
    )
    labelled = result[result.type.isin(["galaxy", "star"])]
    assert (labelled.prediction == labelled.type).groupby(
        labelled.model_id
    ).mean().min() >= 0.88


def test_retrained_forest_vs_deployed(run, usable):
    metrics = run(queries.retrained_forest_vs_deployed).set_index("model")
    assert metrics.n["deployed"] == metrics.n["retrained"]
    assert_sample_fraction(metrics.n["deployed"], len(usable), 0.2)
    assert metrics.auc.nunique() == 2
    assert metrics.auc.min() >= 0.94


def test_train_save_and_score(run, deployed_answers):
    responses = run(queries.train_save_and_score)
    assert sorted(responses.request_id) == sorted(deployed_answers.request_id)
    assert_agrees_with_deployed_forest(responses, deployed_answers)


def test_score_stream_with_retraining(run, deployed_answers, medium_data):
    responses = run(streams.score_stream_with_retraining)
    request_ids = run_sql("SELECT request_id FROM score_requests", medium_data)[
        "request_id"
    ]
    assert sorted(responses.request_id) == sorted(request_ids.to_pylist())
    assert set(responses.model_version) == {1, 2}
    assert_agrees_with_deployed_forest(responses, deployed_answers)


def test_fitted_tree_rules_reproduce_node_class_counts(run, usable):
    rules = run(queries.fitted_tree_rules).set_index("node_no")

    def count_correct_in_subtree(node_no, rows):
        rule = rules.loc[node_no]
        n_stars = (rows.type == "star").sum()
        assert (rule.n_galaxy, rule.n_star) == (len(rows) - n_stars, n_stars)
        if rule.feature is None:
            return (rows.type == rule.prediction).sum()
        left_mask = rows[rule.feature] <= rule.threshold
        children = {2 * node_no: rows[left_mask], 2 * node_no + 1: rows[~left_mask]}
        return sum(count_correct_in_subtree(*child) for child in children.items())

    assert count_correct_in_subtree(1, usable) >= 0.89 * len(usable)
    assert rules.index.max() <= 63


def test_forest_feature_importance(run):
    ranking = (
        run(queries.forest_feature_importance).sort_values("rank").set_index("feature")
    )
    assert sorted(ranking.index) == sorted(FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking["rank"]["exprad_u"] <= 2
    assert ranking.importance["dec"] < 0.06


def test_cross_validated_predictions(run, usable):
    result = run(queries.cross_validated_predictions)
    assert sorted(result.object_id) == sorted(usable.object_id)
    assert set(result.fold) == set(range(5))
    assert pairwise_auc(result.star_share, result.type == "star") >= 0.95
    for _, fold_rows in result.groupby("fold"):
        assert_sample_fraction(len(fold_rows), len(usable), 0.2)
        assert_reported_auc_matches(
            fold_rows.fold_auc, fold_rows.star_share, fold_rows.type
        )


def test_learning_curve(run, usable):
    curve = run(queries.learning_curve).set_index("train_percent").sort_index()
    assert list(curve.index) == [10, 25, 50, 100]
    assert set(curve.n_usable) == {len(usable)}
    assert set(curve.n_test) == {len(usable) - curve.n_train[100]}
    assert min(curve.train_auc.min(), curve.test_auc.min()) >= 0.92
    for percent, n_train in curve.n_train.items():
        assert_sample_fraction(n_train, len(usable), 0.8 * percent / 100)


def test_backward_feature_elimination(run):
    report = run(queries.backward_feature_elimination)
    remaining_features = set(FEATURES)
    assert len(report) == 52
    for _, round_rows in report.groupby("round_no"):
        assert set(round_rows.feature) == remaining_features
        assert "exprad_u" in remaining_features
        assert round_rows.importance.sum() == pytest.approx(1)
        assert round_rows.validation_auc.min() >= 0.9
        assert list(round_rows[round_rows.weakest].importance) == [
            round_rows.importance.min()
        ]
        remaining_features -= set(round_rows[round_rows.weakest].feature)
