import json
import math
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from skytally.jobs.scoring import PredictionTable, write_predictions
from skytally.learning import diagnostics
from skytally.learning.deployed import load_model
from skytally.operators import requests
from skytally.operators.catalogue import Catalogue
from skytally.plans import deployed as queries
from skytally.sources.tables import read_table
from tests.models import NODES, make_small_models
from tests.support import (
    assert_rows_close,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
    utc,
    read_output_lines,
)

KEYS = {"a": "A", "b": "b"}
OBJECTS_SCHEMA = "object_id BIGINT, a DOUBLE, b DOUBLE, type STRING"

# All request bodies in this module are synthetic, including the malformed ones.
VALID_BODIES = {
    '{"A": 1.5, "b": -2}': (1.5, -2.0),
    '\n{\n  "b": 1e2,\n  "A": 0, "a": "x", "meta": {"A": [null, {"b": "}"}]}\n} ': (
        0.0,
        100.0,
    ),
    '{"A": "first", "A": 3, "b": 16777217}': (3.0, 16777216.0),
    '{"A": 1e-50, "b": 18446744073709551616}': (0.0, 2.0**64),
    '{"A": 1, "b": 2, "__end_of_text__": "x", ":A": null, "note": {"a": 1, "a": 2}}': (
        1.0,
        2.0,
    ),
    r'{"\u0041": 1, "b": 2, "note": "null \" \\"}': (1.0, 2.0),
}
INVALID_BODIES = [
    '{"b": 1}',
    '{"a": 1, "b": 1}',
    *[
        f'{{"A": {value}, "b": 1}}'
        for value in ("null", "NaN", "Infinity", "-Infinity", "1e39")
    ],
    '{"A": 1, "A": null, "b": 1}',
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '{"A": 1, "b": 1',
    '{"A": 1, "b": 1,}',
    '{"A": 1, "b": 1} trailing',
    '{"A": 1, "b": 1}]}',
    '{"A": 1, "b": 1}{"A": 1, "b": 1}',
    '{"A": 1, "b": 1}, {"A": 1, "b": 1}',
    '[{"A": 1, "b": 1}]',
    '{"A": 1, "b": 1},{"__end_of_text__":true}]} junk',
    '{"A": 1, "b": 1, null: 1}',
    '{"A": 1, "b": 1, "cut": "' + r"\"" * 200_000,
    "{'A': 1, 'b': 1}",
    *[f'{{"A": {value}}}' for value in ('"1.5"', '"NaN"', '""', "true", "[1]", "{}")],
    *[f'{{"A": {value}}}' for value in ('"n:"', '"null"', "nulll", "-null")],
    *[
        f'{{"A": {value}}}'
        for value in ("01", "+1", "1.", "nan", "+Infinity", "+INF", "-INF")
    ],
]


@pytest.fixture(scope="module")
def models(spark):
    return make_small_models(spark)


def make_requests_df(spark, bodies):
    return table(spark, enumerate(bodies), "request_id BIGINT, body STRING")


def test_requests_are_validated_strictly(spark):
    bodies = [*VALID_BODIES, *INVALID_BODIES, *MALFORMED_BODIES]
    decoded_rows = collect_sorted_rows(
        requests.decode_requests(make_requests_df(spark, bodies), KEYS)
    )
    assert {bodies[request_id]: tuple(rest) for request_id, *rest in decoded_rows} == {
        **{body: ("valid", *values) for body, values in VALID_BODIES.items()},
        **dict.fromkeys(INVALID_BODIES, ("invalid_feature", None, 1.0)),
        **dict.fromkeys(MALFORMED_BODIES, ("malformed", None, None)),
    }


def test_scoring_parses_body_once_without_shuffle(spark, small_data):
    requests_df = read_table(spark, small_data, "score_requests")
    predictions_df = requests.score_requests(requests_df, load_model(spark, small_data))
    plan = get_physical_plan(predictions_df.where("error IS NULL"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_nested_duplicate_key_invalidates_only_its_field(spark):
    timestamp = utc(2024, 1, 1)
    requests_df = table(
        spark,
        [(1, "k", timestamp, '{"A": {"a": 1, "a": 2}, "b": 1}')],
        "score_requests",
    )
    assert collect_sorted_rows(requests.count_errors_by_caller(requests_df, KEYS)) == [
        ("k", "a", "wrong_type", 1, timestamp)
    ]


def test_errors_are_counted_per_field_after_deduplication(spark):
    early, late = utc(2024, 1, 1), utc(2024, 1, 2)
    rows = [(1, None, early, '{"A": "x"}')] * 3 + [(2, None, late, '{"A": NaN}')]
    rows += [(3, "k", early, '{"A": null, "b": 1}'), (4, "k", late, "[]")]
    rows += [(5, "k", late, '{"A": 1, "b": 1}')]
    assert collect_sorted_rows(
        requests.count_errors_by_caller(table(spark, rows, "score_requests"), KEYS)
    ) == [
        (None, "a", "not_finite", 1, late),
        (None, "a", "wrong_type", 1, early),
        (None, "b", "absent", 2, late),
        ("k", None, "not_an_object", 1, late),
        ("k", "a", "null", 1, early),
    ]


def test_value_at_threshold_goes_left_and_tie_predicts_galaxy(spark, models):
    rows = [(1, 2.0, 0.2), (2, 2.1, 0.1), (3, 2.1, 0.2), (4, -9999.0, 0.0)]
    rows += [(5, 3.0, None), (6, math.inf, 1.0), (7, 1.0, math.nan)]
    predictions_df = models["rf"].classify(
        table(spark, rows, "id INT, a DOUBLE, b DOUBLE")
    )
    assert_rows_close(
        collect_sorted_rows(predictions_df.select("id", "star_share", "prediction")),
        [(1, 0.5, "galaxy"), (2, 0.5, "galaxy"), (3, 0.75, "star"), (4, 0.25, "galaxy")]
        + [(row_id, None, None) for row_id in (5, 6, 7)],
    )


def test_scoring_writes_prediction_or_error_and_uses_float32(spark, models, output):
    # As a 32-bit float, 0.1 lies just above the threshold 0.1.
    write_predictions(
        make_requests_df(spark, ['{"A": 3, "b": 0.1}', "{}", "{"]), models["rf"], output
    )
    assert sorted(
        map(json.loads, read_output_lines(output)),
        key=lambda record: record["request_id"],
    ) == [
        {"request_id": 0, "prediction": "star"},
        {"request_id": 1, "error": "invalid_feature"},
        {"request_id": 2, "error": "malformed"},
    ]


def test_rescoring_tracks_changes_and_is_idempotent(spark, models, output):
    requests_df = make_requests_df(
        spark, ['{"A": 3, "b": 0}', '{"A": 3, "b": 1}', '{"A": 0, "b": 0}', "{}"]
    )
    predictions = PredictionTable(spark, output)
    predictions.rescore(requests_df.where("request_id < 2"), models["dt"], revision=1)
    assert predictions.rescore(requests_df.union(requests_df), models["rf"], revision=2)
    predictions.table.compact()
    assert not predictions.rescore(requests_df, models["rf"], revision=2)
    assert collect_sorted_rows(predictions.table.read()) == [
        (0, "galaxy", "star", "changed", 2),
        (1, "star", "star", "kept", 2),
        (2, "galaxy", None, "inserted", 2),
    ]
    predictions.rescore(requests_df.where("request_id = 0"), models["dt"], revision=3)
    assert collect_sorted_rows(predictions.table.read())[:2] == [
        (0, "star", "galaxy", "changed", 3),
        (1, "star", "star", "kept", 2),
    ]


def test_feature_drift_is_empty_without_valid_objects(spark):
    catalogue = Catalogue.of(table(spark, [(1, 1.0, 1.0, "unknown")], OBJECTS_SCHEMA))
    requests_df = table(
        spark, [(1, "k", utc(2024, 1, 1), '{"a": 1, "b": 1}')], "score_requests"
    )
    assert collect_sorted_rows(requests.feature_drift(requests_df, catalogue)) == []


def test_diagnostics_return_zero_count_rows_for_empty_catalogue(spark, models):
    empty_catalogue = Catalogue.of(table(spark, [], OBJECTS_SCHEMA))
    all_models = list(models.values())
    auc_df = diagnostics.compare_auc(empty_catalogue, all_models)
    assert collect_sorted_rows(auc_df) == [("dt", 0, None, None), ("rf", 0, None, None)]
    confusion_df = diagnostics.confusion_matrix(
        empty_catalogue, {"prediction": models["dt"]}
    )
    assert (
        collect_sorted_rows(confusion_df.select("n", "class_share")) == [(0, None)] * 4
    )
    node_counts_df = diagnostics.count_rows_per_node(empty_catalogue, all_models)
    assert collect_sorted_rows(node_counts_df.select("n_galaxy", "n_star")) == [
        (0, 0)
    ] * len(NODES)
    size_curve_df = diagnostics.evaluate_model_sizes(
        empty_catalogue, models["rf"], depths=[1]
    )
    assert collect_sorted_rows(size_curve_df) == [
        (n_trees, 1, 0, 0, None) for n_trees in (1, 2, 3)
    ]


def test_deployed_forest_binned_auc_approximates_exact_auc(spark, medium_data):
    auc_rows = run_sql(queries.SAVED_MODELS_AUC_SQL, medium_data).to_pylist()
    exact_by_model = {row["model_id"]: row for row in auc_rows}
    (binned,) = queries.saved_forest_auc_binned(spark, medium_data).collect()
    assert binned.n_star + binned.n_galaxy == exact_by_model["rf"]["n"]
    assert binned.n_bins <= 1000
    assert binned.auc_estimate == pytest.approx(
        exact_by_model["rf"]["auc_share"], abs=0.002
    )


def test_invalid_and_oversized_models_are_rejected(spark, small_data):
    with pytest.raises(ValueError, match="no model 'svm'"):
        load_model(spark, small_data, "svm")
    with pytest.raises(ValueError, match="more than 3 nodes"):
        make_small_models(spark, max_nodes=3)
    with pytest.raises(ValueError, match="child"):
        make_small_models(spark, NODES[:2])
    with pytest.raises(ValueError, match="reached twice"):
        make_small_models(spark, [("dt", 0, 0, 0, 1.0, 0, 0, 1.0, 1.0)])


def test_model_unpickles_without_package_installed(models, tmp_path):
    script = "import pickle, sys; sys.modules['skytally'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(models["rf"].trees)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
