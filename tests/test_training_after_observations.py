"""Tests that random forests train and score in a session that has already used an Observation."""

import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from skytally.plans import streams, training
from skytally.sources.tables import FEATURE_KEYS, table_path
from tests.support import collect_sorted_rows, table

N_OBJECTS = 300
N_REQUESTS = 60

# (query, expected row count, SQL predicate that every row must satisfy)
CASES = [
    (
        training.model_selection_run,
        2 * N_OBJECTS,
        "prediction = type AND test_auc > 0.999",
    ),
    (
        training.model_reports_after_restart,
        2,
        "auc > 0.999 AND reused = (model_id = 'dt')",
    ),
    (
        training.train_save_and_score,
        N_REQUESTS,
        "(prediction = 'star') = (request_id % 3 = 0)",
    ),
    (
        training.classify_with_reloaded_models,
        2 * N_OBJECTS,
        "prediction = type AND same_as_fitted",
    ),
    (training.retrained_forest_vs_deployed, 2, "auc > 0.999"),
    (
        training.forest_train_and_evaluate,
        N_OBJECTS,
        "prediction = type AND test_auc > 0.999",
    ),
    (training.grid_search_scores, 8, "validation_auc > 0.999"),
    (
        training.cross_validated_predictions,
        N_OBJECTS,
        "(star_share > 0.5) = (type = 'star')",
    ),
    (training.learning_curve, 4, "train_auc > 0.999 AND test_auc > 0.999"),
    (
        training.backward_feature_elimination,
        sum(range(3, 11)),
        "validation_auc > 0.999",
    ),
    (
        streams.score_stream_with_retraining,
        N_REQUESTS,
        "(prediction = 'star') = (request_id % 3 = 0)",
    ),
]


def get_class_label(row_id):
    return "galaxy" if row_id % 3 else "star"


def make_features(row_id):
    """Build features that each separate the classes: 0 or 1 for a galaxy, 10 or 11 for a star."""
    class_offset = 10.0 if get_class_label(row_id) == "star" else 0.0
    return {
        key: class_offset + (row_id + index) % 2
        for index, key in enumerate(FEATURE_KEYS)
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # The objects, requests and deployed decision stump are synthetic.
    tables = {
        "sky_objects": [
            (
                object_id,
                *make_features(object_id).values(),
                get_class_label(object_id),
                "N01",
            )
            for object_id in range(N_OBJECTS)
        ],
        "score_requests": [
            (request_id, "caller", None, json.dumps(make_features(request_id)))
            for request_id in range(N_REQUESTS)
        ],
        "saved_scales": [
            (key.lower(), index, key, 1.0) for index, key in enumerate(FEATURE_KEYS)
        ],
        "saved_nodes": [
            ("rf", 0, 0, 0, 5.0, 1, 2, 2.0, 1.0),
            ("rf", 0, 1, -1, 0.0, -1, -1, 2.0, 0.0),
            ("rf", 0, 2, -1, 0.0, -1, -1, 0.0, 1.0),
        ],
    }
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in tables.items():
        table(spark, rows, name).write.parquet(table_path(tables_dir, name))
    return tables_dir


@pytest.mark.parametrize(
    "query, n_rows, holds", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_forests_score_after_an_observation(spark, data_dir, query, n_rows, holds):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    assert (
        collect_sorted_rows(query(spark, data_dir).selectExpr(holds))
        == [(True,)] * n_rows
    )
