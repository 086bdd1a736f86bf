"""Check queries on a tiny dataset against expected results computed by hand or in plain Python."""

import hashlib
import json
import math
import statistics
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from skytally.jobs.promotion import prune_tree
from skytally.learning.deployed import load_model
from skytally.learning.pruning import prune
from skytally.operators.catalogue import Catalogue
from skytally.operators.catalogue_lines import RAW_COLUMNS
from skytally.operators.layout import create_small_dataframe
from skytally.plans import named_queries
from skytally.sources.tables import FEATURE_KEYS, SCHEMAS, read_table, table_path
from tests.models import NODES
from tests.support import assert_rows_close, pairwise_auc, collect_sorted_rows, utc

FEATURES = [key.lower() for key in FEATURE_KEYS]
FIVE = utc(2024, 1, 1, 5)
SIX = utc(2024, 3, 9, 6, 59)

# Each row holds the first two features, the class label and the field. The decision tree predicts
# star if the first feature exceeds 2; the forest's second tree does so if the second exceeds 0.2.
VALID_OBJECTS = [
    (0.0, 0.0, "galaxy", "north"),
    (2.0, 0.0, "galaxy", "north"),
    (0.0, 1.0, "star", "north"),
    (3.0, 0.0, "galaxy", "north"),
    (3.0, 1.0, "star", None),
    (4.0, 1.0, "star", None),
]
INVALID_OBJECTS = [(math.nan, -9999.0, "star", "north"), (None, 1.0, "Star", "south")]
IS_STAR = [label == "star" for _, _, label, _ in VALID_OBJECTS]
TREE_STAR_PROBABILITIES = [0, 0, 0, 0.75, 0.75, 0.75]
FOREST_STAR_PROBABILITIES = [0.25, 0.25, 0.5, 0.5, 0.75, 0.75]


def make_request_body(first_feature, second_feature):
    """Build a synthetic JSON request body from the first two features, setting the rest to 1."""
    return json.dumps(
        dict(zip(FEATURE_KEYS, [first_feature, second_feature, *[1] * 8]))
    )


# All rows are synthetic, including the malformed ones.
TABLES = {
    "saved_scales": [(key.lower(), n, key, 2.0) for n, key in enumerate(FEATURE_KEYS)],
    "saved_nodes": NODES,
    "sky_objects": [
        (n, a, b, *[1.0] * 8, *rest)
        for n, (a, b, *rest) in enumerate(VALID_OBJECTS + INVALID_OBJECTS)
    ],
    "sky_csv_lines": [
        (1, 1, ";".join(RAW_COLUMNS)),
        (1, 2, "71;1;3;1;" + "1;" * 8 + "galaxy"),
        (1, 3, "72;1;;1;" + "1;" * 8 + "star"),
        (1, 4, "73;1;3"),
    ],
    "score_requests": [
        *[(1, "k", FIVE, make_request_body(5, 1))] * 2,
        (2, "k", SIX, make_request_body(-1, 0)),
        (3, None, SIX, make_request_body(4, 0)),
        (4, "k", SIX, "{"),
    ],
    "text_lines": [
        (1, 1, "  Sea\tsea,\fSea ", FIVE),
        (1, 2, " ", FIVE),
        (2, 1, "«ÉTÉ» it's\va -- SEA", SIX),
    ],
    "incidents": [
        (n, time, area, None, None, SIX)
        for n, (time, area) in enumerate(
            [(SIX, {"district": 1})] * 2
            + [(FIVE, {"district": 1}), (None, {"district": 1})]
            + [(FIVE, None), (FIVE, {"beat": "A"})]
        )
    ],
    "tab_lines": [(1, 1, "a\t" + "9" * 10), (1, 2, "b\t" + "9" * 11)],
    "tuple_lines": [(1, f"('a', {'9' * 12})"), (2, f"('b', {'9' * 13})")],
}


def keyed_split(object_id):
    hash_fraction = (
        int(hashlib.md5(f"12345:{object_id}".encode()).hexdigest()[:8], 16) / 2**32
    )
    return object_id, (
        "fit"
        if hash_fraction < 0.64
        else "validation" if hash_fraction < 0.8 else "test"
    )


def expected_feature_profile(label, feature_index):
    class_rows = [
        row
        for row in TABLES["sky_objects"]
        if row[11] == label.replace("other", "Star")
    ]
    values = [row[feature_index + 1] for row in class_rows]
    finite = [value for value in values if value is not None and math.isfinite(value)]
    invalid_counts = values.count(None), len(values) - values.count(None) - len(finite)
    std_dev = statistics.stdev(finite) if len(finite) > 1 else None
    min_max_mean = (
        (min(finite), max(finite), statistics.mean(finite)) if finite else (None,) * 3
    )
    return (
        label,
        FEATURES[feature_index],
        *invalid_counts,
        len(finite),
        finite.count(-9999),
        *min_max_mean,
        std_dev,
    )


def expected_confusion_matrix():
    def to_label(probability):
        return "star" if probability > 0.5 else "galaxy"

    counts = Counter(
        zip(
            *(
                map(to_label, probabilities)
                for probabilities in (
                    IS_STAR,
                    TREE_STAR_PROBABILITIES,
                    FOREST_STAR_PROBABILITIES,
                )
            )
        )
    )
    return [
        (*key, counts[key], counts[key] / 3)
        for key in product(("galaxy", "star"), repeat=3)
    ]


FIRST_STUMP = [(0, 0, False, 3, 3), (7, 1, True, 2, 1), (3, 1, True, 1, 2)]
EXPECTED = {
    "line_tokens": [
        *[(1, 1, n, word) for n, word in enumerate(["Sea", "sea,", "Sea"], start=1)],
        *[
            (2, 1, n, word)
            for n, word in enumerate(["«ÉTÉ»", "it's\va", "--", "SEA"], start=1)
        ],
    ],
    "folded_word_count": [
        ("sea", 4, 3, "Sea"),
        ("été", 1, 1, "«ÉTÉ»"),
        ("it's\va", 1, 1, "it's\va"),
    ],
    "top_words_per_file": [
        (1, 1, "Sea", 2, 2 / 3),
        (1, 2, "sea,", 1, 1 / 3),
        *[
            (2, n, word, 1, 0.25)
            for n, word in enumerate(["--", "SEA", "it's\va", "«ÉTÉ»"], 1)
        ],
    ],
    "keyed_split": [keyed_split(object_id) for object_id in range(8)],
    "feature_profile_by_class": [
        expected_feature_profile(*pair)
        for pair in product(("galaxy", "star", "other"), range(10))
    ],
    "hour_histogram_by_district": [
        (1, 6, 2, 0.5, 1),
        (1, None, 1, 0.25, 2),
        (1, 5, 1, 0.25, 3),
        (None, 5, 2, 1.0, 1),
    ],
    "saved_models_auc": [
        ("dt", 6, 6 / 9, 6 / 9),
        ("rf", 6, *[pairwise_auc(FOREST_STAR_PROBABILITIES, IS_STAR)] * 2),
    ],
    "saved_models_confusion": expected_confusion_matrix(),
    "saved_forest_auc_by_field": [
        ("north", 1, 3, 0.75, 2.5 / 3),
        (None, 2, 0, 1.0, None),
    ],
    "saved_forest_calibration": [
        (5, 2, 0.25, 0.0),
        (10, 2, 0.5, 0.5),
        (15, 2, 0.75, 1.0),
    ],
    "saved_tree_node_traffic": [
        *[(model_id, 0, *node) for model_id in ("dt", "rf") for node in FIRST_STUMP],
        ("rf", 1, 0, 0, False, 3, 3),
        ("rf", 1, 1, 1, True, 3, 0),
        ("rf", 1, 2, 1, True, 0, 3),
        ("rf", 2, 0, 0, True, 3, 3),
    ],
    "forest_size_curve": [
        (n_trees, depth, n_star, n_correct, n_correct / 6)
        for n_trees, n_star, n_correct in [(1, 3, 4), (2, 2, 5), (3, 2, 5)]
        for depth in (3, 5, 10)
    ],
    "classify_raw_catalogue": [
        (1, 2, "ok", 71, "galaxy", 0.75, "star"),
        (1, 3, "ok", 72, "star", None, None),
        (1, 4, "wrong_width", None, None, None, None),
    ],
    "request_outcomes_by_hour": [(6, 3, 0, 2, 1, 1), (5, 1, 1, 0, 0, 2)],
    "request_feature_drift": [
        ("k", FEATURES[0], 0.0, 4.0, 2, 1, 1, 1.0),
        (None, FEATURES[0], 0.0, 4.0, 1, 0, 0, 0.0),
        *[
            (caller, feature, float(feature != "i"), 1.0, n, 0, 0, 0.0)
            for caller, n in [("k", 2), (None, 1)]
            for feature in FEATURES[1:]
        ],
    ],
    # These two queries treat counts longer than 10 and 12 digits, respectively, as malformed.
    "merge_tab_counts": [("a", 10**10 - 1, 1)],
    "tuple_file_decode": [(1, "ok", "a", 10**12 - 1), (2, "malformed", None, None)],
}


@pytest.fixture(scope="module")
def tiny_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in TABLES.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[name]).toArrow(),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_data, name):
    assert_rows_close(
        collect_sorted_rows(named_queries()[name](spark, tiny_data)), EXPECTED[name]
    )


def trace_decision_paths(data_dir, model_id):
    """Return (object, per-tree paths) pairs for objects with finite features, and the model's nodes."""
    scales, nodes, objects = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("saved_scales", "saved_nodes", "sky_objects")
    )
    std_devs = {scale["feature"]: scale["std_dev"] for scale in scales}
    nodes = {
        (n["tree_no"], n["node_no"]): n for n in nodes if n["model_id"] == model_id
    }

    def trace_path(row, tree_no, node_no):
        node = nodes[tree_no, node_no]
        if node["left_no"] < 0:
            return [node]
        feature = FEATURES[node["feature_no"]]
        child_key = (
            "left_no"
            if row[feature] / std_devs[feature] <= node["threshold"]
            else "right_no"
        )
        return [node, *trace_path(row, tree_no, node[child_key])]

    non_null_rows = [row for row in objects if None not in map(row.get, FEATURES)]
    finite_rows = [
        row
        for row in non_null_rows
        if all(math.isfinite(row[name]) for name in FEATURES)
    ]
    roots = [key for key in nodes if key[1] == 0]
    return [
        (row, [trace_path(row, *root) for root in roots]) for row in finite_rows
    ], nodes


def compute_star_fraction(node):
    return node["star_weight"] / (node["galaxy_weight"] + node["star_weight"])


def test_explanations_attribute_each_split_to_its_feature(spark, small_data):
    expected = []
    for row, paths in trace_decision_paths(small_data, "rf")[0]:
        contributions = [0.0] * len(FEATURES)
        for parent, child in (edge for path in paths for edge in zip(path, path[1:])):
            contributions[parent["feature_no"]] += (
                compute_star_fraction(child) - compute_star_fraction(parent)
            ) / len(paths)
        base_value, probability = (
            statistics.mean(compute_star_fraction(path[index]) for path in paths)
            for index in (0, -1)
        )
        prediction = "star" if probability > 0.5 else "galaxy"
        expected.append(
            (row["object_id"], prediction, probability, base_value, *contributions)
        )
    explanations_df = named_queries()["explain_forest_predictions"](spark, small_data)
    assert_rows_close(collect_sorted_rows(explanations_df), expected)


def test_pruning_matches_recursive_reference_and_is_idempotent(
    spark, small_data, output
):
    decision_paths, nodes = trace_decision_paths(small_data, "dt")
    class_counts = Counter(
        (node["node_no"], row["type"])
        for row, (path,) in decision_paths
        for node in path
    )

    def prune_subtree(node_no):
        node = nodes[0, node_no]
        n_galaxy = class_counts[node_no, "galaxy"]
        n_star = class_counts[node_no, "star"]
        errors_before = errors_after = (
            n_galaxy if compute_star_fraction(node) > 0.5 else n_star
        )
        split, descendants = (-1, 0.0, -1, -1), []
        if node["left_no"] >= 0:
            left = prune_subtree(node["left_no"])
            right = prune_subtree(node["right_no"])
            errors_before = left[0][-2] + right[0][-2]
            if left[0][-1] + right[0][-1] < errors_after:
                split = [
                    node[name]
                    for name in ("feature_no", "threshold", "left_no", "right_no")
                ]
                errors_after = left[0][-1] + right[0][-1]
                descendants = left + right
        weights = node["galaxy_weight"], node["star_weight"]
        return [
            (node_no, *split, *weights, n_galaxy + n_star, errors_before, errors_after),
            *descendants,
        ]

    expected = prune_subtree(0)
    assert 1 < len(expected) < len(nodes)
    catalogue = Catalogue.of(read_table(spark, small_data, "sky_objects"))
    assert_rows_close(
        collect_sorted_rows(prune_tree(catalogue, small_data, output)), expected
    )
    assert prune(catalogue, load_model(spark, output, "dt")).count() == len(expected)
