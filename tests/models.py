"""Small deployed models for tests, with predictions that can be verified by hand."""

from skytally.learning.deployed import models_from_tables
from tests.support import table

SCALES = [("a", 0, "A", 2.0), ("b", 1, "b", 1.0)]
# The decision tree predicts star if a > 2. The random forest adds a stump on b and a single-leaf tree.
STUMP_ON_A = [
    (0, 0, 1.0, 7, 3, 5.0, 3.0),
    (7, -1, 0.0, -1, -1, 4.0, 0.0),
    (3, -1, 0.0, -1, -1, 1.0, 3.0),
]
STUMP_ON_B = [
    (0, 1, 0.1, 1, 2, 3.0, 5.0),
    (1, -1, 0.0, -1, -1, 3.0, 1.0),
    (2, -1, 0.0, -1, -1, 0.0, 4.0),
]
NODES = [
    *[("dt", 0, *node) for node in STUMP_ON_A],
    *[("rf", 0, *node) for node in STUMP_ON_A],
    *[("rf", 1, *node) for node in STUMP_ON_B],
    ("rf", 2, 0, -1, 0.0, -1, -1, 1.0, 1.0),
]


def make_small_models(spark, nodes=NODES, **options):
    scales = table(spark, SCALES, "saved_scales")
    return models_from_tables(scales, table(spark, nodes, "saved_nodes"), **options)
