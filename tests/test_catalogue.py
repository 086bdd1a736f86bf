import math
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw, assign_split
from skytally.jobs import catalogue as jobs
from skytally.learning.preparation import Preprocessor
from skytally.operators import feature_stats
from skytally.operators.catalogue import Catalogue, assemble_features
from skytally.operators.catalogue_lines import (
    RAW_COLUMNS,
    decode_catalogue_lines,
    discover_features,
)
from skytally.operators.class_index import ClassIndex
from skytally.plans import catalogue as queries
from skytally.sources.catalogue_files import (
    read_catalogue_files,
    through_catalogue_files,
)
from tests.support import assert_rows_close, collect_sorted_rows, settings, table

OBJECTS_SCHEMA = "object_id BIGINT, x DOUBLE, y DOUBLE, type STRING"


def make_catalogue(spark, rows):
    return Catalogue.of(
        table(
            spark,
            [(object_id, *row) for object_id, row in enumerate(rows)],
            OBJECTS_SCHEMA,
        )
    )


def make_csv_lines_df(spark, *files):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, rows, "sky_csv_lines")


def test_features_are_int_and_double_columns_excluding_key_and_label(spark):
    schema = (
        "object_id INT, a DOUBLE, big BIGINT, f FLOAT, b INT, note STRING, type INT"
    )
    assert Catalogue.of(table(spark, [], schema)).features == ("a", "b")
    with pytest.raises(ValueError, match="no INT or DOUBLE column"):
        Catalogue.of(table(spark, [], "object_id INT, type STRING"))


def test_assemble_features_flags_invalid_values_without_imputing(spark):
    rows = [(0.0, -9999.0, None), (1.0, math.nan, "star"), (-math.inf, None, "star")]
    assert collect_sorted_rows(assemble_features(make_catalogue(spark, rows))) == [
        (0, [0.0, -9999.0], 0, None),
        (1, None, 1, "y"),
        (2, None, 2, "x"),
    ]


def test_decoding_strictly_validates_field_types(spark):
    columns = {"No": "bigint", "camera": "int", "x": "double", "type": "string"}
    # The invalid values are synthetic test data.
    cases = {
        "+007;-1;1E+02; star ": ("ok", None, 7, -1, 100.0, " star "),
        ";;NaN;": ("ok", None, None, None, math.nan, None),
        f"{2**63};1;1;a": ("bad_value", "no"),
        f"1;{2**31};1;a": ("bad_value", "camera"),
        "1;1.0;1;a": ("bad_value", "camera"),
        **{
            f"1;1;{x};a": ("bad_value", "x")
            for x in ("1,5", "1.", ".5", " 1", "1d", "inf", "nan")
        },
        "1;1;1": ("wrong_width", None),
        '1;1;1;"a;b"': ("wrong_width", None),
    }
    decoded_df = decode_catalogue_lines(
        make_csv_lines_df(spark, [";".join(columns), "", *cases]), columns
    )
    assert_rows_close(
        collect_sorted_rows(decoded_df.drop("file_id", "line_no")),
        [
            (line, *expected, *[None] * (6 - len(expected)))
            for line, expected in cases.items()
        ],
    )


def test_load_fails_on_header_mismatch_before_writing(spark, output):
    with pytest.raises(ValueError, match=r"files such as \[2\]"):
        jobs.load_raw_catalogue(
            make_csv_lines_df(spark, [";".join(RAW_COLUMNS)], ["a;b"]), output
        )
    assert not Path(output).exists()


def test_schema_inference_picks_narrowest_types_per_file(spark):
    header = "catalog_no;a;b;c;d"
    # The non-numeric value and the truncated line are synthetic test data.
    lines = [header, f"1;{2**31 - 1};{2**31};{2**63};1", "2;;1;NaN;n/a", "too;short"]
    inferred_df = discover_features(make_csv_lines_df(spark, lines, [header]), width=5)
    assert [row[2:] for row in collect_sorted_rows(inferred_df)] == [
        ("catalog_no", "int", False),
        ("a", "int", True),
        ("b", "bigint", False),
        ("c", "double", True),
        ("d", "string", False),
        *[(name, "string", False) for name in header.split(";")],
    ]


def test_catalogue_round_trip_preserves_whitespace_nulls_and_infinities(spark):
    rows = [
        (1e-7, math.inf, "galaxy "),
        (None, math.nan, 'star\n;"b'),
        (-0.1, -math.inf, None),
    ]
    original = make_catalogue(spark, rows)
    with through_catalogue_files(original) as reloaded:
        assert reloaded.features == ("x", "y")
        assert_rows_close(
            collect_sorted_rows(reloaded.rows), collect_sorted_rows(original.rows)
        )


def test_single_catalogue_file_is_read_into_multiple_partitions(spark):
    ids_df = spark.range(20_000, numPartitions=1)
    objects_df = ids_df.selectExpr("id AS object_id", "id / 7 AS x", "'star' AS type")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        with through_catalogue_files(Catalogue.of(objects_df)) as reloaded:
            partition_counts = collect_sorted_rows(
                reloaded.rows.groupBy(F.spark_partition_id()).count()
            )
    assert len(partition_counts) >= 5 and sum(n for _, n in partition_counts) == 20_000


@pytest.mark.parametrize("schema", [None, OBJECTS_SCHEMA])
def test_header_mismatch_error_includes_file_name(spark, tmp_path, schema):
    (tmp_path / "a.csv").write_text("object_id;x;y;type\n" + "1;1.5;2.5;star\n" * 2)
    (tmp_path / "swapped.csv").write_text("object_id;y;x;type\n2;2.5;1.5;star\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="swapped.csv"):
        read_catalogue_files(spark, str(tmp_path), schema=schema).rows.collect()


def test_duplicate_rows_get_same_generated_object_id(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;type\n1.5;star\n2.5;star\n1.5;star\n")
    catalogue = read_catalogue_files(spark, str(tmp_path))
    assert catalogue.features == ("x",)
    assert catalogue.rows.select("object_id").distinct().count() == 2


def test_logs_column_excluded_due_to_non_numeric_value(spark, tmp_path, caplog):
    # The non-numeric value is synthetic test data.
    (tmp_path / "a.csv").write_text("x;y;type\n1.5;2;star\n2.5;n/a;star\n")
    assert read_catalogue_files(spark, str(tmp_path)).features == ("x",)
    assert "{'y': 'string'}" in caplog.text


def test_random_split_depends_only_on_key_and_seed(spark):
    def collect_assignments(keys_df, seed):
        split_col = assign_split(
            random_draw(F.col("id"), seed), {"train": 7, "test": 3}
        )
        return dict(keys_df.select("id", split_col).collect())

    baseline = collect_assignments(spark.range(5000, numPartitions=1), seed=123)
    expanded = collect_assignments(
        spark.range(9000, numPartitions=7).selectExpr("int(id) AS id"), seed=123
    )
    assert baseline.items() <= expanded.items()
    assert baseline != collect_assignments(spark.range(5000), seed=124)
    with pytest.raises(ValueError, match="positive"):
        assign_split(F.lit(0.5), {"train": 1, "test": 0})


def test_seeded_split_preserves_ratio_in_every_class(spark, medium_data):
    split_pdf = queries.seeded_split(spark, medium_data).toPandas()
    assert split_pdf.object_id.is_unique
    lower_half = split_pdf[split_pdf.object_id < split_pdf.object_id.median()]
    for subset in [
        split_pdf,
        lower_half,
        *(group for _, group in split_pdf.groupby("type")),
    ]:
        n_test = (subset.split == "test").sum()
        assert abs(n_test - 0.3 * len(subset)) <= 5 * math.sqrt(0.21 * len(subset))


def test_each_split_is_written_to_separate_partition(spark, output):
    jobs.write_random_split(spark.range(200), "id", output, {"a": 1, "b": 1}, seed=5)
    a, b = (
        collect_sorted_rows(spark.read.parquet(f"{output}/split={name}"))
        for name in "ab"
    )
    assert sorted(a + b) == [(i,) for i in range(200)]


def test_class_index_round_trips_and_rejects_unseen_labels(spark, output):
    labels_df = table(
        spark, [(label,) for label in ["🌊", "ｖ", "star", "star", None]], "type STRING"
    )
    index = ClassIndex.fit(labels_df, "type", output)
    assert collect_sorted_rows(index.table) == [
        ("star", 2, 0),
        ("ｖ", 1, 1),
        ("🌊", 1, 2),
    ]
    indexed_df = index.with_index(labels_df.dropna()).select("class_index")
    assert (
        collect_sorted_rows(index.with_name(indexed_df).select("type"))
        == collect_sorted_rows(labels_df)[1:]
    )
    with pytest.raises(PySparkException, match="unseen type: Star"):
        index.with_index(table(spark, [("Star",)], "type STRING")).collect()


def test_class_index_handles_high_cardinality_labels(spark, output):
    labels_df = spark.range(250_000).selectExpr("string(id % 200000) AS type")
    ranked = collect_sorted_rows(
        ClassIndex.fit(labels_df, "type", output).table.select("class_index", "type")
    )
    expected_order = sorted(
        map(str, range(200_000)), key=lambda label: (int(label) >= 50_000, label)
    )
    assert ranked == list(enumerate(expected_order))


def test_scaling_skips_centring_and_zeroes_constant_feature(spark, output):
    rows = [
        (2.0, 0.1, "star"),
        (4.0, 0.1, "star"),
        (6.0, 0.1, "galaxy"),
        (99.0, 5.0, "STAR"),
    ]
    assert_rows_close(
        collect_sorted_rows(
            jobs.prepare_catalogue(make_catalogue(spark, rows), output)
        ),
        [(0, 0, 1.0, 0.0), (1, 0, 2.0, 0.0), (2, 1, 3.0, 0.0)],
    )


@pytest.mark.parametrize(
    ("training", "star_index"), [([], None), ([(3.0, 4.0, "star")], 0)]
)
def test_too_few_training_rows_yield_zeros_and_null_index_for_unseen_classes(
    spark, training, star_index
):
    held_out = make_catalogue(
        spark, [(1.0, 2.0, "star"), (1.0, 2.0, "galaxy"), (1.0, 2.0, None)]
    )
    assert collect_sorted_rows(
        Preprocessor.fit(make_catalogue(spark, training)).table(held_out)
    ) == [
        (0, star_index, 0.0, 0.0),
        (1, None, 0.0, 0.0),
        (2, None, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)] * 3]
)
def test_undefined_correlation_is_null(spark, rows):
    catalogue = make_catalogue(
        spark, [(*row, None) for row in [*rows, (-9999.0, 5.0), (None, 7.0)]]
    )
    assert collect_sorted_rows(feature_stats.correlations(catalogue)) == [
        ("x", "y", len(rows), None)
    ]


def test_constant_feature_has_zero_variance_despite_rounding_in_partial_means(spark):
    constant_exprs = [
        f"{value}D AS c{i}" for i, value in enumerate((0.1, 0.7, 1.9, 19.867))
    ]
    objects_df = spark.range(0, 343, numPartitions=7).selectExpr(
        "id AS object_id",
        "double(id) AS x",
        *constant_exprs,
        "1.0D AS one",
        "'star' AS type",
    )
    catalogue = Catalogue.of(objects_df)
    assert (
        collect_sorted_rows(
            feature_stats.correlations(catalogue).where("correlation IS NOT NULL")
        )
        == []
    )
    profile_df = feature_stats.profile_by_class(catalogue)
    assert collect_sorted_rows(profile_df.where("std_dev <> 0").select("feature")) == [
        ("x",)
    ]
    scaled_df = (
        Preprocessor.fit(catalogue)
        .table(catalogue)
        .drop("object_id", "class_index", "x")
    )
    assert collect_sorted_rows(scaled_df.distinct()) == [(0.0,) * 5]


def test_correlation_is_numerically_stable_with_large_offsets(spark):
    x, noise = np.random.default_rng(3).normal(size=(2, 500))
    x, y = x + 1e7, x + noise - 1e7
    catalogue = make_catalogue(spark, [(a, b, None) for a, b in zip(x, y)])
    ((*_, correlation),) = collect_sorted_rows(feature_stats.correlations(catalogue))
    assert correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7)
