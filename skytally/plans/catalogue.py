"""Queries that load, preprocess, split and profile the catalogue of sky objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.splits import portable_draw, assign_split
from skytally.jobs import catalogue as jobs
from skytally.learning.exact_tree import grow_tree
from skytally.learning.preparation import Preprocessor
from skytally.operators import best_splits, feature_stats
from skytally.operators.catalogue import Catalogue, assemble_features
from skytally.operators.catalogue_lines import discover_features
from skytally.operators.class_index import ClassIndex
from skytally.operators.layout import repartition_for_parallelism
from skytally.operators.order_statistics import approximate_edges
from skytally.plans.sql_parts import (
    COMPLETE_OBJECTS,
    FEATURES,
    USABLE_OBJECTS,
    USABLE_VALUES,
    auc_sql,
    for_each_feature,
    unpivot_features_sql,
)
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table

_INTEGER = r"'[+-]?\d+'"
_NUMBER = r"'[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN'"
_CELLS = "SELECT *, string_split(line_text, ';') AS cells FROM sky_csv_lines"
_DRAW = "('0x' || md5('{seed}:' || object_id)[:8])::BIGINT / 4294967296"


def csv_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the raw catalogue CSV files into a typed row with a parse status."""
    lines = repartition_for_parallelism(read_table(spark, data_dir, "sky_csv_lines"))
    parsed_df = jobs.load_raw_catalogue(lines, work_folder(spark, "catalogue"))
    return parsed_df.drop("line_text", "bad_column")


_FEATURE_CELLS = ", ".join(
    f'try_cast(good[{position}] AS DOUBLE) AS "{name}"'
    for position, name in enumerate(FEATURES, 3)
)

CSV_CATALOGUE_LOAD_SQL = f"""
    SELECT file_id, line_no, status, try_cast(good[1] AS BIGINT) AS catalog_no,
           try_cast(good[2] AS INT) AS camera, {_FEATURE_CELLS}, nullif(good[13], '') AS type
    FROM (SELECT *, CASE
              WHEN len(cells) <> 13 THEN 'wrong_width'
              WHEN (cells[1] = '' OR regexp_full_match(cells[1], {_INTEGER})
                        AND try_cast(cells[1] AS BIGINT) IS NOT NULL)
               AND (cells[2] = '' OR regexp_full_match(cells[2], {_INTEGER})
                        AND try_cast(cells[2] AS INT) IS NOT NULL)
               AND list_bool_and([c = '' OR regexp_full_match(c, {_NUMBER}) FOR c IN cells[3:12]])
              THEN 'ok' ELSE 'bad_value' END AS status,
              CASE WHEN status = 'ok' THEN cells END AS good
          FROM ({_CELLS}) WHERE line_no > 1 AND line_text <> '')"""


def csv_feature_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each raw file and flag the columns that qualify as features."""
    return discover_features(read_table(spark, data_dir, "sky_csv_lines"))


CSV_FEATURE_DISCOVERY_SQL = f"""
    WITH cells AS (
        SELECT file_id, line_no, generate_subscripts(cells, 1)::INT AS column_no,
               unnest(cells) AS cell
        FROM ({_CELLS}) WHERE len(cells) = 13
    ), types AS (
        SELECT file_id, column_no, CASE
            WHEN bool_and(regexp_full_match(cell, {_INTEGER})
                          AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, {_INTEGER})
                          AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, {_NUMBER})) THEN 'double' END AS fitting
        FROM cells WHERE line_no > 1 AND cell <> '' GROUP BY ALL
    )
    SELECT file_id, column_no, cell AS column_name, coalesce(fitting, 'string') AS inferred_type,
           inferred_type IN ('int', 'double') AND cell NOT IN ('catalog_no', 'type') AS is_feature
    FROM cells LEFT JOIN types USING (file_id, column_no) WHERE line_no = 1"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class label with its row count and an index assigned by descending frequency."""
    objects = read_table(spark, data_dir, "sky_objects")
    return ClassIndex.fit(objects, "type", work_folder(spark, "class-index")).table


LABEL_INDEX_SQL = """
    SELECT type, count(*) AS n,
           (row_number() OVER (ORDER BY count(*) DESC, type) - 1)::INT AS class_index
    FROM sky_objects WHERE type IS NOT NULL GROUP BY type"""


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each object's features into an array, or report its null or non-finite features."""
    return assemble_features(Catalogue.of(read_table(spark, data_dir, "sky_objects")))


FEATURE_ASSEMBLY_SQL = f"""
    SELECT object_id, if(bool_or(bad), NULL, list(value ORDER BY feature_no)) AS features,
           (count(*) FILTER (bad))::INT AS n_bad,
           arg_min(feature, feature_no) FILTER (bad) AS first_bad
    FROM (SELECT *, NOT coalesce(isfinite(value), false) AS bad
          FROM ({unpivot_features_sql("FROM sky_objects")}))
    GROUP BY object_id"""


def _prepared_sql(training_query: str, input_query: str) -> str:
    scaled_columns = for_each_feature(
        "coalesce({f} / nullif((SELECT stddev_samp({f}) FROM training), 0), 0) AS {f}"
    )
    return f"""
    WITH training AS ({training_query}), classes AS (
        SELECT type, (row_number() OVER (ORDER BY count(*) DESC, type) - 1)::INT AS class_index
        FROM training GROUP BY type
    )
    SELECT object_id, class_index, {scaled_columns} FROM ({input_query}) LEFT JOIN classes USING (type)"""


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels and scale features for training, using a saved and reloaded preprocessor."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return jobs.prepare_catalogue(catalogue, work_folder(spark, "preparation"))


SCALED_FEATURES_SQL = _prepared_sql(USABLE_OBJECTS, USABLE_OBJECTS)


def preparation_on_held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform held-out and unlabelled rows with a preprocessor fitted on training rows only."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    is_training = catalogue.is_usable & (
        portable_draw(F.col(catalogue.key), seed=123) < 0.7
    )
    held_out = catalogue.where(catalogue.is_complete & ~is_training)
    return Preprocessor.fit(catalogue.where(is_training)).table(held_out)


PREPARATION_ON_HELD_OUT_ROWS_SQL = _prepared_sql(
    f"{USABLE_OBJECTS} AND {_DRAW.format(seed=123)} < 0.7",
    f"{COMPLETE_OBJECTS} AND object_id NOT IN (SELECT object_id FROM training)",
)


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 70/30 train/test split of the catalogue."""
    objects = read_table(spark, data_dir, "sky_objects")
    split_df = jobs.write_random_split(
        objects, "object_id", work_folder(spark, "split")
    )
    return split_df.select("object_id", "type", "split")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fit, validation and test splits using an engine-independent hash of the object ID."""
    draw = portable_draw(F.col("object_id"), seed=12345)
    split = assign_split(draw, {"fit": 64, "validation": 16, "test": 20})
    return read_table(spark, data_dir, "sky_objects").select(
        "object_id", split.alias("split")
    )


KEYED_SPLIT_SQL = f"""
    SELECT object_id,
           if(draw < 0.64, 'fit', if(draw < 0.8, 'validation', 'test')) AS split
    FROM (SELECT object_id, {_DRAW.format(seed=12345)} AS draw FROM sky_objects)"""


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by class: missing values, failed measurements and summary statistics."""
    return feature_stats.profile_by_class(
        Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    )


FEATURE_PROFILE_BY_CLASS_SQL = f"""
    SELECT if(type IN ('galaxy', 'star'), type, 'other') AS class_name, feature,
           count(*) - count(value) AS n_null, count(value) - count(finite) AS n_not_finite,
           count(finite) AS n_finite, count(*) FILTER (value = -9999) AS n_failed,
           min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
           stddev_samp(finite) AS std_dev
    FROM (SELECT *, if(isfinite(value), value, NULL) AS finite
          FROM ({unpivot_features_sql("FROM sky_objects")}))
    GROUP BY ALL"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return feature_stats.correlations(
        Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    )


FEATURE_CORRELATIONS_SQL = f"""
    WITH measured AS ({unpivot_features_sql(f"{COMPLETE_OBJECTS} AND -9999 NOT IN ({for_each_feature()})")})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM measured a JOIN measured b ON a.id = b.id AND a.feature_no < b.feature_no GROUP BY ALL"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each feature as a univariate star/galaxy classifier."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return catalogue.name_classes(feature_stats.single_feature_auc(catalogue))


FEATURE_AUC_SQL = f"""
    SELECT part AS feature, n_star, n_galaxy, auc
    FROM ({auc_sql(f"SELECT feature AS part, type, value AS score FROM ({USABLE_VALUES})")})"""


def split_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges of 32 quantile bins per feature, used as tree split candidates."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return approximate_edges(catalogue.usable(), n_bins=32)


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact best split threshold per feature, as a baseline for binned tree splits."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return catalogue.name_classes(best_splits.best_split_per_feature(catalogue))


BEST_SPLIT_PER_FEATURE_SQL = f"""
    WITH sides AS (
        SELECT feature, value AS threshold,
               (sum(galaxies) OVER so_far)::BIGINT AS left_galaxy,
               (sum(stars) OVER so_far)::BIGINT AS left_star,
               (sum(galaxies) OVER whole)::BIGINT - left_galaxy AS right_galaxy,
               (sum(stars) OVER whole)::BIGINT - left_star AS right_star,
               left_galaxy + left_star AS n_left, right_galaxy + right_star AS n_right
        FROM (SELECT feature, value, count(*) FILTER (type = 'galaxy') AS galaxies,
                     count(*) FILTER (type = 'star') AS stars FROM ({USABLE_VALUES}) GROUP BY ALL)
        WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
    ), near_best AS (
        SELECT *, 2 * ((left_galaxy + right_galaxy) * (left_star + right_star) / (n_left + n_right)
                       - left_galaxy * left_star / n_left - right_galaxy * right_star / n_right)
                    / (n_left + n_right) AS gain
        FROM sides WHERE n_right > 0 QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
    )
    SELECT feature, threshold, gain, left_galaxy, left_star, right_galaxy, right_star
    FROM near_best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)"""


def tree_grow_by_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 5 that is deterministic across clusters."""
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    return catalogue.name_classes(grow_tree(catalogue))
