"""Read and write catalogues as semicolon-delimited CSV files with a header."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skytally.operators.catalogue import FEATURE_TYPES, GALAXY, STAR, Catalogue
from skytally.sources.folders import scratch_folder

log = logging.getLogger(__name__)

_FORMAT = {"sep": ";", "header": True}


def read_catalogue_files(
    spark: SparkSession,
    path: str,
    key_col: str = "object_id",
    label_col: str = "type",
    classes: tuple[str, str] = (GALAXY, STAR),
    schema: str | None = None,
    multiline: bool = False,
) -> Catalogue:
    """Read a catalogue, inferring the schema in an extra pass unless ``schema`` is given.

    If ``key_col`` is missing, a surrogate key is generated by hashing each row. Duplicate rows
    share a key, so they never leak across splits. With ``multiline``, fields may contain line
    breaks, but each file is read by a single task. A header that does not match the other files
    or ``schema`` fails the job with an error naming the file.
    """
    reader = spark.read.options(enforceSchema=False, multiLine=multiline, **_FORMAT)
    df = reader.csv(path, schema, inferSchema=schema is None)
    if not any(
        dtype in FEATURE_TYPES for _, dtype in df.drop(key_col, label_col).dtypes
    ):
        # Schema inference treats a mismatched header as string data. Force a scan to find the file.
        df.write.format("noop").mode("append").save()
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.xxhash64(*df.columns))
    catalogue = Catalogue.of(df, key_col, label_col, classes)
    # One malformed value makes a numeric column a string, which would otherwise go unnoticed.
    if excluded_dtypes := dict(df.drop(key_col, label_col, *catalogue.features).dtypes):
        log.warning(
            "these columns are not features because of their type: %s", excluded_dtypes
        )
    return catalogue


def write_catalogue_files(catalogue: Catalogue, path: str) -> None:
    """Write key, features and label untrimmed, since a padded label is a different class."""
    catalogue.rows.select(
        catalogue.key, *catalogue.features, catalogue.label
    ).write.csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_FORMAT
    )


@contextmanager
def through_catalogue_files(catalogue: Catalogue) -> Iterator[Catalogue]:
    """Round-trip a typed catalogue through temporary CSV files and yield the result.

    A label containing a line break would make its file non-splittable. Such rows have no valid
    class, so they bypass the files and are unioned back in to be rejected downstream.
    """
    spark = catalogue.rows.sparkSession
    columns = [catalogue.key, *catalogue.features, catalogue.label]
    has_line_break = F.coalesce(F.col(catalogue.label).rlike(r"[\r\n]"), F.lit(False))
    with scratch_folder(spark) as scratch_dir:
        path = f"{scratch_dir}/catalogue"
        write_catalogue_files(catalogue.where(~has_line_break), path)
        reloaded = read_catalogue_files(
            spark, path, catalogue.key, catalogue.label, catalogue.classes
        )
        yield reloaded.with_rows(
            reloaded.rows.union(catalogue.rows.where(has_line_break).select(*columns))
        )
