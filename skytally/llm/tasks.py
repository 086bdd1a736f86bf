"""Helpers for running Python functions on Arrow batches in Spark tasks."""

import io
import itertools
import weakref
import zipfile
from collections.abc import Callable, Iterator
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import skytally
from skytally.sources.folders import work_folder, write_bytes

Batches = Iterator[pa.RecordBatch]

_ROW_CHUNK_SIZE = 256
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap an array-to-array function as an Arrow UDF."""
    _ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def iter_row_groups(batches: Batches, key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Group a sorted partition's rows by ``key``, deserializing one small chunk at a time."""
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, _ROW_CHUNK_SIZE)
        for row in batch.slice(start, _ROW_CHUNK_SIZE).to_pylist()
    )
    return itertools.groupby(rows, itemgetter(key))


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(skytally.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{work_folder(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
