"""File utilities for any Hadoop-compatible file system.

These helpers never delete caller data. Existing outputs either raise an error or are archived,
and only the scratch directories created by this module are ever removed.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from skytally.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
REPLACED_FOLDER = "_replaced"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for persistent output, without creating it."""
    return f"{shared_root(spark)}/skytally/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    directory = work_folder(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    try:
        yield directory
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files under ``directory``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fail_if_exists(spark, target)
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def archive_existing(spark: SparkSession, directory: str, name: str) -> None:
    """Move ``directory/name``, if it exists, into ``directory/_replaced``."""
    if exists(spark, f"{directory}/{name}"):
        move(
            spark,
            f"{directory}/{name}",
            f"{directory}/{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}",
        )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file to a new path."""
    write_bytes(spark, path, json.dumps(content, indent=4).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file to a new path by renaming a temporary file."""
    directory, name = path.rsplit("/", 1)
    temp_path = f"{directory}/_{name}-{uuid.uuid4().hex}"
    fs, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
