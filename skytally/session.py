"""SparkSession and config helpers. Library functions accept any session and leave it unchanged."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(app_name: str = "skytally") -> SparkSession:
    """Return a session whose master, memory and shared directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to config keys that are not explicitly set, and unset them on exit."""
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
