"""Streaming sources for files arriving in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skytally.functions.times import parse_time

# A backlog is processed in micro-batches of roughly this size, each committed separately.
MAX_BATCH_BYTES = 256 * 1024**3

_DAY = r"\d{4}-\d\d-\d\d"


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream ``parquet`` or ``json`` lines files. A malformed line yields a row of nulls."""
    return _recursive_stream_reader(spark).load(input_dir, file_format, schema)


def read_text_inbox(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream plain text files as ``line_text`` and ``loaded_at``.

    ``loaded_at`` is midnight UTC on the ``yyyy-MM-dd`` date in the name of the file or its parent
    directory, falling back to the file modification time.
    """
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    day_start = parse_time(F.regexp_extract(path_suffix, _DAY, 0))
    loaded_at = F.coalesce(day_start, "_metadata.file_modification_time").alias(
        "loaded_at"
    )
    return (
        _recursive_stream_reader(spark)
        .text(input_dir)
        .select(F.col("value").alias("line_text"), loaded_at)
    )


def read_body_inbox(
    spark: SparkSession, input_dir: str, whole_files: bool = False
) -> DataFrame:
    """Stream raw request bodies, one per line or per file, using the request log schema.

    ``caller`` is the parent directory name, ``sent_at`` is the file modification time, and
    ``request_id`` is a hash of the file path and the body.
    """
    bodies = _recursive_stream_reader(spark).text(input_dir, wholetext=whole_files)
    return bodies.select(
        F.xxhash64("_metadata.file_path", "value").alias("request_id"),
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias("caller"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        F.col("value").alias("body"),
    )


def _recursive_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of age."""
    # By default, Spark skips files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        maxFileAge="36500d",
    )
