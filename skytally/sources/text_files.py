"""Read and write text files: plain lines, numbered lines and two word count formats.

Files are UTF-8, and lines end at LF, CR or CRLF. Writers fail if the path already exists.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions import count_lines
from skytally.operators.layout import broadcast_if_small, checkpoint_to_shared_folder
from skytally.sources.folders import scratch_folder, work_folder
from skytally.sources.tables import write_table

_BYTE_ORDER_MARK = "\ufeff"
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as one ``line_text`` row per line, including blank lines."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


@contextmanager
def as_text_files(lines: DataFrame) -> Iterator[str]:
    """Write ``line_text`` unchanged to a temporary folder of text files and yield its path."""
    with scratch_folder(lines.sparkSession) as temp_dir:
        _write_lines(lines, F.col("line_text"), f"{temp_dir}/text")
        yield f"{temp_dir}/text"


def write_partitioned_lines(
    lines: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Write ``line_text`` unchanged to text files partitioned by ``partition_cols``."""
    line = F.col("line_text")
    lines = lines.select(*partition_cols, "line_text")
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    lines.where(~has_bom).write.partitionBy(*partition_cols).text(path)
    # Readers strip a file's leading BOM, so each BOM-prefixed line gets its own file and an extra BOM.
    bom_lines = lines.where(has_bom).withColumn(
        "line_text", F.concat(F.lit(_BYTE_ORDER_MARK), line)
    )
    bom_lines.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        *partition_cols
    ).text(path)


def read_numbered_lines(
    spark: SparkSession, path: str, per: Literal["file", "folder", "input"] = "file"
) -> DataFrame:
    """Read lines as ``source``, 1-based ``line_no`` and ``line_text``.

    Lines are numbered per file, per folder or across the whole input, in file name order. Each
    file split is numbered independently and then offset, so a large file can be read in parallel.
    """
    file_path = F.col("_metadata.file_path")
    sources = {
        "file": file_path,
        "folder": F.regexp_replace(file_path, "/[^/]*$", ""),
        "input": F.lit(path),
    }
    lines = spark.read.text(path).select(
        sources[per].alias("source"),
        F.struct(file_path, "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    # Materialize the scan: file splits depend on the executor count and could change on a rescan.
    lines = write_table(lines, work_folder(spark, "lines"))
    splits = lines.groupBy("source", "split").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("source").orderBy("split"))
    offsets = splits.select(
        "split", (last_line_no - F.col("last_position")).alias("shift")
    )
    return lines.join(
        broadcast_if_small(checkpoint_to_shared_folder(offsets)), "split"
    ).select(
        "source", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def write_tab_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>n`` lines, globally sorted by word bytes across files in name order."""
    _write_lines(
        counts.orderBy("word"),
        count_lines.format_tab_line(F.col("word"), F.col("n")),
        path,
    )


def read_tab_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_tab_counts`. A malformed line fails the job."""
    return _read_counts(
        spark, path, count_lines.is_tab_line, count_lines.tab_line_parts
    )


def write_tuple_counts(counts: DataFrame, path: str) -> None:
    """Write one ``('word', n)`` line per row, in no particular order."""
    _write_lines(counts, count_lines.format_tuple_line(F.col("word"), F.col("n")), path)


def read_tuple_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_tuple_counts`. A malformed line fails the job."""
    return _read_counts(
        spark, path, count_lines.is_tuple_line, count_lines.tuple_line_parts
    )


def _write_lines(df: DataFrame, text: Column, path: str) -> None:
    """Write ``text`` as lines, doubling a BOM at the start of a file because readers strip one."""
    line = F.col("line_text")
    is_first_line = (
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1) == 0
    )
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    df.select(text.alias("line_text")).select(escaped_line).write.text(path)


def _read_counts(
    spark: SparkSession,
    path: str,
    is_valid: Callable[[Column], Column],
    parse_line: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    line = F.col("line_text")
    parse_error = F.raise_error(F.concat(F.lit("damaged count line: "), line))
    validated_line = F.when(is_valid(line), line).otherwise(parse_error)
    lines = read_lines(spark, path).withColumn("line_text", validated_line)
    return lines.withColumns(parse_line(line)).drop("line_text")
