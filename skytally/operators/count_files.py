"""Parse, merge and audit the saved output of earlier word count runs, given as numbered lines.

A count can be any BIGINT. Set ``max_digits`` to treat unexpectedly long counts as malformed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.count_lines import (
    BIGINT_DIGITS,
    is_tab_line,
    is_tuple_line,
    tab_line_parts,
    tuple_line_parts,
    trim_line,
)
from skytally.operators.ranking import top
from skytally.operators.word_counts import TOP_WORDS

AUDIT_CHUNK_LINES = 1 << 18


def decode_tuple_lines(lines: DataFrame, max_digits: int = BIGINT_DIGITS) -> DataFrame:
    """Drop blank lines, and add ``word``, ``n`` and a ``status`` of ``ok`` or ``malformed``."""
    line = trim_line(F.col("line_text"))
    status = F.when(F.isnull("sound_line"), "malformed").otherwise("ok")
    return (
        lines.where(line != "")
        .withColumn("sound_line", F.when(is_tuple_line(line, max_digits), line))
        .withColumns({**tuple_line_parts(F.col("sound_line")), "status": status})
        .drop("sound_line")
    )


def malformed_tuple_lines(
    lines: DataFrame, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Return the non-blank lines that are not valid tuples."""
    line = trim_line(F.col("line_text"))
    return lines.where(~is_tuple_line(line, max_digits) & (line != ""))


def latest_tuple_counts(lines: DataFrame, max_digits: int = BIGINT_DIGITS) -> DataFrame:
    """Deduplicate a tuple file by word, keeping the count from each word's last line."""
    line = F.col("line_text")
    return (
        lines.withColumn("line_text", trim_line(line))
        .where(is_tuple_line(line, max_digits))
        .withColumns(tuple_line_parts(line))
        .groupBy("word")
        .agg(
            F.max_by("n", "line_no").alias("n"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count("*").alias("n_lines"),
        )
    )


def top_tuple_counts(
    lines: DataFrame, k: int = TOP_WORDS, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Return the top ``k`` words by latest count, breaking ties by first occurrence in the file."""
    ranked = top(
        latest_tuple_counts(lines, max_digits), [F.desc("n"), F.asc("first_line_no")], k
    )
    return ranked.select("rank", "word", "n")


def malformed_tab_lines(lines: DataFrame, max_digits: int = BIGINT_DIGITS) -> DataFrame:
    """Return the distinct lines that do not match ``word<TAB>count``."""
    return lines.where(~is_tab_line(F.col("line_text"), max_digits)).distinct()


def merge_tab_runs(lines: DataFrame, max_digits: int = BIGINT_DIGITS) -> DataFrame:
    """Sum ``n`` per word across all runs, and count the runs containing it as ``n_runs``.

    Duplicate lines with the same ``run_id`` and ``line_no`` are counted once.
    """
    line = F.col("line_text")
    return (
        lines.where(is_tab_line(line, max_digits))
        .distinct()
        .withColumns(tab_line_parts(line))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.count_distinct("run_id").alias("n_runs"))
    )


def audit_tab_runs(
    lines: DataFrame,
    chunk_lines: int = AUDIT_CHUNK_LINES,
    max_digits: int = BIGINT_DIGITS,
) -> DataFrame:
    """Count lines, malformed lines, distinct words, total words and out-of-order lines per run.

    A line is out of order if its word does not sort after the word on the previous well-formed
    line. Order is checked within chunks of line numbers and then across chunk boundaries, so a
    long run is distributed over many tasks.
    """
    # Both sides of the join reuse the same shuffle, so the lines are scanned and decoded once.
    decoded = _decode_tab_lines(lines, max_digits).distinct()
    run_stats = decoded.groupBy("run_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("word")).alias("n_malformed"),
        F.count_distinct("word").alias("n_words"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
    )
    return run_stats.join(_count_out_of_order(decoded, chunk_lines), "run_id")


def _count_out_of_order(decoded: DataFrame, chunk_lines: int) -> DataFrame:
    chunked = decoded.withColumn("chunk", F.floor(F.col("line_no") / chunk_lines))
    chunk_window = Window.partitionBy("run_id", "chunk").orderBy("line_no")
    run_window = Window.partitionBy("run_id").orderBy("chunk")
    preceding = (Window.unboundedPreceding, -1)
    valid_line_no = F.when(F.isnotnull("word"), F.col("line_no"))
    chunks = (
        chunked.withColumn(
            "previous", F.last("word", True).over(chunk_window.rowsBetween(*preceding))
        )
        .groupBy("run_id", "chunk")
        .agg(
            F.count_if(F.col("word") <= F.col("previous")).alias("faults_inside"),
            F.min_by("word", valid_line_no).alias("first_word"),
            F.max_by("word", valid_line_no).alias("last_word"),
        )
        .withColumn(
            "previous",
            F.last("last_word", True).over(run_window.rowsBetween(*preceding)),
        )
    )
    n_out_of_order = F.sum("faults_inside") + F.count_if(
        F.col("first_word") <= F.col("previous")
    )
    return chunks.groupBy("run_id").agg(n_out_of_order.alias("n_out_of_order"))


def _decode_tab_lines(lines: DataFrame, max_digits: int) -> DataFrame:
    line = F.col("line_text")
    validated = lines.withColumn(
        "line_text", F.when(is_tab_line(line, max_digits), line)
    )
    return validated.withColumns(tab_line_parts(line)).select(
        "run_id", "line_no", "word", "n"
    )
