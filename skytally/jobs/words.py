"""Compute word counts from text files, and rank, merge and update saved counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.count_lines import BIGINT_DIGITS
from skytally.functions.times import utc_week
from skytally.operators import count_files
from skytally.operators.layout import cached
from skytally.operators.word_counts import TOP_WORDS, count_words, top_words
from skytally.sources import folders, text_files
from skytally.sources.merge_table import MergeTable
from skytally.sources.tables import write_by_status, write_table

log = logging.getLogger(__name__)


def count_to_tab_files(spark: SparkSession, source: str, output: str) -> None:
    """Count whitespace-separated words in text files and write sorted ``word<TAB>n`` files."""
    folders.fail_if_exists(spark, output)
    text_files.write_tab_counts(
        count_words(text_files.read_lines(spark, source)), output
    )


def count_to_tuple_files(spark: SparkSession, source: str, output: str) -> None:
    """Split text files on single spaces and write the token counts as ``('word', n)`` files."""
    folders.fail_if_exists(spark, output)
    counts = count_words(text_files.read_lines(spark, source), tokenizer="single_space")
    text_files.write_tuple_counts(counts, output)


def count_and_rank(
    spark: SparkSession, source: str, output: str, k: int = TOP_WORDS
) -> DataFrame:
    """Write tuple counts to ``output/counts``, then return the top ``k`` words from those files.

    A rerun reuses completed counts, or archives partial output and recomputes it. Fails if
    ``output`` was created for a different source.
    """
    counts_path = f"{output}/counts"
    metadata_path = f"{output}/source.json"
    if not folders.exists(spark, metadata_path):
        folders.archive_existing(spark, output, "counts")
        folders.write_json(spark, metadata_path, source)
    elif (saved_source := folders.read_json(spark, metadata_path)) != source:
        raise ValueError(
            f"{output} holds the counts of {saved_source}, not of {source}"
        )
    if folders.is_finished(spark, counts_path):
        log.info("reusing the finished counts in %s", counts_path)
    else:
        folders.archive_existing(spark, output, "counts")
        count_to_tuple_files(spark, source, counts_path)
    return top_words(text_files.read_tuple_counts(spark, counts_path), k)


def rank_tuple_file(
    lines: DataFrame, output: str, k: int = TOP_WORDS, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Return a merged tuple file's top ``k`` words. Malformed lines go to ``output/malformed``."""
    count_files.malformed_tuple_lines(lines, max_digits).write.parquet(
        f"{output}/malformed"
    )
    return count_files.top_tuple_counts(lines, k, max_digits)


def load_tuple_file(
    lines: DataFrame, output: str, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Write parsed counts to ``output/status=ok`` and malformed lines to ``status=malformed``."""
    return write_by_status(count_files.decode_tuple_lines(lines, max_digits), output)


def merge_tab_files(
    lines: DataFrame, output: str, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Sum counts across runs, write sorted files to ``output/totals``, and return the totals.

    Also writes malformed lines to ``output/malformed``, and the totals with each word's run count
    to the table ``output/words``.
    """
    folders.fail_if_exists(lines.sparkSession, output)
    count_files.malformed_tab_lines(lines, max_digits).write.parquet(
        f"{output}/malformed"
    )
    totals = write_table(
        count_files.merge_tab_runs(lines, max_digits), f"{output}/words"
    )
    text_files.write_tab_counts(totals, f"{output}/totals")
    return totals


class WordTotals:
    """A word count table, initialized from earlier runs and updated in weekly batches.

    ``n_before`` is the initial count, ``n`` the current count, and ``last_week`` the Monday of the
    latest week in which the word appeared.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "word STRING, n_before BIGINT, n BIGINT, last_week DATE"
        self.table = MergeTable(spark, path, schema, ["word"], self._add_up)
        self._path = path

    def start_from(self, tab_lines: DataFrame, max_digits: int = BIGINT_DIGITS) -> None:
        """Load initial totals from earlier runs once. Malformed lines go to ``path/malformed``."""
        if self.table.holds("start"):
            return
        folders.archive_existing(tab_lines.sparkSession, self._path, "malformed")
        malformed_df = count_files.malformed_tab_lines(tab_lines, max_digits)
        if n_malformed := write_table(malformed_df, f"{self._path}/malformed").count():
            log.warning(
                "%d damaged lines are set aside in %s/malformed",
                n_malformed,
                self._path,
            )
        totals = count_files.merge_tab_runs(tab_lines, max_digits).select(
            "word",
            F.col("n").alias("n_before"),
            "n",
            F.lit(None).cast("date").alias("last_week"),
        )
        self.table.merge(totals, "start")

    def add_text(self, lines: DataFrame, delivery: str) -> None:
        """Merge word counts in one batch per UTC week of ``loaded_at``, scanning the text once.

        Batches are keyed by ``delivery`` and week, so retrying a delivery merges only its
        uncommitted weeks. Late-arriving text for an earlier week needs a new ``delivery`` name.
        """
        weekly_df = lines.withColumn("last_week", utc_week(F.col("loaded_at")))
        counts = count_words(weekly_df, ["last_week"]).withColumn(
            "n_before", F.lit(0).cast("bigint")
        )
        # Sort by week so that each batch can skip the cached blocks of other weeks.
        with cached(counts.sortWithinPartitions("last_week")) as counts:
            for (week,) in counts.selectExpr("string(last_week)").distinct().collect():
                batch = counts.where(
                    F.col("last_week").eqNullSafe(F.lit(week).cast("date"))
                )
                self.table.merge(batch, f"{delivery}, week of {week}")

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n").alias("n"),
            F.max("last_week").alias("last_week"),
        )
