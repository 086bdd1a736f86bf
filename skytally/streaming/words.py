"""Streaming word count jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.times import utc_date
from skytally.operators.word_counts import (
    TOP_WORDS,
    count_words,
    explode_words,
    top_words,
)
from skytally.sources.merge_table import MergeTable
from skytally.streaming.job import StreamJob, latest_counts, merge_into


class RunningWordCounts(StreamJob):
    """Tracks each word's running count ``n`` and its first and last load timestamps."""

    input_table = "text_lines"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "word STRING, n BIGINT, first_loaded_at TIMESTAMP, last_loaded_at TIMESTAMP"
        )
        self._counts = MergeTable(
            spark, f"{output}/counts", schema, ["word"], self._add_up
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Counts are additive, so the table holds all the state; a state store would duplicate it.
        loaded_at = F.col("loaded_at")
        timestamp_cols = [
            loaded_at.alias("first_loaded_at"),
            loaded_at.alias("last_loaded_at"),
        ]
        occurrences = explode_words(stream, timestamp_cols).withColumn("n", F.lit(1))
        return {"counts": merge_into(occurrences, self._counts, self._add_up)}

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )


class DailyTopWords(StreamJob):
    """Tracks the ``k`` most frequent words for each UTC ``load_day``.

    Late data can move any word into a past day's top k, so the state store keeps a count for every
    day and word. Counts never decrease, so the new top k can only contain words from the previous
    top k or the current batch.
    """

    input_table = "text_lines"

    def __init__(self, spark: SparkSession, output: str, k: int = TOP_WORDS) -> None:
        super().__init__(spark, output)
        self._k = k
        schema = "load_day DATE, rank INT, word STRING, n BIGINT"
        self._lists = MergeTable(
            spark, f"{output}/lists", schema, ["load_day"], self._rerank
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_words(_with_load_day(stream), ["load_day"])
        return {"lists": merge_into(counts, self._lists, self._rank)}

    def result(self) -> DataFrame:
        return self._lists.read()

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_words(counts, self._k, ["load_day"]).select(
            "load_day", "rank", "word", "n"
        )

    def _rerank(self, rankings: DataFrame) -> DataFrame:
        return self._rank(latest_counts("load_day", "word")(rankings.drop("rank")))


class WordHistory(StreamJob):
    """Tracks the daily count ``n_day`` and running total ``n_total`` per UTC ``load_day`` and word.

    Lines are tokenized on single spaces. Each batch stores the history of its own lines, and
    histories are additive, so late data for a past day corrects the totals of all later days.
    """

    input_table = "text_lines"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "load_day DATE, word STRING, n_day BIGINT, n_total BIGINT"
        self.history = MergeTable(
            spark, f"{output}/history", schema, ["word"], self._add_up
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "history": merge_into(
                _with_load_day(stream), self.history, self._history_of
            )
        }

    def result(self) -> DataFrame:
        return self.history.read()

    def totals_on(self, day: date) -> DataFrame:
        """Return each word's ``n_total`` as of the end of ``day``."""
        history_to_date = self.result().where(F.col("load_day") <= day)
        return history_to_date.groupBy("word").agg(F.max("n_total").alias("n_total"))

    @staticmethod
    def _history_of(lines: DataFrame) -> DataFrame:
        counts = count_words(lines, ["load_day"], tokenizer="single_space")
        return _with_running_totals(counts.withColumnRenamed("n", "n_day"))

    @staticmethod
    def _add_up(histories: DataFrame) -> DataFrame:
        daily_counts = histories.groupBy("load_day", "word").agg(
            F.sum("n_day").alias("n_day")
        )
        return _with_running_totals(daily_counts)


def _with_load_day(lines: DataFrame) -> DataFrame:
    return lines.select(utc_date(F.col("loaded_at")).alias("load_day"), "line_text")


def _with_running_totals(daily_counts: DataFrame) -> DataFrame:
    # Each word has one row per day, so frequent words do not skew the window partitions.
    running_total = F.sum("n_day").over(Window.partitionBy("word").orderBy("load_day"))
    return daily_counts.select(
        "load_day", "word", "n_day", running_total.alias("n_total")
    )
