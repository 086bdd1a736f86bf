"""Exact word counts over a text column, ``line_text`` by default.

Counts are partially aggregated before the shuffle, so each task emits one row per word even when
the data is skewed towards one word, file or language.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.words import (
    folded,
    single_space_words,
    whitespace_words,
    normalize_separators,
)
from skytally.operators.layout import with_computed_once
from skytally.operators.ranking import top, with_running_total

Tokenizer = Literal["whitespace", "single_space"]

TOP_WORDS = 50


def explode_words(
    lines: DataFrame,
    keep_cols: Sequence[Column | str] = (),
    tokenizer: Tokenizer = "whitespace",
    text_col: str = "line_text",
) -> DataFrame:
    """Explode text into one row per ``word`` occurrence, retaining ``keep_cols``."""
    match tokenizer:
        case "single_space":
            return lines.select(
                *keep_cols, F.explode(single_space_words(F.col(text_col))).alias("word")
            )
        case "whitespace":
            # Filtering empty tokens after the explode is cheaper than filtering each line's array.
            tokens = single_space_words(normalize_separators(F.col(text_col)))
            return lines.select(*keep_cols, F.explode(tokens).alias("word")).where(
                F.col("word") != ""
            )
    raise ValueError(f"unknown tokenizer {tokenizer!r}")


def explode_words_with_position(
    lines: DataFrame, keep_cols: Sequence[str], text_col: str = "line_text"
) -> DataFrame:
    """Explode text into one row per ``word``, with its 1-based position in the line as ``word_no``."""
    words = lines.select(
        *keep_cols,
        F.posexplode(whitespace_words(F.col(text_col))).alias("index", "word"),
    )
    return words.select(*keep_cols, (F.col("index") + 1).alias("word_no"), "word")


def count_words(
    lines: DataFrame,
    by: Sequence[str] = (),
    tokenizer: Tokenizer = "whitespace",
    text_col: str = "line_text",
) -> DataFrame:
    """Count occurrences (``n``) of each ``word``, overall or per group."""
    occurrences = explode_words(lines, by, tokenizer, text_col)
    return occurrences.groupBy(*by, "word").agg(F.count("*").alias("n"))


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one ``n`` per word. Merging in stages gives the same totals."""
    return counts.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def top_words(
    counts: DataFrame, k: int = TOP_WORDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words and their ``rank``, breaking ties by UTF-8 byte order."""
    value_cols = [name for name in counts.columns if name not in by]
    return top(counts, _most_frequent_first(), k, by).select(*by, "rank", *value_cols)


def top_words_with_share(counts: DataFrame, by: str, k: int = TOP_WORDS) -> DataFrame:
    """Return the top ``k`` words per group, with each word's ``share`` of the group total."""
    totals = counts.groupBy(F.col(by).alias("group")).agg(F.sum("n").alias("total"))
    return (
        top_words(counts, k, [by])
        .join(totals, F.col(by).eqNullSafe(F.col("group")))
        .select(by, "rank", "word", "n", (F.col("n") / F.col("total")).alias("share"))
    )


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return with_running_total(counts, _most_frequent_first(), "n").select(
        "word",
        "n",
        "rank",
        F.col("running_total").alias("n_cumulative"),
        (F.col("running_total") / F.col("total")).alias("coverage"),
    )


def merge_normalized_counts(counts: DataFrame) -> DataFrame:
    """Merge the counts of words that differ only in case and surrounding punctuation.

    Normalization follows aggregation, so it runs once per distinct spelling, not per occurrence.
    """
    variants = counts.withColumnRenamed("word", "variant")
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "variant"))
    return (
        with_computed_once(variants, word=folded(F.col("variant")))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_variants"),
            most_frequent["variant"].alias("top_variant"),
        )
    )


def count_under_both_tokenizers(
    lines: DataFrame, by: Sequence[str] = (), text_col: str = "line_text"
) -> DataFrame:
    """Return ``n_whitespace`` and ``n_single_space`` for every word either tokenizer produces."""
    line = F.col(text_col)
    counts = _count_word_list_pair(
        lines, by, whitespace_words(line), single_space_words(line)
    )
    return counts.toDF(*by, "word", "n_whitespace", "n_single_space")


def count_term_and_document_frequency(
    df: DataFrame, by: Sequence[str], text_col: str
) -> DataFrame:
    """Compute term frequency ``n`` and document frequency ``n_holders``; each row is a document."""
    words = whitespace_words(F.col(text_col))
    counts = _count_word_list_pair(df, by, words, F.array_distinct(words))
    return counts.toDF(*by, "word", "n", "n_holders")


def control_totals(lines: DataFrame, by: str, text_col: str = "line_text") -> DataFrame:
    """Count lines, blank lines, bytes, words, distinct words and words used once, per group.

    All six come from one scan: line metrics are attributed to the line's first word, or to a null
    word if the line is blank.
    """
    occurrences = lines.select(
        by,
        (F.octet_length(text_col) + 1).alias("line_bytes"),
        F.posexplode_outer(whitespace_words(F.col(text_col))).alias("index", "word"),
    )
    is_line_start = F.coalesce("index", F.lit(0)) == 0
    word_stats = occurrences.groupBy(by, "word").agg(
        F.count("word").alias("n"),
        F.count_if(is_line_start).alias("lines"),
        F.sum(F.when(is_line_start, F.col("line_bytes"))).alias("bytes"),
    )
    return word_stats.groupBy(by).agg(
        F.sum("lines").alias("n_lines"),
        F.sum(F.when(F.isnull("word"), F.col("lines")).otherwise(0)).alias("n_blank"),
        F.sum("bytes").alias("n_bytes"),
        F.sum("n").alias("n_words"),
        F.count("word").alias("n_distinct"),
        F.count_if(F.col("n") == 1).alias("n_once"),
    )


def _most_frequent_first() -> list[Column]:
    return [F.desc("n"), F.asc("word")]


def _count_word_list_pair(
    df: DataFrame, by: Sequence[str], first: Column, second: Column
) -> DataFrame:
    """Count the words in two array columns in one shuffle. Equal arrays are exploded only once."""
    arrays = df.select(*by, first.alias("first"), second.alias("second")).withColumns(
        {"equal": F.col("first") == F.col("second"), "first_size": F.size("first")}
    )
    combined = F.when(F.col("equal"), F.col("first")).otherwise(
        F.concat("first", "second")
    )
    in_first = F.col("index") < F.col("first_size")
    return (
        arrays.select(
            *by, "equal", "first_size", F.posexplode(combined).alias("index", "word")
        )
        .groupBy(*by, "word")
        .agg(F.count_if(in_first), F.count_if(F.col("equal") | ~in_first))
    )
