"""Queries that count and rank the words in a text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_date, utc_hour
from skytally.functions.words import lines_of
from skytally.jobs import words as jobs
from skytally.operators import word_counts, word_sketches
from skytally.operators.layout import repartition_for_parallelism
from skytally.operators.word_counts import count_words, top_words
from skytally.plans.sql_parts import to_utc_sql, explode_words_sql
from skytally.sources import text_files
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table

_WORDS = f"SELECT *, {explode_words_sql('line_text')} AS word FROM text_lines"
_PIECES = "SELECT *, unnest(string_split(line_text, ' ')) AS word FROM text_lines"


def word_count_to_tab_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in text files, write sorted tab-separated output and read it back."""
    output_dir = work_folder(spark, "tab-counts")
    with text_files.as_text_files(
        read_table(spark, data_dir, "text_lines")
    ) as input_path:
        jobs.count_to_tab_files(spark, input_path, output_dir)
    return text_files.read_tab_counts(spark, output_dir)


WORD_COUNT_TO_TAB_FILES_SQL = (
    f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word"
)


def word_count_to_tuple_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens split on single spaces, write the counts as tuple files and read them back."""
    output_dir = work_folder(spark, "tuple-counts")
    with text_files.as_text_files(
        read_table(spark, data_dir, "text_lines")
    ) as input_path:
        jobs.count_to_tuple_files(spark, input_path, output_dir)
    return text_files.read_tuple_counts(spark, output_dir)


WORD_COUNT_TO_TUPLE_FILES_SQL = (
    f"SELECT word, count(*) AS n FROM ({_PIECES}) GROUP BY word"
)


def text_to_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in text files, staging the counts in tuple files."""
    with text_files.as_text_files(
        read_table(spark, data_dir, "text_lines")
    ) as input_path:
        return jobs.count_and_rank(spark, input_path, work_folder(spark, "top-words"))


TEXT_TO_TOP_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n
    FROM ({WORD_COUNT_TO_TUPLE_FILES_SQL}) QUALIFY rank <= 50"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token with its file, line number and position in the line."""
    lines = repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
    return word_counts.explode_words_with_position(lines, ["file_id", "line_no"])


LINE_TOKENS_SQL = r"""
    SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\n\r\f]+') AS words FROM text_lines)"""


def tokenizer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose counts differ between the whitespace and single-space tokenizers."""
    lines = repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
    counts = word_counts.count_under_both_tokenizers(lines)
    return counts.where(F.col("n_whitespace") != F.col("n_single_space"))


TOKENIZER_DIFFERENCES_SQL = f"""
    SELECT word, coalesce(a.n, 0) AS n_whitespace, coalesce(b.n, 0) AS n_single_space
    FROM ({WORD_COUNT_TO_TAB_FILES_SQL}) a
    FULL JOIN ({WORD_COUNT_TO_TUPLE_FILES_SQL}) b USING (word)
    WHERE n_whitespace <> n_single_space"""


def file_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per text file to reconcile word counts with their input."""
    return word_counts.control_totals(
        repartition_for_parallelism(read_table(spark, data_dir, "text_lines")),
        "file_id",
    )


FILE_WORD_TOTALS_SQL = rf"""
    SELECT file_id, n_lines, n_blank, n_bytes, coalesce(sum(n), 0)::BIGINT AS n_words,
           count(word) AS n_distinct, count(*) FILTER (n = 1) AS n_once
    FROM (SELECT file_id, count(*) AS n_lines, sum(strlen(line_text) + 1)::BIGINT AS n_bytes,
                 count(*) FILTER (regexp_full_match(line_text, '[ \t\f]*')) AS n_blank
          FROM text_lines GROUP BY file_id)
    LEFT JOIN (SELECT file_id, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL) USING (file_id)
    GROUP BY ALL"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per file with their relative frequency in that file."""
    counts = count_words(
        repartition_for_parallelism(read_table(spark, data_dir, "text_lines")),
        ["file_id"],
    )
    return word_counts.top_words_with_share(counts, "file_id")


TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, word)::INT AS rank,
           word, n, n / sum(n) OVER (PARTITION BY file_id) AS share
    FROM (SELECT file_id, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL) QUALIFY rank <= 50"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute cumulative corpus coverage at each rank."""
    return word_counts.rank_coverage(
        count_words(
            repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
        )
    )


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, n, row_number() OVER by_count AS rank,
           (sum(n) OVER by_count)::BIGINT AS n_cumulative, n_cumulative / sum(n) OVER () AS coverage
    FROM ({WORD_COUNT_TO_TAB_FILES_SQL}) WINDOW by_count AS (ORDER BY n DESC, word)"""


def folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, merging variants that differ only in case or surrounding punctuation."""
    return word_counts.merge_normalized_counts(
        count_words(
            repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
        )
    )


FOLDED_WORD_COUNT_SQL = rf"""
    SELECT folded AS word, sum(n)::BIGINT AS n, count(*) AS n_variants,
           first(variant ORDER BY n DESC, variant) AS top_variant
    FROM (SELECT lower(regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g')) AS folded,
                 word AS variant, n
          FROM ({WORD_COUNT_TO_TAB_FILES_SQL}))
    WHERE folded <> '' GROUP BY folded"""


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language in multi-line documents using both tokenizers."""
    documents = repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    lines = documents.select(
        "lang", F.explode(lines_of(F.col("text"))).alias("line_text")
    )
    return word_counts.count_under_both_tokenizers(lines, ["lang"])


DOCUMENT_WORD_COUNTS_SQL = rf"""
    SELECT lang, word, count(*) FILTER (by_whitespace) AS n_whitespace,
           count(*) FILTER (NOT by_whitespace) AS n_single_space
    FROM (SELECT lang, true AS by_whitespace, {explode_words_sql("text")} AS word FROM documents
          UNION ALL
          SELECT lang, false, unnest(regexp_split_to_array(
                     regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n| '))
          FROM documents WHERE text <> '')
    GROUP BY lang, word"""


def top_words_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in incident descriptions for each UTC hour."""
    incidents = read_table(spark, data_dir, "incidents")
    incidents_with_hour = incidents.withColumn("hour", utc_hour(F.col("cdatetime")))
    counts = word_counts.count_term_and_document_frequency(
        incidents_with_hour, ["hour"], "descr"
    )
    return top_words(counts, by=["hour"]).withColumnRenamed("n_holders", "n_incidents")


TOP_WORDS_BY_HOUR_SQL = f"""
    SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word)::INT AS rank,
           word, n, n_incidents
    FROM (SELECT hour, word, count(*) AS n, count(DISTINCT incident_id) AS n_incidents
          FROM (SELECT incident_id, hour({to_utc_sql("cdatetime")})::INT AS hour,
                       {explode_words_sql("descr")} AS word FROM incidents)
          GROUP BY hour, word)
    QUALIFY rank <= 50"""


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of the corpus) in bounded memory."""
    return word_sketches.frequent_words(
        repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
    )


def vocabulary_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per load day and cumulatively, to size count tables in advance."""
    lines = repartition_for_parallelism(read_table(spark, data_dir, "text_lines"))
    lines_with_day = lines.withColumn("load_day", utc_date(F.col("loaded_at")))
    return word_sketches.vocabulary_growth(lines_with_day, "load_day")
