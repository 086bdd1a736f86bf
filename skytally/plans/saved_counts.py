"""Queries over the saved outputs of previous word count runs."""

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs import words as jobs
from skytally.operators import count_files
from skytally.operators.layout import repartition_for_parallelism
from skytally.plans.sql_parts import to_utc_sql, explode_words_sql
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table

# Maximum digits per count. These runs were too small to exceed them, so longer counts are corrupt.
TAB_DIGITS = 10
TUPLE_DIGITS = 12

_TAB_COUNTS = r"""
    SELECT run_id, line_no, nullif(parts.word, '') AS word, try_cast(parts.n AS BIGINT) AS n
    FROM (SELECT DISTINCT *, regexp_extract(line_text, '^([^\t]+)\t(\d{1,10})$', ['word', 'n'])
                 AS parts FROM tab_lines)"""


def tuple_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the merged tuple file, flagging malformed lines."""
    lines = read_table(spark, data_dir, "tuple_lines")
    parsed_df = jobs.load_tuple_file(
        lines, work_folder(spark, "decoded-counts"), TUPLE_DIGITS
    )
    return parsed_df.select("line_no", "status", "word", "n")


TUPLE_FILE_DECODE_SQL = r"""
    SELECT line_no, if(parts.n = '', 'malformed', 'ok') AS status,
           CASE WHEN status = 'ok' THEN coalesce(array_to_string(list_transform(
               regexp_extract_all(parts.quoted[2:-2], '\\.|[^\\]+'),
               lambda piece: CASE piece WHEN '\\' THEN '\' WHEN '\''' THEN '''' WHEN '\"' THEN '"'
                   WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                   ELSE piece END), ''), '') END AS word,
           try_cast(parts.n AS BIGINT) AS n
    FROM (SELECT line_no, regexp_extract(line_text,
              '^[ \t]*\((''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"), (\d{1,12})\)[ \t]*$',
              ['quoted', 'n']) AS parts
          FROM tuple_lines WHERE regexp_matches(line_text, '[^ \t]'))"""


def last_count_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the merged tuple file by word, keeping the last count in line order."""
    lines = read_table(spark, data_dir, "tuple_lines")
    return count_files.latest_tuple_counts(lines, TUPLE_DIGITS).drop("first_line_no")


LAST_COUNT_PER_WORD_SQL = f"""
    SELECT word, arg_max(n, line_no) AS n, max(line_no) AS last_line_no, count(*) AS n_lines
    FROM ({TUPLE_FILE_DECODE_SQL}) WHERE status = 'ok' GROUP BY word"""


def top_words_from_tuple_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in the merged tuple file."""
    lines = read_table(spark, data_dir, "tuple_lines")
    return jobs.rank_tuple_file(
        lines, work_folder(spark, "ranked-counts"), max_digits=TUPLE_DIGITS
    )


TOP_WORDS_FROM_TUPLE_FILE_SQL = f"""
    SELECT row_number() OVER (ORDER BY n DESC, first_line_no)::INT AS rank, word, n
    FROM (SELECT word, arg_max(n, line_no) AS n, min(line_no) AS first_line_no
          FROM ({TUPLE_FILE_DECODE_SQL}) WHERE status = 'ok' GROUP BY word)
    QUALIFY rank <= 50"""


def merge_tab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts per word across the tab-separated outputs of all runs."""
    lines = read_table(spark, data_dir, "tab_lines")
    return jobs.merge_tab_files(lines, work_folder(spark, "merged-counts"), TAB_DIGITS)


MERGE_TAB_COUNTS_SQL = f"""
    SELECT word, sum(n)::BIGINT AS n, count(DISTINCT run_id) AS n_runs
    FROM ({_TAB_COUNTS}) WHERE word IS NOT NULL GROUP BY word"""


def tab_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saved run for malformed lines, sort order violations and duplicate words."""
    lines = read_table(spark, data_dir, "tab_lines")
    return count_files.audit_tab_runs(lines, max_digits=TAB_DIGITS)


TAB_COUNTS_AUDIT_SQL = f"""
    SELECT run_id, count(*) AS n_lines, count(*) - count(word) AS n_malformed,
           count(DISTINCT word) AS n_words, coalesce(sum(n), 0)::BIGINT AS total,
           count(*) FILTER (word <= previous) AS n_out_of_order
    FROM (SELECT *, lag(word IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY line_no) AS previous
          FROM ({_TAB_COUNTS}))
    GROUP BY run_id"""


def word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekly word counts from new text to the totals of previous runs and return the result."""
    totals = jobs.WordTotals(spark, work_folder(spark, "word-totals"))
    totals.start_from(read_table(spark, data_dir, "tab_lines"), TAB_DIGITS)
    totals.add_text(
        repartition_for_parallelism(read_table(spark, data_dir, "text_lines")),
        delivery="text_lines",
    )
    totals.table.compact()
    return totals.table.read()


WORD_COUNTS_UPSERT_SQL = f"""
    SELECT word, coalesce(old.n, 0) AS n_before, n_before + coalesce(new.n, 0) AS n, last_week
    FROM ({MERGE_TAB_COUNTS_SQL}) old
    FULL JOIN (SELECT word, count(*) AS n,
                      max(date_trunc('week', {to_utc_sql("loaded_at")}))::DATE AS last_week
               FROM (SELECT loaded_at, {explode_words_sql("line_text")} AS word FROM text_lines)
               GROUP BY word) new USING (word)"""
