"""Queries that replay a full table through a streaming job and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw
from skytally.functions.times import utc_date
from skytally.jobs.registry import ModelRegistry
from skytally.learning.classifier import FOREST, TREE
from skytally.learning.deployed import load_model
from skytally.operators.catalogue import Catalogue
from skytally.operators.layout import repartition_for_parallelism
from skytally.plans.requests import SCORE_REQUESTS_BATCH_SQL, TREE_RETIRED_AT
from skytally.plans.sql_parts import (
    DECODED_REQUESTS,
    FOREST_RESPONSES,
    REQUEST_PREDICTIONS,
    hour_histogram_sql,
    to_utc_sql,
    parse_time_sql,
    explode_words_sql,
)
from skytally.sources.folders import work_folder
from skytally.sources.tables import read_table
from skytally.streaming import incidents, scoring, words
from skytally.streaming.job import StreamJob
from skytally.streaming.replay import (
    NUM_DELIVERIES,
    assign_random_delivery,
    replay,
    replaying,
)

_LOADED_WORDS = f"""
    SELECT {to_utc_sql("loaded_at")} AS loaded, {explode_words_sql("line_text")} AS word FROM text_lines"""
_TIMED_REPORTS = f"SELECT DISTINCT *, hour({parse_time_sql('cdatetime')}) AS hour FROM incident_reports"


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running word counts with each word's first and last load timestamps."""
    job = words.RunningWordCounts(spark, work_folder(spark, "running-counts"))
    return _replay_input_table(job, data_dir)


WORD_COUNT_STREAM_SQL = f"""
    SELECT word, count(*) AS n, min(loaded) AS first_loaded_at, max(loaded) AS last_loaded_at
    FROM ({_LOADED_WORDS}) GROUP BY word"""


def daily_top_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words per load day, updated as late data arrives."""
    job = words.DailyTopWords(spark, work_folder(spark, "daily-top-words"))
    return _replay_input_table(job, data_dir)


DAILY_TOP_WORDS_STREAM_SQL = f"""
    SELECT load_day, row_number() OVER (PARTITION BY load_day ORDER BY n DESC, word)::INT AS rank,
           word, n
    FROM (SELECT loaded::DATE AS load_day, word, count(*) AS n FROM ({_LOADED_WORDS}) GROUP BY ALL)
    QUALIFY rank <= 50"""


def text_inbox_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative word counts from text files arriving in load day order."""
    job = words.WordHistory(spark, work_folder(spark, "word-history"))
    lines = read_table(spark, data_dir, job.input_table)
    day = F.unix_date(utc_date(F.col("loaded_at")))
    min_day, max_day = lines.agg(F.min(day), F.max(day)).first()
    delivery_col = F.floor(
        (day - min_day) * NUM_DELIVERIES / (F.lit(max_day) - min_day + 1)
    )
    with replaying(lines, delivery_col, "text") as feed:
        for delivery_index in range(NUM_DELIVERIES):
            feed.deliver(delivery_index)
            job.run(feed.stream)
    job.history.compact()
    return job.result()


TEXT_INBOX_HISTORY_STREAM_SQL = f"""
    SELECT load_day, word, count(*) AS n_day,
           sum(n_day) OVER (PARTITION BY word ORDER BY load_day)::BIGINT AS n_total
    FROM (SELECT {to_utc_sql("loaded_at")}::DATE AS load_day, unnest(split(line_text, ' ')) AS word
          FROM text_lines)
    GROUP BY load_day, word"""


def hour_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day histogram of a report stream, deduplicating redelivered reports."""
    job = incidents.ReportHistogram(spark, work_folder(spark, "report-hours"))
    return _replay_input_table(job, data_dir)


HOUR_HISTOGRAM_STREAM_SQL = hour_histogram_sql(_TIMED_REPORTS)


def corrected_hour_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour-of-day histogram, counting each incident at its latest corrected hour."""
    job = incidents.CorrectedHistogram(spark, work_folder(spark, "incident-hours"))
    return _replay_input_table(job, data_dir)


CORRECTED_HOUR_HISTOGRAM_STREAM_SQL = hour_histogram_sql(f"""
    SELECT hour FROM ({_TIMED_REPORTS})
    WHERE incident_id IS NOT NULL AND (cdatetime IS NULL OR hour IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY sent_at DESC, report_id DESC) = 1
""")


def hourly_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and future-dated incidents separately for each calendar hour."""
    job = incidents.HourlyIncidents(spark, work_folder(spark, "hourly-incidents"))
    return _replay_input_table(job, data_dir)


HOURLY_INCIDENTS_STREAM_SQL = f"""
    SELECT date_trunc('hour', {to_utc_sql("cdatetime")}) AS window_start,
           count(*) FILTER (delay BETWEEN 0 AND 86400e6) AS n_on_time,
           count(*) FILTER (delay > 86400e6) AS n_late, count(*) FILTER (delay < 0) AS n_future
    FROM (SELECT *, epoch_us(stored_at) - epoch_us(cdatetime) AS delay FROM incidents)
    WHERE cdatetime IS NOT NULL GROUP BY window_start"""


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the deployed forest, emitting one response per row across restarts."""
    job = scoring.AnswerLog(
        spark, work_folder(spark, "answer-log"), load_model(spark, data_dir)
    )
    return _replay_input_table(job, data_dir)


SCORE_REQUESTS_STREAM_SQL = SCORE_REQUESTS_BATCH_SQL


def json_inbox_model_switch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score JSON request files with the deployed tree, switching to the forest after a restart."""
    output_dir = work_folder(spark, "answer-log")
    requests = repartition_for_parallelism(
        read_table(spark, data_dir, "score_requests")
    )
    after_switch = (F.col("sent_at") >= TREE_RETIRED_AT).cast("int")
    with replaying(
        requests, after_switch * (1 + assign_random_delivery(2)), "json"
    ) as feed:
        for delivery_index, model_id in enumerate((TREE, FOREST, FOREST)):
            feed.deliver(delivery_index)
            job = scoring.AnswerLog(
                spark, output_dir, load_model(spark, data_dir, model_id), model_id
            )
            job.run(feed.stream)
    return job.result().select("request_id", "model_id", "prediction", "error")


JSON_INBOX_MODEL_SWITCH_STREAM_SQL = f"""
    SELECT request_id, model_id, prediction, nullif(status, 'valid') AS error
    FROM (SELECT request_id, request_id AS id,
                 if(sent_at < '{TREE_RETIRED_AT}', 'dt', 'rf') AS model_id FROM score_requests)
    JOIN ({DECODED_REQUESTS}) USING (request_id)
    LEFT JOIN ({REQUEST_PREDICTIONS}) USING (id, model_id)"""


def score_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist exactly one response per request from a stream with at-least-once delivery."""
    job = scoring.AnswerOnce(
        spark, work_folder(spark, "answers"), load_model(spark, data_dir)
    )
    return _replay_input_table(job, data_dir)


SCORE_ONCE_STREAM_SQL = FOREST_RESPONSES


def request_outcome_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and star rate per caller over 6-hour windows sliding by 3 hours."""
    job = scoring.OutcomeWindows(
        spark, work_folder(spark, "outcomes"), load_model(spark, data_dir)
    )
    return _replay_input_table(job, data_dir)


REQUEST_OUTCOME_WINDOWS_STREAM_SQL = f"""
    SELECT window_start, caller, count(*) AS n, count(error) AS n_error,
           count(*) FILTER (prediction = 'star') AS n_star,
           n_star / nullif(n - n_error, 0) AS star_rate
    FROM (SELECT *, time_bucket(INTERVAL 3 HOUR, {to_utc_sql("sent_at")}) - to_hours(unnest([0, 3]))
                 AS window_start
          FROM score_requests JOIN ({FOREST_RESPONSES}) USING (request_id))
    GROUP BY window_start, caller"""


def score_stream_with_retraining(
    spark: SparkSession, data_dir: str, initial_fraction: float = 0.5
) -> DataFrame:
    """Score a live request stream, hot-swapping the initial forest for a retrained one.

    Model selection runs first on ``initial_fraction`` of the catalogue, then on the full
    catalogue while the stream keeps scoring. Each request row gets one response, tagged with
    the ``model_version`` that produced it.
    """
    catalogue = Catalogue.of(read_table(spark, data_dir, "sky_objects"))
    registry = ModelRegistry(spark, work_folder(spark, "registry"))
    registry.retrain(
        catalogue.where(random_draw(F.col(catalogue.key), seed=0) < initial_fraction)
    )
    job = scoring.AnswerWithLatestModel(spark, work_folder(spark, "answers"), registry)
    with replaying(
        read_table(spark, data_dir, "score_requests"), assign_random_delivery(3)
    ) as feed:
        (query,) = job.start(feed.stream, every="200 milliseconds")
        try:
            feed.deliver(0)
            query.processAllAvailable()
            feed.deliver(1)
            registry.retrain(catalogue)
            feed.deliver(2)
            query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def _replay_input_table(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        repartition_for_parallelism(read_table(job.spark, data_dir, job.input_table)),
    )
