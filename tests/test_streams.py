"""Tests for streaming jobs with late data, duplicates, restarts and mid-batch failures."""

import json
import os
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skytally.jobs.registry import ModelRegistry
from skytally.learning.tuning import Search
from skytally.operators.catalogue import Catalogue
from skytally.plans import streams as queries
from skytally.sources.inboxes import read_inbox
from skytally.sources.merge_table import MergeTable
from skytally.sources.tables import SCHEMAS
from skytally.streaming import incidents, scoring, words
from skytally.streaming.job import StreamJob
from skytally.streaming.replay import replay
from tests.models import make_small_models
from tests.support import collect_sorted_rows, table, utc, read_output_lines

MONDAY = utc(2024, 1, 1, 23)
TUESDAY = utc(2024, 1, 2, 1)
# Synthetic request bodies.
STAR_BODY = '{"A": 3, "b": 1}'
GALAXY_BODY = '{"A": 0, "b": 0}'
CUT_BODY = '{"A": 3,'


class FileStreamSource:
    """An input directory for test files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, table_name):
        self.spark = spark
        self.folder = folder
        self.table_name = table_name
        self.numbers = count()
        (folder / "inbox").mkdir()
        self.stream = read_inbox(spark, str(folder / "inbox"), SCHEMAS[table_name])

    def deliver(self, rows, modified_at=None):
        staging_dir = self.folder / "draft"
        table(self.spark, rows, self.table_name, partitions=2).write.parquet(
            str(staging_dir)
        )
        for file in staging_dir.iterdir():
            os.utime(file, modified_at and (modified_at.timestamp(),) * 2)
        staging_dir.rename(self.folder / "inbox" / str(next(self.numbers)))


@pytest.fixture
def run_with_stop(spark, tmp_path, output, monkeypatch):
    """Run two batches, failing the second after its first commit, then restart the job."""

    def run(job_type, first_batch, second_batch, *job_args):
        def create_job():
            return job_type(spark, output, *job_args)

        def merge_then_fail(*merge_args):
            original_merge(*merge_args)
            raise RuntimeError("stopped by the test")

        original_merge = MergeTable.merge
        source = FileStreamSource(spark, tmp_path, job_type.input_table)
        source.deliver(first_batch)
        create_job().run(source.stream)
        source.deliver(second_batch)
        with monkeypatch.context() as patch:
            patch.setattr(MergeTable, "merge", merge_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                create_job().run(source.stream)
        create_job().run(source.stream)
        return collect_sorted_rows(create_job().result())

    return run


def make_report(report_id, incident_id, hour, sent_at):
    """Build a synthetic report row. Pass a string as `hour` to simulate a malformed timestamp."""
    event_time = f"1/1/24 {hour}:00" if isinstance(hour, int) else hour
    return report_id, incident_id, event_time, None, None, None, sent_at


def test_running_word_counts(run_with_stop):
    first_batch = [(1, 1, "a b a", TUESDAY)]
    second_batch = [(2, 1, "a\tc", MONDAY)]
    assert run_with_stop(words.RunningWordCounts, first_batch, second_batch) == [
        ("a", 3, MONDAY, TUESDAY),
        ("b", 1, TUESDAY, TUESDAY),
        ("c", 1, MONDAY, MONDAY),
    ]


def test_late_data_promotes_unranked_word_into_earlier_daily_top_words(run_with_stop):
    first_batch = [(1, 1, "a a a b b", MONDAY), (1, 2, "z", TUESDAY)]
    second_batch = [(2, 1, "b b", MONDAY)]
    assert run_with_stop(words.DailyTopWords, first_batch, second_batch, 1) == [
        (date(2024, 1, 1), 1, "b", 4),
        (date(2024, 1, 2), 1, "z", 1),
    ]


def test_late_data_updates_subsequent_running_totals(spark, run_with_stop, output):
    first_batch = [(1, 1, "a", MONDAY), (1, 2, "a  a", TUESDAY)]
    second_batch = [(2, 1, "a b\tc", MONDAY)]
    assert run_with_stop(words.WordHistory, first_batch, second_batch) == [
        (date(2024, 1, 1), "a", 2, 2),
        (date(2024, 1, 1), "b\tc", 1, 1),
        (date(2024, 1, 2), "", 1, 1),
        (date(2024, 1, 2), "a", 2, 4),
    ]
    totals_df = words.WordHistory(spark, output).totals_on(date(2024, 1, 1))
    assert collect_sorted_rows(totals_df) == [("a", 2), ("b\tc", 1)]


def test_daily_top_words_handles_minimum_timestamp(spark, output):
    lines_df = table(spark, [(1, 1, "a", utc(1, 1, 1))], "text_lines")
    top_words_df = replay(words.DailyTopWords(spark, output), lines_df, deliveries=1)
    assert collect_sorted_rows(top_words_df) == [(date(1, 1, 1), 1, "a", 1)]


def test_reports_are_deduplicated_across_batches(run_with_stop):
    first_batch = [make_report(1, 1, 5, MONDAY)] * 3 + [make_report(2, 1, None, MONDAY)]
    second_batch = [
        *first_batch,
        make_report(3, None, 5, TUESDAY),
        make_report(4, 2, "unknown", MONDAY),
    ]
    assert run_with_stop(incidents.ReportHistogram, first_batch, second_batch) == [
        (1, None, 2),
        (2, 5, 2),
    ]


def test_histogram_applies_corrections_and_ignores_stale_reports(run_with_stop):
    first_batch = [
        make_report(1, 1, 5, MONDAY),
        make_report(2, 2, 6, TUESDAY),
        make_report(3, 3, None, MONDAY),
    ]
    second_batch = [
        make_report(4, 1, 6, TUESDAY),
        make_report(5, 2, 9, MONDAY),
        make_report(6, 3, 7, MONDAY),
        make_report(7, 4, None, MONDAY),
        make_report(8, 2, "unknown", TUESDAY),
        make_report(9, None, 9, TUESDAY),
        first_batch[1],
    ]
    assert run_with_stop(incidents.CorrectedHistogram, first_batch, second_batch) == [
        (1, 6, 2),
        (2, None, 1),
        (3, 7, 1),
    ]


def test_hourly_windows_retain_late_rows(spark, run_with_stop, output):
    # The next 24 hours span a daylight saving transition in the test session's time zone.
    start = utc(2024, 10, 5, 10)
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    pre_epoch = utc(1969, 12, 31, 23, 30)
    timestamps = [(start, start), (start, start - microsecond), (None, start)]
    timestamps += [
        (start, start + day),
        (start, start + day + microsecond),
        (pre_epoch, start),
    ]
    rows = [
        (i, event_time, None, None, None, stored_at)
        for i, (event_time, stored_at) in enumerate(timestamps)
    ]
    assert run_with_stop(incidents.HourlyIncidents, rows[:3], rows[3:]) == [
        (utc(1969, 12, 31, 23), 0, 1, 0),
        (start, 2, 1, 1),
    ]
    job = incidents.HourlyIncidents(spark, output)
    quarantined_df = job.set_aside.read().select("incident_id", "timeliness")
    assert collect_sorted_rows(quarantined_df) == [
        (1, "future"),
        (2, "untimed"),
        (4, "late"),
        (5, "late"),
    ]


def test_scoring_deduplicates_requests_across_restarts(spark, run_with_stop):
    first_batch = [(1, "k", MONDAY, STAR_BODY)] * 2 + [(2, "k", MONDAY, CUT_BODY)]
    second_batch = [*first_batch, (3, "k", MONDAY, STAR_BODY)]
    assert run_with_stop(
        scoring.AnswerOnce, first_batch, second_batch, make_small_models(spark)["rf"]
    ) == [
        (1, "star", None),
        (2, None, "malformed"),
        (3, "star", None),
    ]


def test_each_request_is_counted_in_two_sliding_windows(spark, run_with_stop):
    window_start = utc(2024, 1, 1, 3)
    first_batch = [(1, "k", window_start, STAR_BODY), (2, None, window_start, CUT_BODY)]
    second_batch = [(3, "k", window_start - timedelta(seconds=1), GALAXY_BODY)]
    assert run_with_stop(
        scoring.OutcomeWindows,
        first_batch,
        second_batch,
        make_small_models(spark)["rf"],
    ) == [
        (utc(2023, 12, 31, 21), "k", 1, 0, 0, 0.0),
        (utc(2024, 1, 1), None, 1, 1, 0, None),
        (utc(2024, 1, 1), "k", 2, 0, 1, 0.5),
        (window_start, None, 1, 1, 0, None),
        (window_start, "k", 1, 0, 1, 1.0),
    ]


def test_response_log_is_idempotent_on_replay_and_processes_old_files(
    spark, tmp_path, output
):
    job = scoring.AnswerLog(spark, output, make_small_models(spark)["rf"])
    source = FileStreamSource(spark, tmp_path, job.input_table)
    source.deliver([(1, "k", MONDAY, STAR_BODY), (2, "k", MONDAY, CUT_BODY)])
    job.run(source.stream)
    # Simulate a failure between writing the responses and committing the batch to the checkpoint.
    for commit_file in Path(output, "progress", "answers", "commits").iterdir():
        commit_file.unlink()
    source.deliver([(1, "k", MONDAY, STAR_BODY)], modified_at=utc(2001, 1, 1))
    job.run(source.stream)
    assert collect_sorted_rows(job.result()) == [(1, "star", None)] * 2 + [
        (2, None, "malformed")
    ]
    assert all(
        len(json.loads(line)) == 2 for line in read_output_lines(f"{output}/answers")
    )


def test_running_stream_loads_latest_complete_model_version(spark, tmp_path, output):
    def retrain(low_label, high_label):
        rows = [
            (i, float(i % 2), high_label if i % 2 else low_label) for i in range(200)
        ]
        catalogue = Catalogue.of(
            table(spark, rows, "object_id BIGINT, b DOUBLE, type STRING")
        )
        return registry.retrain(catalogue, Search(depths=(1,), bins=(2,)))

    def send_request(request_id):
        source.deliver([(request_id, "k", MONDAY, '{"b": 1}')])
        query.processAllAvailable()

    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    retrain("galaxy", "star")
    job = scoring.AnswerWithLatestModel(spark, output, registry)
    source = FileStreamSource(spark, tmp_path, job.input_table)
    (query,) = job.start(source.stream, every="100 milliseconds")
    try:
        send_request(1)
        Path(registry.folder(2).path, "rf").mkdir(parents=True)
        send_request(2)
        assert retrain("star", "galaxy") == 3
        send_request(3)
    finally:
        query.stop()
    responses_df = job.result().select("request_id", "prediction", "model_version")
    assert collect_sorted_rows(responses_df) == [
        (1, "star", 1),
        (2, "star", 1),
        (3, "galaxy", 3),
    ]


@pytest.mark.parametrize("n_files", [1, 12])
def test_replay_restarts_between_batches_regardless_of_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    def start_and_record(*args):
        started_queries.extend(original_start(*args))
        return started_queries[-1:]

    original_start = StreamJob.start
    started_queries = []
    monkeypatch.setattr(StreamJob, "start", start_and_record)
    lines_df = table(
        spark, [(1, i, "a b a", MONDAY) for i in range(120)], "text_lines", n_files
    )
    lines_df.write.parquet(
        str(tmp_path / "text_lines.parquet"), partitionBy="line_text"
    )
    counts_df = queries.word_count_stream(spark, str(tmp_path))
    assert collect_sorted_rows(counts_df.select("word", "n")) == [
        ("a", 240),
        ("b", 120),
    ]
    assert [query.recentProgress[0].batchId for query in started_queries] == [0, 1, 2]


@pytest.mark.parametrize(
    ("job_type", "row", "expected"),
    [
        (
            incidents.CorrectedHistogram,
            lambda i, is_late: make_report(
                i + is_late, 100 * i, 6 if is_late else 5, MONDAY
            ),
            [(1, 5, 4990), (2, 6, 10)],
        ),
        (
            words.DailyTopWords,
            lambda i, is_late: (1, i, f"w{5000 - i}", MONDAY),
            [(date(2024, 1, 1), rank, f"w{4990 + rank}", 2) for rank in (1, 2)],
        ),
    ],
)
def test_small_batch_is_processed_incrementally(
    spark, tmp_path, output, job_type, row, expected
):
    job = job_type(spark, output)
    source = FileStreamSource(spark, tmp_path, job_type.input_table)
    source.deliver([row(i, False) for i in range(5000)])
    job.run(source.stream)
    original_contents = {
        path: path.read_bytes() for path in Path(output).glob("*/parts/*/*.parquet")
    }
    # Corrupt the existing part files so the next batch fails if it reads any of them.
    for path in original_contents:
        path.write_bytes(b"made unreadable by the test")
    source.deliver([row(i, True) for i in range(10)])
    (query,) = job.start(source.stream)
    query.awaitTermination()
    (state_metrics,) = query.recentProgress[0].stateOperators
    assert state_metrics.numRowsUpdated <= 10 and state_metrics.numRowsTotal > 1000
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_rows(job.result())[:2] == expected


def test_replay_of_empty_table_returns_empty_result(spark, output):
    empty_df = table(spark, [], "score_requests")
    for job_type in (scoring.AnswerLog, scoring.OutcomeWindows):
        job = job_type(
            spark, f"{output}/{job_type.__name__}", make_small_models(spark)["rf"]
        )
        assert collect_sorted_rows(replay(job, empty_df)) == []
