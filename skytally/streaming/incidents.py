"""Hourly counts over incident and report streams with late, duplicate or corrected records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.times import utc_hour
from skytally.operators.histograms import rank_hours, with_event_time
from skytally.operators.incidents import reported_versions
from skytally.operators.layout import cached
from skytally.sources.merge_table import MergeTable
from skytally.sources.tables import SCHEMAS
from skytally.streaming.job import (
    STREAM_SOURCE,
    StreamJob,
    deduplicate_stream,
    merge_into,
)
from skytally.streaming.newest_hours import hour_count_deltas

LATE_AFTER = timedelta(hours=24)

_TIMELINESS_CATEGORIES = ("on_time", "late", "future")


class _HistogramJob(StreamJob):
    """Base class for jobs that store an hourly histogram as per-batch deltas."""

    input_table = "incident_reports"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._histogram = MergeTable(
            spark, f"{output}/histogram", "hour INT, n BIGINT", ["hour"], _sum_by_hour
        )

    def result(self) -> DataFrame:
        return rank_hours(self._histogram.read().where(F.col("n") > 0))


class ReportHistogram(_HistogramJob):
    """Counts distinct reports per UTC hour of day; missing or invalid times count under null."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reports = with_event_time(stream, "cdatetime").select("report_id", "hour")
        increments = deduplicate_stream(reports, "report_id").withColumn("n", F.lit(1))
        return {"histogram": merge_into(increments, self._histogram, _sum_by_hour)}


class CorrectedHistogram(_HistogramJob):
    """Counts incidents per UTC hour of day, using the latest report for each incident."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        versions = reported_versions(stream).withColumn(
            "hour", utc_hour(F.col("cdatetime"))
        )
        return {
            "histogram": merge_into(
                hour_count_deltas(versions), self._histogram, _sum_by_hour
            )
        }


class HourlyIncidents(StreamJob):
    """Counts on-time, late and future incidents in hourly tumbling windows of ``cdatetime``.

    Timeliness compares ``cdatetime`` with ``stored_at``, so it is independent of processing time.
    Late and future rows, and rows with no event time, are also stored in full in the quarantine
    table ``set_aside``. Each batch is read once for both tables, and no state store is used.
    """

    input_table = "incidents"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._windows = MergeTable(
            spark,
            f"{output}/windows",
            "window_start TIMESTAMP, n_on_time BIGINT, n_late BIGINT, n_future BIGINT",
            ["window_start"],
            _sum_by_window,
        )
        schema = f"{SCHEMAS[self.input_table]}, timeliness STRING"
        self.set_aside = MergeTable(
            spark, f"{output}/set_aside", schema, ["incident_id"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Subtracting timestamps directly would depend on the session time zone across DST changes.
        delay_micros = F.unix_micros("stored_at") - F.unix_micros("cdatetime")
        classified = stream.withColumn(
            "timeliness",
            F.when(F.isnull("cdatetime"), "untimed")
            .when(delay_micros < 0, "future")
            .when(delay_micros > LATE_AFTER // timedelta(microseconds=1), "late")
            .otherwise("on_time"),
        )
        quarantine_record = F.when(
            F.col("timeliness") != "on_time", F.struct("*")
        ).alias("aside")
        projected = classified.select("cdatetime", "timeliness", quarantine_record)
        return {"windows": projected.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._windows.read()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        counts = [
            F.count_if(F.col("timeliness") == category).alias(f"n_{category}")
            for category in _TIMELINESS_CATEGORIES
        ]
        with cached(batch):
            windows = batch.groupBy(
                F.window("cdatetime", "1 hour").start.alias("window_start")
            )
            self._windows.merge(windows.agg(*counts), STREAM_SOURCE, batch_id)
            quarantined = batch.where(F.isnotnull("aside")).select("aside.*")
            self.set_aside.merge(quarantined, STREAM_SOURCE, batch_id)


def _sum_by_window(counts: DataFrame) -> DataFrame:
    sums = [
        F.sum(f"n_{category}").alias(f"n_{category}")
        for category in _TIMELINESS_CATEGORIES
    ]
    return counts.groupBy("window_start").agg(*sums)


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour").agg(F.sum("n").alias("n"))
