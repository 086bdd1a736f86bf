"""Build hour histograms from document collections, exports and dumps, and merge the report feed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_hour
from skytally.operators import document_dump, histograms, incidents
from skytally.operators.layout import checkpoint_to_shared_folder
from skytally.sources.folders import fail_if_exists
from skytally.sources.merge_table import MergeTable
from skytally.sources.tables import SCHEMAS, write_by_status
from skytally.sources.text_files import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HourReport:
    """A ranked histogram and the number of unparseable timestamps in its null-hour bucket."""

    histogram: DataFrame
    n_unreadable: int


def publish_hour_histogram(
    documents: DataFrame,
    time_col: str,
    output_path: str,
    strict: bool = False,
    time_format: str | None = None,
) -> HourReport:
    """Count documents per UTC hour of ``time_col`` and write ``{_id: {hour}, N}``, busiest first.

    The column may hold dates, strings or epoch milliseconds. With ``strict``, an unparseable value
    fails the job before anything is written. ``time_format`` is a datetime pattern for strings in
    a custom format.
    """
    fail_if_exists(documents.sparkSession, output_path)
    events = histograms.with_event_time(documents, time_col, strict, time_format)
    counts = checkpoint_to_shared_folder(histograms.count_hours(events))
    n_unreadable = sum(row.n_unreadable for row in counts.collect())
    if n_unreadable:
        log.warning("%d values of %s were unreadable", n_unreadable, time_col)
    return HourReport(_publish_histogram(counts, output_path), n_unreadable)


def publish_export_histogram(
    lines: DataFrame, output_path: str, allow_any_id: bool = False
) -> DataFrame:
    """Count the documents of a JSON export per UTC hour and write ``output_path/histogram``.

    Malformed lines go to ``output_path/lines/status=malformed``. The same pass stores the hour of
    each valid document, so the export is parsed once and no text is shuffled. Documents require an
    integer ``_id`` unless ``allow_any_id`` is set, which accepts any JSON object, as in a document
    store dump.
    """
    fail_if_exists(lines.sparkSession, output_path)
    decode = document_dump.decode_dump if allow_any_id else incidents.decode_export
    hours = decode(lines).select(
        utc_hour(F.col("cdatetime")).alias("hour"), "line_text", "status"
    )
    documents = write_by_status(hours, f"{output_path}/lines").where(
        F.col("status") == "ok"
    )
    return _publish_histogram(
        documents.groupBy("hour").agg(F.count("*").alias("n")),
        f"{output_path}/histogram",
    )


def load_export(lines: DataFrame, output_path: str) -> DataFrame:
    """Write typed documents to ``output_path/status=ok`` and bad lines to ``status=malformed``."""
    return write_by_status(incidents.decode_export(lines), output_path)


def dump_incidents(collection: DataFrame, output_path: str) -> None:
    """Write incidents as a JSON Lines document store dump."""
    document_dump.to_json_lines(collection).write.text(output_path)


def restore_incidents(
    spark: SparkSession, dump_path: str, output_path: str
) -> DataFrame:
    """Load a dump into ``output_path/documents`` and write hour counts to ``output_path/histogram``.

    Returns the typed documents, each with its UTC ``hour``. Lines that are not JSON objects are
    quarantined under ``status=malformed``.
    """
    fail_if_exists(spark, output_path)
    decoded = document_dump.decode_dump(read_lines(spark, dump_path))
    valid_rows = write_by_status(decoded, f"{output_path}/documents").where(
        F.col("status") == "ok"
    )
    documents = valid_rows.drop("status", "line_text").withColumn(
        "hour", utc_hour(F.col("cdatetime"))
    )
    _publish_histogram(
        documents.groupBy("hour").agg(F.count("*").alias("n")),
        f"{output_path}/histogram",
    )
    return documents


class IncidentCollection:
    """Stores each incident's latest version in ``path/incidents``, rejects in ``path/rejected``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark,
            f"{path}/incidents",
            incidents.VERSION_SCHEMA,
            ["incident_id"],
            incidents.newest_versions,
        )
        self.rejected = MergeTable(
            spark,
            f"{path}/rejected",
            f"{SCHEMAS['incident_reports']}, reason STRING",
            ["report_id"],
            lambda reports: reports.distinct(),
        )

    def start_from(self, initial_incidents: DataFrame) -> None:
        """Initialize the table from the date-typed collection, unless it was already loaded."""
        self.table.merge(incidents.stored_versions(initial_incidents), "start")

    def add_reports(self, reports: DataFrame, batch_id: str) -> None:
        """Upsert a batch of reports. Replays, duplicates and batch order do not affect the result."""
        source_id = f"reports {batch_id}"
        self.rejected.merge(incidents.rejected_reports(reports).distinct(), source_id)
        self.table.merge(
            incidents.newest_versions(incidents.reported_versions(reports)), source_id
        )


def _publish_histogram(counts: DataFrame, output_path: str) -> DataFrame:
    histogram = histograms.rank_hours(counts.select("hour", "n"))
    histograms.as_documents(histogram).write.json(output_path, ignoreNullFields=False)
    return histogram
