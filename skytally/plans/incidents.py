"""Queries that aggregate incidents by time and maintain the incident collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw, assign_split
from skytally.jobs import incidents as jobs
from skytally.operators import histograms
from skytally.operators.layout import repartition_for_parallelism
from skytally.plans.sql_parts import hour_histogram_sql, to_utc_sql, parse_time_sql
from skytally.sources import text_files
from skytally.sources.folders import scratch_folder, work_folder
from skytally.sources.tables import read_table, write_table

_INCIDENT_HOURS = (
    f"SELECT area.district, hour({to_utc_sql('cdatetime')})::INT AS hour FROM incidents"
)


def hour_histogram_from_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per UTC hour of day, ranked by descending count."""
    incidents = read_table(spark, data_dir, "incidents")
    output_dir = work_folder(spark, "hours")
    return jobs.publish_hour_histogram(incidents, "cdatetime", output_dir).histogram


HOUR_HISTOGRAM_FROM_DATES_SQL = hour_histogram_sql(_INCIDENT_HOURS)


def hour_histogram_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows per UTC hour of their timestamp string, ranked by descending count."""
    reports = read_table(spark, data_dir, "incident_reports")
    return jobs.publish_hour_histogram(
        reports, "cdatetime", work_folder(spark, "hours")
    ).histogram


HOUR_HISTOGRAM_FROM_TEXT_SQL = hour_histogram_sql(
    f"SELECT hour({parse_time_sql('cdatetime')}) AS hour FROM incident_reports"
)


def event_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged events per hour of day, treating their timezone-naive timestamps as UTC."""
    return histograms.hour_histogram(read_table(spark, data_dir, "events"), "ts")


EVENT_HOUR_HISTOGRAM_SQL = hour_histogram_sql("SELECT hour(ts) AS hour FROM events")


def hour_histogram_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per district and UTC hour, ranked by descending count in each district."""
    incidents = read_table(spark, data_dir, "incidents").select(
        "area.district", "cdatetime"
    )
    return histograms.grouped_hour_histogram(incidents, "cdatetime", "district")


HOUR_HISTOGRAM_BY_DISTRICT_SQL = f"""
    SELECT district, hour, n, n / sum(n) OVER (PARTITION BY district) AS share,
           row_number() OVER (PARTITION BY district ORDER BY n DESC, hour NULLS FIRST)::INT AS rank
    FROM (SELECT district, hour, count(*) AS n FROM ({_INCIDENT_HOURS}) GROUP BY ALL)"""


def local_hour_by_weekday(
    spark: SparkSession, data_dir: str, time_zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Count incidents per local weekday and hour, accounting for daylight saving time."""
    incidents = read_table(spark, data_dir, "incidents")
    return histograms.weekly_clock_histogram(incidents, "cdatetime", time_zone)


LOCAL_HOUR_BY_WEEKDAY_SQL = """
    SELECT weekday::INT AS weekday, hour::INT AS hour, count(wall_clock) AS n
    FROM (SELECT weekday, unnest(range(24)) AS hour FROM range(1, 8) days(weekday))
    LEFT JOIN (SELECT timezone('America/Los_Angeles', cdatetime) AS wall_clock FROM incidents)
        ON isodow(wall_clock) = weekday AND hour(wall_clock) = hour
    GROUP BY ALL"""


def hour_histogram_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hour histogram from a 10% random sample of incidents, with margins of error."""
    return histograms.sampled_hour_histogram(
        read_table(spark, data_dir, "incidents"), "cdatetime"
    )


def report_times_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports and parse each timestamp string into an event time and UTC hour."""
    reports = read_table(spark, data_dir, "incident_reports").distinct()
    output_dir = work_folder(spark, "reports")
    parsed_df = write_table(
        histograms.with_event_time(reports, "cdatetime"), output_dir
    )
    status = F.col("time_status").alias("status")
    return parsed_df.select("report_id", "cdatetime", status, "happened_at", "hour")


REPORT_TIMES_CONVERT_SQL = f"""
    SELECT report_id, cdatetime,
           CASE WHEN cdatetime IS NULL THEN 'missing' WHEN happened_at IS NULL THEN 'unreadable'
                ELSE 'ok' END AS status,
           happened_at, hour(happened_at)::INT AS hour
    FROM (SELECT DISTINCT report_id, cdatetime, {parse_time_sql("cdatetime")} AS happened_at
          FROM incident_reports)"""


def export_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the JSON export into a typed document, flagging malformed lines."""
    lines = repartition_for_parallelism(read_table(spark, data_dir, "incident_export"))
    return jobs.load_export(lines, work_folder(spark, "documents")).select(
        "line_no", "status", "doc_id", "time_kind", "cdatetime", "district", "category"
    )


EXPORT_DOCUMENTS_LOAD_SQL = f"""
    WITH documents AS (
        SELECT line_no, doc, try_cast(doc ->> '_id' AS BIGINT) AS doc_id,
               CASE WHEN coalesce(json_type(doc, 'cdatetime'), 'NULL') = 'NULL' THEN 'missing'
                    WHEN json_exists(doc, '/cdatetime/$date') THEN 'date'
                    WHEN json_type(doc, 'cdatetime') = 'VARCHAR' THEN 'text'
                    WHEN json_type(doc, 'cdatetime') LIKE '%BIGINT' THEN 'number'
                    ELSE 'other' END AS time_kind,
               coalesce(doc ->> '/cdatetime/$date', doc ->> 'cdatetime') AS time_text
        FROM (SELECT line_no, try_cast(line_text AS JSON) AS doc FROM incident_export)
        WHERE json_type(doc, '_id') LIKE '%BIGINT' AND doc_id IS NOT NULL
    )
    SELECT line_no, if(doc IS NULL, 'malformed', 'ok') AS status, doc_id, time_kind,
           CASE WHEN time_kind <> 'number' THEN {parse_time_sql("time_text")}
                WHEN try_cast(time_text AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                    THEN epoch_ms(try_cast(time_text AS BIGINT)) END AS cdatetime,
           CASE WHEN json_type(doc, '/area/district') LIKE '%BIGINT'
                THEN try_cast(doc ->> '/area/district' AS INT) END AS district,
           CASE WHEN json_type(doc, 'category') = 'VARCHAR' THEN doc ->> 'category' END AS category
    FROM incident_export LEFT JOIN documents USING (line_no)"""


def hour_histogram_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported JSON documents per UTC hour, handling date, string and numeric timestamps."""
    with text_files.as_text_files(
        read_table(spark, data_dir, "incident_export")
    ) as source_path:
        lines = text_files.read_lines(spark, source_path)
        return jobs.publish_export_histogram(lines, work_folder(spark, "export-hours"))


HOUR_HISTOGRAM_FROM_EXPORT_SQL = hour_histogram_sql(
    f"SELECT hour(cdatetime) AS hour FROM ({EXPORT_DOCUMENTS_LOAD_SQL}) WHERE status = 'ok'"
)


def incidents_dump_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip incidents through a document-store dump and return each with its UTC hour."""
    with scratch_folder(spark) as temp_dir:
        jobs.dump_incidents(
            repartition_for_parallelism(read_table(spark, data_dir, "incidents")),
            f"{temp_dir}/dump",
        )
        restored_df = jobs.restore_incidents(
            spark, f"{temp_dir}/dump", work_folder(spark, "restored")
        )
    return restored_df.select(
        "doc_id",
        "cdatetime",
        "hour",
        "district",
        "beat",
        "category",
        "descr",
        "stored_at",
    )


_WHOLE_MILLIS = "make_timestamp(epoch_us({0}) - (epoch_us({0}) % 1000 + 1000) % 1000)"

INCIDENTS_DUMP_AND_RESTORE_SQL = f"""
    SELECT lpad(lower(hex(incident_id)), 24, '0') AS doc_id,
           {_WHOLE_MILLIS.format("cdatetime")} AS cdatetime,
           hour({to_utc_sql("cdatetime")})::INT AS hour, area.district, area.beat, category, descr,
           {_WHOLE_MILLIS.format("stored_at")} AS stored_at
    FROM incidents"""


def incidents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report feed in two batches and return the latest version of each incident."""
    collection = jobs.IncidentCollection(spark, work_folder(spark, "incidents"))
    collection.start_from(read_table(spark, data_dir, "incidents"))
    reports = read_table(spark, data_dir, "incident_reports")
    batch_weights = {"first": 1, "second": 1}
    assigned_batch = assign_split(
        random_draw(F.col("report_id"), seed=0), batch_weights
    )
    for batch_id in batch_weights:
        collection.add_reports(reports.where(assigned_batch == batch_id), batch_id)
    collection.table.compact()
    return collection.table.read()


INCIDENTS_UPSERT_SQL = f"""
    SELECT incident_id, happened_at AS cdatetime, area.district, area.beat, category, descr,
           {to_utc_sql("written_at")} AS updated_at, report_id
    FROM (SELECT incident_id, {to_utc_sql("cdatetime")} AS happened_at, area, category, descr,
                 stored_at AS written_at, NULL::BIGINT AS report_id FROM incidents
          UNION ALL
          SELECT incident_id, {parse_time_sql("cdatetime")} AS happened_at, area, category, descr,
                 sent_at, report_id FROM incident_reports
          WHERE incident_id IS NOT NULL AND (cdatetime IS NULL OR happened_at IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY written_at DESC, report_id DESC NULLS LAST) = 1"""
