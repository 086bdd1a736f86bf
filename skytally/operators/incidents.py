"""Decode JSON incident exports and deduplicate incidents to their latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import json_values
from skytally.functions.json_values import json_integer, json_member, json_string
from skytally.functions.times import from_epoch_millis, parse_time
from skytally.operators.json_objects import with_json_object
from skytally.operators.layout import with_computed_once

EXPORT_KEYS = ("_id", "cdatetime", "area", "category", "descr")

VERSION_SCHEMA = (
    "incident_id BIGINT, cdatetime TIMESTAMP, district INT, beat STRING, category STRING, "
    "descr STRING, updated_at TIMESTAMP, report_id BIGINT"
)


def decode_export(lines: DataFrame) -> DataFrame:
    """Parse the JSON document in ``line_text`` and add its fields as typed columns.

    ``status`` is ``ok`` for a single JSON object with a 64-bit integer ``_id``; otherwise it is
    ``malformed`` and every field is null. ``time_kind`` is the raw type of ``cdatetime``: ``text``,
    a ``date`` object, a ``number`` of epoch milliseconds, ``missing`` or ``other``.
    Values of the wrong JSON type become null rather than being coerced.
    """
    parsed = with_json_object(lines, "line_text", EXPORT_KEYS)
    with_doc_id = parsed.withColumn("doc_id", json_integer(F.col("json._id")))
    is_valid = F.isnotnull("doc_id")
    documents = with_doc_id.withColumn("json", F.when(is_valid, F.col("json")))
    raw_time = F.col("json.cdatetime")
    return documents.select(
        *lines.columns,
        F.when(is_valid, "ok").otherwise("malformed").alias("status"),
        "doc_id",
        F.when(is_valid, _classify_time_value(raw_time)).alias("time_kind"),
        parse_export_time(raw_time).alias("cdatetime"),
        *export_detail_columns(),
    )


def parse_export_time(raw_time: Column) -> Column:
    """Parse a timestamp from a JSON string, a ``$date``-wrapped string or epoch milliseconds."""
    text = json_string(F.coalesce(json_member(raw_time, "$date"), raw_time))
    return F.coalesce(parse_time(text), from_epoch_millis(json_integer(raw_time)))


def export_detail_columns() -> list[Column]:
    """Extract ``district``, ``beat``, ``category`` and ``descr`` from the ``json`` struct."""
    area = F.col("json.area")
    return [
        json_integer(json_member(area, "district"), "int").alias("district"),
        json_string(json_member(area, "beat")).alias("beat"),
        json_string(F.col("json.category")).alias("category"),
        json_string(F.col("json.descr")).alias("descr"),
    ]


def stored_versions(incidents: DataFrame) -> DataFrame:
    """Convert stored incidents to the version schema, with a null ``report_id``."""
    return _to_versions(incidents, "cdatetime", "stored_at", F.lit(None).cast("bigint"))


def reported_versions(reports: DataFrame) -> DataFrame:
    """Convert valid reports to the version schema. The event time must be null or parseable."""
    valid_reports = _validate_reports(reports).where(F.isnull("reason"))
    return _to_versions(valid_reports, "happened_at", "sent_at", F.col("report_id"))


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return invalid reports, with a ``reason`` of ``no_incident_id`` or ``unreadable_time``."""
    return _validate_reports(reports).where(F.isnotnull("reason")).drop("happened_at")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the latest ``updated_at`` for each incident.

    Ties prefer reports over stored rows, then the highest ``report_id``. Using an aggregation
    instead of a window means each task shuffles one row per incident, even for skewed keys.
    """
    value_cols = [name for name in versions.columns if name != "incident_id"]
    latest_record = F.max_by(F.struct(*value_cols), F.struct("updated_at", "report_id"))
    deduplicated = versions.groupBy("incident_id").agg(latest_record.alias("newest"))
    return deduplicated.select("incident_id", "newest.*")


def _classify_time_value(raw_time: Column) -> Column:
    return (
        F.when(raw_time.isNull() | (raw_time == json_values.NULL), "missing")
        .when(json_member(raw_time, "$date").isNotNull(), "date")
        .when(json_string(raw_time).isNotNull(), "text")
        .when(json_values.is_json_integer(raw_time), "number")
        .otherwise("other")
    )


def _validate_reports(reports: DataFrame) -> DataFrame:
    reason = F.when(F.isnull("incident_id"), "no_incident_id").when(
        F.isnotnull("cdatetime") & F.isnull("happened_at"), "unreadable_time"
    )
    parsed = with_computed_once(reports, happened_at=parse_time(F.col("cdatetime")))
    return parsed.withColumn("reason", reason)


def _to_versions(
    df: DataFrame, time_col: str, updated_at_col: str, report_id: Column
) -> DataFrame:
    return df.select(
        "incident_id",
        F.col(time_col).alias("cdatetime"),
        "area.district",
        "area.beat",
        "category",
        "descr",
        F.col(updated_at_col).alias("updated_at"),
        report_id.alias("report_id"),
    )
