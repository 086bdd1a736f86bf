"""The incident collection in the JSON of document stores, with object ids and wrapped dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.json_values import json_integer, json_member, json_string
from skytally.functions.times import MAX_EPOCH_MILLIS
from skytally.operators.incidents import (
    EXPORT_KEYS,
    export_detail_columns,
    parse_export_time,
)
from skytally.operators.json_objects import with_json_object

_OBJECT_ID_DIGITS = 24
_ISO_IN_UTC = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
# A timestamp is a 64-bit count of microseconds.
_MAX_TIMESTAMP_MILLIS = (2**63 - 1) // 1000


def to_json_lines(incidents: DataFrame) -> DataFrame:
    """Each incident as one ``line_text`` of JSON. Times are rounded down to milliseconds."""
    object_id = F.lpad(F.lower(F.hex("incident_id")), _OBJECT_ID_DIGITS, "0")
    details = F.to_json(
        F.struct("area", "category", "descr"), {"ignoreNullFields": "false"}
    )
    members = [
        F.concat(F.lit('{"_id":'), F.to_json(F.struct(object_id.alias("$oid")))),
        F.concat(F.lit('"cdatetime":'), _to_extended_json_date(F.col("cdatetime"))),
        F.concat(F.lit('"stored_at":'), _to_extended_json_date(F.col("stored_at"))),
        F.substr(details, F.lit(2)),
    ]
    return incidents.select(F.concat_ws(",", *members).alias("line_text"))


def decode_dump(lines: DataFrame) -> DataFrame:
    """Add the typed fields of the document in ``line_text``, and a ``status``.

    Any one JSON object is ``ok``, whatever its ``_id`` holds; other lines are ``malformed``.
    ``doc_id`` is the text of an object id, a string or an integer, and otherwise null.
    """
    parsed = with_json_object(lines, "line_text", [*EXPORT_KEYS, "stored_at"])
    own_id = F.col("json._id")
    id_text = json_string(F.coalesce(json_member(own_id, "$oid"), own_id))
    return parsed.select(
        *lines.columns,
        F.when(F.isnotnull("json"), "ok").otherwise("malformed").alias("status"),
        F.coalesce(id_text, json_integer(own_id, "string")).alias("doc_id"),
        _from_extended_json_date(F.col("json.cdatetime")).alias("cdatetime"),
        *export_detail_columns(),
        _from_extended_json_date(F.col("json.stored_at")).alias("stored_at"),
    )


def _to_extended_json_date(instant: Column) -> Column:
    """``{"$date": ...}`` with ISO text from 1970 to 9999, and with milliseconds at other times."""
    millis = F.unix_millis(instant)
    as_number = F.struct(millis.cast("string").alias("$numberLong"))
    as_text = F.to_json(F.struct(instant.alias("$date")), _ISO_IN_UTC)
    return (
        F.when(instant.isNull(), "null")
        .when(millis.between(0, MAX_EPOCH_MILLIS), as_text)
        .otherwise(F.to_json(F.struct(as_number.alias("$date"))))
    )


def _from_extended_json_date(time: Column) -> Column:
    millis = json_string(
        json_member(json_member(time, "$date"), "$numberLong")
    ).try_cast("bigint")
    fits = millis.between(-_MAX_TIMESTAMP_MILLIS, _MAX_TIMESTAMP_MILLIS)
    return F.coalesce(parse_export_time(time), F.timestamp_millis(F.when(fits, millis)))
