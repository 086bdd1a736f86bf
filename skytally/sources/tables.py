"""Schemas, readers and writers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.session import temporary_defaults

# The ten measurements of a sky object, in feature order, named as in requests and raw catalogue
# files. Typed tables use the same names in lowercase.
FEATURE_KEYS = (
    "expAB_z",
    "i",
    "q_r",
    "modelFlux_r",
    "expAB_i",
    "expRad_u",
    "q_g",
    "psfMag_z",
    "dec",
    "psfMag_r",
)

_FEATURES = ", ".join(f"`{key.lower()}` DOUBLE" for key in FEATURE_KEYS)
_INCIDENT_DETAILS = (
    "area STRUCT<district: INT, beat: STRING>, category STRING, descr STRING"
)

SCHEMAS = {
    "text_lines": "file_id BIGINT, line_no BIGINT, line_text STRING, loaded_at TIMESTAMP",
    "tuple_lines": "line_no BIGINT, line_text STRING",
    "tab_lines": "run_id BIGINT, line_no BIGINT, line_text STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ",
    "incidents": (
        f"incident_id BIGINT, cdatetime TIMESTAMP, {_INCIDENT_DETAILS}, stored_at TIMESTAMP"
    ),
    "incident_reports": (
        f"report_id BIGINT, incident_id BIGINT, cdatetime STRING, {_INCIDENT_DETAILS}, "
        "sent_at TIMESTAMP"
    ),
    "incident_export": "line_no BIGINT, line_text STRING",
    "sky_objects": f"object_id BIGINT, {_FEATURES}, type STRING, sky_field STRING",
    "sky_csv_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "score_requests": "request_id BIGINT, caller STRING, sent_at TIMESTAMP, body STRING",
    "saved_scales": "feature STRING, feature_no INT, json_key STRING, std_dev DOUBLE",
    "saved_nodes": (
        "model_id STRING, tree_no INT, node_no INT, feature_no INT, threshold DOUBLE, "
        "left_no INT, right_no INT, galaxy_weight DOUBLE, star_weight DOUBLE"
    ),
}

# Outputs are partitioned by low-cardinality columns. Keeping one writer open per partition value
# avoids a per-task sort of all output rows.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files with the named table's schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def write_table(df: DataFrame, path: str, divide_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back.

    If ``divide_by`` is set, the output is partitioned by that column. Each partition directory
    ``path/<column>=<value>`` can be read as a standalone table.
    """
    with temporary_defaults(
        df.sparkSession, _PARTITIONED_WRITE_SETTINGS if divide_by else {}
    ):
        df.write.parquet(path, partitionBy=divide_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_status(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write parsed lines partitioned by ``status`` in a single pass, and return all rows.

    ``path/status=ok`` is the typed table. Only rejected rows retain their raw ``line_text``.
    """
    rejected_text = F.when(F.col("status") != "ok", F.col("line_text"))
    return write_table(
        parsed_df.withColumn("line_text", rejected_text), path, divide_by="status"
    )
