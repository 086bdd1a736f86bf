"""Read prediction requests from the supported storage formats."""

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.tables import read_with_table_schema
from skytally.sources.text_files import read_numbered_lines

REQUEST_FORMATS = ("log", "lines", "files")


def read_requests(
    spark: SparkSession, path: str, request_format: str = "log"
) -> DataFrame:
    """Read each request's ``body`` and identifying columns.

    Requests are identified by ``request_id`` in a Parquet ``log``, by ``source`` and ``line_no``
    in JSON ``lines``, and by ``source`` in ``files`` (one body per file, possibly pretty-printed).
    """
    match request_format:
        case "log":
            return read_with_table_schema(spark, path, "score_requests").select(
                "request_id", "body"
            )
        case "lines":
            return read_numbered_lines(spark, path).withColumnRenamed(
                "line_text", "body"
            )
        case "files":
            files = spark.read.text(path, wholetext=True)
            return files.selectExpr("_metadata.file_path AS source", "value AS body")
    raise ValueError(
        f"unknown request format {request_format!r}; choose from {REQUEST_FORMATS}"
    )
