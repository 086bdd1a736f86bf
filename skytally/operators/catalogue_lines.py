"""Validate and parse raw catalogue lines, given as ``file_id``, ``line_no`` and ``line_text``.

Lines are split on every semicolon, with no quoting or trimming. Line 1 of a file is its header.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.catalogue import FEATURE_TYPES
from skytally.operators.layout import with_computed_once
from skytally.sources.tables import FEATURE_KEYS

SEPARATOR = ";"
# Schema of a raw catalogue file: header names mapped to SQL types.
RAW_COLUMNS = {
    "catalog_no": "bigint",
    "camera": "int",
    **dict.fromkeys(FEATURE_KEYS, "double"),
    "type": "string",
}
# Types from narrowest to widest. Each accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A(?:[+-]?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN)\z"
_MAX_FILES_IN_ERROR = 5


def check_headers(lines: DataFrame, schema: Mapping[str, str] = RAW_COLUMNS) -> None:
    """Raise if a file's header does not match the schema, since its cells would be misread."""
    header = SEPARATOR.join(schema)
    mismatched = lines.where((F.col("line_no") == 1) & (F.col("line_text") != header))
    examples = [
        row.file_id for row in mismatched.select("file_id").take(_MAX_FILES_IN_ERROR)
    ]
    if examples:
        raise ValueError(
            f"files such as {examples} do not start with the header {header}"
        )


def decode_catalogue_lines(
    lines: DataFrame, schema: Mapping[str, str] = RAW_COLUMNS
) -> DataFrame:
    """Parse data lines into typed columns with lowercase names, plus ``status`` and ``bad_column``.

    The status is ``wrong_width``, ``bad_value`` (with the first ``bad_column``) or ``ok``. Only
    ``ok`` rows have values, and their empty cells are null. Headers and empty lines are dropped.
    """
    data_lines = lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
    cells = {name.lower(): F.get("cells", index) for index, name in enumerate(schema)}
    typed = data_lines.withColumn("cells", F.split("line_text", SEPARATOR)).withColumns(
        {
            name: _strict_cast(cell, dtype)
            for (name, cell), dtype in zip(cells.items(), schema.values())
        }
    )
    has_valid_width = F.size("cells") == len(schema)
    cast_failures = [
        F.when(F.isnull(name) & (cell != ""), name) for name, cell in cells.items()
    ]
    status = F.when(~has_valid_width, "wrong_width").when(
        F.isnotnull("bad_column"), "bad_value"
    )
    validated = typed.withColumn(
        "bad_column", F.when(has_valid_width, F.coalesce(*cast_failures))
    )
    is_ok = F.col("status") == "ok"
    return validated.withColumn("status", status.otherwise("ok")).select(
        *lines.columns,
        "status",
        "bad_column",
        *[F.when(is_ok, F.col(name)).alias(name) for name in cells],
    )


def discover_features(
    lines: DataFrame,
    width: int = len(RAW_COLUMNS),
    excluded_columns: Collection[str] = ("catalog_no", "type"),
) -> DataFrame:
    """Infer each file's schema from its lines with ``width`` cells, and flag the feature columns.

    A column gets the narrowest type that fits all its non-empty cells, or ``string`` if it has
    none. A single malformed cell can therefore exclude a feature from training; this report
    surfaces that in advance.
    """
    is_header = F.col("line_no") == 1
    cells = F.split("line_text", SEPARATOR)
    column_types = (
        with_computed_once(lines.where(~is_header), cells=cells)
        .where(F.size("cells") == width)
        .select("file_id", F.posexplode("cells").alias("index", "cell"))
        .where(F.col("cell") != "")
        .groupBy("file_id", "index")
        .agg(F.max(_narrowest_type_index(F.col("cell"))).alias("rung"))
    )
    headers = lines.where(is_header).select(
        "file_id", F.posexplode(cells).alias("index", "column_name")
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), "rung"), F.lit("string")
    )
    is_feature = inferred_type.isin(*FEATURE_TYPES) & ~F.col("column_name").isin(
        *excluded_columns
    )
    return headers.join(column_types, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        is_feature.alias("is_feature"),
    )


def _strict_cast(cell: Column, sql_type: str) -> Column:
    """Cast the cell, or return null. A plain cast would also accept padding, ``1.`` and ``inf``."""
    if sql_type == "string":
        return F.when(cell != "", cell)
    pattern = _NUMBER if sql_type == "double" else _INTEGER
    return F.when(cell.rlike(pattern), cell.try_cast(sql_type))


def _narrowest_type_index(cell: Column) -> Column:
    type_index = TYPE_WIDENING_ORDER.index
    integer_type_index = (
        F.when(
            cell.try_cast("bigint").between(-(1 << 31), (1 << 31) - 1),
            type_index("int"),
        )
        .when(cell.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return (
        F.when(cell.rlike(_INTEGER), integer_type_index)
        .when(cell.rlike(_NUMBER), type_index("double"))
        .otherwise(type_index("string"))
    )
