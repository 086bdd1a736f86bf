"""Parse a text column as JSON objects, once per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.json_values import unwrap_envelope, parse_envelope
from skytally.operators.layout import with_computed_once


def with_json_object(
    df: DataFrame, text_col: str, keys: Sequence[str], allow_nan: bool = False
) -> DataFrame:
    """Add a ``json`` struct with a field per key, or null if ``text_col`` is not one JSON object.

    Keys are top-level and case-sensitive. Unlisted keys are ignored, and duplicate keys take the
    last value. ``allow_nan`` accepts unquoted ``NaN``, ``Infinity`` and ``-Infinity`` as numbers.
    """
    parsed = with_computed_once(
        df, json=parse_envelope(F.col(text_col), keys, allow_nan)
    )
    return parsed.withColumn("json", unwrap_envelope(F.col("json"), keys))
