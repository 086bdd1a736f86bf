"""Strict JSON parsing that preserves the JSON type of each value.

``from_json`` can return any value as a string, but then ``"1.5"`` is indistinguishable from ``1.5``
and a null from a missing key. Before parsing, every string (including keys) is therefore tagged
with a colon prefix, and every null is replaced by a sentinel string. In this module, a *value* is
such an encoded string: a tagged string, ``NULL``, or the JSON of a number, boolean, array or object.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

NULL = "n:"

_KEY_PREFIX = ":"
_STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|(n)ull(?!\s*+:)'
# This key cannot collide with input keys, since those are all tagged.
_END_SENTINEL = "__end_of_text__"


def parse_envelope(text: Column, keys: Sequence[str], allow_nan: bool) -> Column:
    """Parse ``text`` in a sentinel-terminated array; read the result with :func:`unwrap_envelope`.

    On its own, ``from_json`` ignores anything after the first value. Inside the envelope, trailing
    text or extra objects either cause a syntax error or shift the sentinel's position.
    """
    schema = (
        StructType()
        .add(
            "items",
            ArrayType(_build_object_schema(keys).add(_END_SENTINEL, BooleanType())),
        )
        .add("corrupt", StringType())
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "corrupt",
    }
    tagged_text = F.regexp_replace(text, _STRING_OR_NULL, f'"$2{_KEY_PREFIX}$1"')
    envelope = F.concat(
        F.lit('{"items":['), tagged_text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    return F.from_json(envelope, schema, options)


def unwrap_envelope(envelope: Column, keys: Sequence[str]) -> Column:
    """Return a struct with one value per key, or null unless the text was a single JSON object."""
    items = envelope["items"]
    is_valid = (
        envelope["corrupt"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_END_SENTINEL]
    )
    untagged_schema = _build_object_schema(keys, tag="").add(
        _END_SENTINEL, BooleanType()
    )
    return F.when(is_valid, F.get(items, 0)).cast(untagged_schema)


def json_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other value."""
    return F.when(value.startswith(_KEY_PREFIX), F.substr(value, F.lit(2)))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    # The parser returns NaN and +/-Infinity in quotes.
    return F.btrim(value, F.lit('"')).try_cast("double")


def is_json_integer(value: Column) -> Column:
    """Check whether the value is a JSON number of any length with no fraction or exponent."""
    return value.rlike(r"\A-?\d+\z")


def json_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Cast a JSON integer to ``sql_type``, returning null on overflow or for any other value."""
    return F.when(is_json_integer(value), value.try_cast(sql_type))


def json_member(value: Column, key: str) -> Column:
    """Return the value for ``key``, or null if it is missing or ``value`` is not a JSON object."""
    return F.from_json(
        F.when(value.startswith("{"), value), _build_object_schema([key])
    )[_KEY_PREFIX + key]


def _build_object_schema(keys: Sequence[str], tag: str = _KEY_PREFIX) -> StructType:
    return StructType([StructField(tag + key, StringType()) for key in keys])
