"""Helpers shared by the tests."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from skytally.operators.layout import create_small_dataframe
from skytally.sources.tables import SCHEMAS, table_path


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def table(spark, rows, schema, partitions=3):
    """Create a repartitioned DataFrame. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return create_small_dataframe(spark, rows, SCHEMAS.get(schema, schema)).repartition(
        partitions
    )


def make_lines_df(spark, lines):
    """Create a DataFrame with ``line_no`` (1-based) and ``line_text`` columns."""
    return table(spark, enumerate(lines, start=1), "line_no BIGINT, line_text STRING")


def read_output_lines(directory):
    """Read the lines of a directory's part files in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    if labels.all() or not labels.any():
        return None
    pos_scores = scores[labels][:, None]
    neg_scores = scores[~labels]
    return float(((pos_scores > neg_scores) + 0.5 * (pos_scores == neg_scores)).mean())


def collect_sorted_rows(df):
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    return _get_sorted_rows(df.toArrow())


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        # DuckDB's operator cache intermittently fails an internal assertion on recursive queries.
        connection.execute("SET enable_caching_operators = false")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_result(df, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_close(_get_sorted_rows(actual), _get_sorted_rows(expected))


def assert_rows_close(actual, expected):
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _close(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_column_types(arrow_table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]


def _get_sorted_rows(arrow_table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row):
    return [
        (
            value is not None,
            round(float(value), 6) if isinstance(value, float) else value,
        )
        for value in row
    ]


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right
