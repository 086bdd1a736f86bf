"""Validate, score and monitor prediction requests, whose ``body`` is a JSON object of features.

Duplicate requests are identical in every column. Reports on distinct requests deduplicate after
decoding, when each row holds a few numbers instead of the full body.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.json_values import NULL, json_number
from skytally.functions.times import utc_hour
from skytally.operators.catalogue import GALAXY, STAR, Catalogue
from skytally.operators.histograms import rank_hours
from skytally.operators.json_objects import with_json_object
from skytally.operators.layout import create_small_dataframe, with_computed_once
from skytally.operators.order_statistics import exact_quantiles
from skytally.sources.tables import FEATURE_KEYS

# Maps each feature column to its JSON key in the request body.
REQUEST_KEYS = {key.lower(): key for key in FEATURE_KEYS}
RESPONSE_SCHEMA = "request_id BIGINT, prediction STRING, error STRING"

# A feature's validation error, derived from its raw JSON and parsed float; null if valid.
_FEATURE_ERROR_SQL = f"""CASE
    WHEN {{value}} IS NOT NULL THEN if(abs({{value}}) < float('inf'), NULL, 'not_finite')
    WHEN {{json}} IS NULL THEN 'absent'
    WHEN {{json}} = '{NULL}' THEN 'null'
    ELSE 'wrong_type'
END"""


class Model(Protocol):
    """Interface a model must implement to score requests."""

    @property
    def request_keys(self) -> Mapping[str, str]:
        """Mapping from each feature column to its JSON key in the request body."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: a class name, or null where a feature is missing or not finite."""


def decode_requests(
    requests: DataFrame, keys: Mapping[str, str] = REQUEST_KEYS
) -> DataFrame:
    """Replace ``body`` with a ``status`` and one 32-bit float column per feature.

    The status is ``malformed``, with all features null, unless the body is a single JSON object
    whose feature keys hold only numbers or null. It is ``invalid_feature`` if a feature is missing,
    null or not finite as a float; that column is then null. Otherwise it is ``valid``.
    """
    errors_sql = ", ".join(f"`{name}_fault`" for name in keys)
    status = F.expr(f"""CASE
        WHEN json IS NULL OR 'wrong_type' IN ({errors_sql}) THEN 'malformed'
        WHEN coalesce({errors_sql}) IS NOT NULL THEN 'invalid_feature'
        ELSE 'valid'
    END""")
    feature_exprs = [
        f"if(status <> 'malformed' AND `{name}_fault` IS NULL, `{name}`, NULL) AS `{name}`"
        for name in keys
    ]
    validated = with_computed_once(_validate_features(requests, keys), status=status)
    return validated.select(
        *requests.drop("body").columns, "status", *map(F.expr, feature_exprs)
    )


def score_requests(requests: DataFrame, model: Model) -> DataFrame:
    """Replace ``body`` with either a ``prediction`` or an ``error``, without a shuffle."""
    classified = model.classify(decode_requests(requests, model.request_keys))
    error = F.nullif(F.col("status"), F.lit("valid"))
    return classified.select(
        *requests.drop("body").columns, "prediction", error.alias("error")
    )


def outcomes_by_hour(requests: DataFrame, model: Model) -> DataFrame:
    """Count distinct requests, predictions and errors per UTC hour of ``sent_at``.

    Hours are ranked by descending request count.
    """
    with_hour = requests.select(
        "request_id", utc_hour(F.col("sent_at")).alias("hour"), "body"
    )
    outcomes = (
        score_requests(with_hour, model)
        .distinct()
        .groupBy("hour")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("prediction") == STAR).alias("n_star"),
            F.count_if(F.col("prediction") == GALAXY).alias("n_galaxy"),
            F.count("error").alias("n_error"),
        )
    )
    return rank_hours(outcomes).select(*outcomes.columns, "rank")


def count_errors_by_caller(
    requests: DataFrame, keys: Mapping[str, str] = REQUEST_KEYS
) -> DataFrame:
    """Count distinct requests per ``caller``, ``feature`` and ``fault``, with the last send time.

    Feature errors are ``absent``, ``null``, ``wrong_type`` or ``not_finite``. A non-object body
    yields a single ``not_an_object`` error with a null feature. Only error rows are shuffled.
    """
    feature_errors_sql = ", ".join(
        f"struct('{name}' AS feature, `{name}_fault` AS fault)" for name in keys
    )
    body_error_sql = "struct(string(NULL) AS feature, 'not_an_object' AS fault)"
    errors = F.expr(
        f"if(json IS NULL, array({body_error_sql}), array({feature_errors_sql}))"
    )
    return (
        _validate_features(requests, keys)
        .select("request_id", "caller", "sent_at", F.inline(errors))
        .where(F.isnotnull("fault"))
        .groupBy("caller", "feature", "fault")
        .agg(
            F.count_distinct("request_id").alias("n"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def feature_drift(
    requests: DataFrame, catalogue: Catalogue, tail_percent: int = 5
) -> DataFrame:
    """Count valid requests outside the catalogue's reference range, per ``caller`` and ``feature``.

    The bounds ``low`` and ``high`` are the exact quantiles that trim ``tail_percent`` of the valid
    catalogue rows from each tail. Without drift, ``outside_share`` is about both tails combined.
    """
    ranges = exact_quantiles(
        catalogue.usable(), 100, [tail_percent, 100 - tail_percent]
    )
    bounds = create_small_dataframe(
        requests.sparkSession,
        [(index, name, *ranges[name]) for index, name in enumerate(ranges)],
        "feature_no INT, feature STRING, low FLOAT, high FLOAT",
    )
    decoded = decode_requests(requests, request_keys_for(catalogue.features))
    valid_requests = decoded.where(F.col("status") == "valid").select(
        "request_id", "caller", *catalogue.features
    )
    values = catalogue.with_rows(valid_requests.distinct()).feature_values("caller")
    # Broadcast the bounds, which have only one row per feature.
    return (
        values.join(F.broadcast(bounds), "feature_no")
        .groupBy("caller", "feature", "low", "high")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("value") < F.col("low")).alias("n_below"),
            F.count_if(F.col("value") > F.col("high")).alias("n_above"),
        )
        .withColumn("outside_share", (F.col("n_below") + F.col("n_above")) / F.col("n"))
    )


def request_keys_for(features: tuple[str, ...]) -> dict[str, str]:
    """Map feature columns to request keys, defaulting to the column name for other catalogues."""
    return {name: REQUEST_KEYS.get(name, name) for name in features}


def _validate_features(requests: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add ``json`` and, per feature, a float column and ``<feature>_fault`` (null if valid)."""
    feature_cols, error_exprs = {}, []
    for name, key in keys.items():
        json_field = f"json.`{key}`"
        feature_cols[name] = json_number(F.col(json_field)).cast("float")
        error_exprs.append(
            f"{_FEATURE_ERROR_SQL.format(value=f'`{name}`', json=json_field)} AS `{name}_fault`"
        )
    # Allowing NaN makes Spark also accept +Infinity, +INF and -INF, so make those tokens invalid.
    # The replacement can also alter string values, but their content is never used here.
    sanitized = requests.withColumn(
        "body", F.expr("replace(replace(body, '+I', '+?'), '-INF', '-?')")
    )
    parsed = with_json_object(sanitized, "body", list(keys.values()), allow_nan=True)
    return parsed.withColumns(feature_cols).selectExpr("*", *error_exprs)
