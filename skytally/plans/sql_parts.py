"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from skytally.sources.tables import FEATURE_KEYS

FEATURES = [key.lower() for key in FEATURE_KEYS]


def for_each_feature(template: str = "{f}", separator: str = ", ") -> str:
    """Format ``template`` with each quoted feature column as ``{f}`` and join the results."""
    return separator.join(template.format(f=f'"{name}"') for name in FEATURES)


def explode_words_sql(text_expr: str) -> str:
    """Build SQL that explodes a string into one row per whitespace-separated word."""
    return rf"unnest(regexp_extract_all({text_expr}, '[^ \t\n\r\f]+'))"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def parse_time_sql(text_expr: str) -> str:
    """Build SQL that parses a string into a UTC timestamp, or null if parsing fails."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?"
    return rf"""CASE
        WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d({time_pattern})?')
            THEN try_cast({text_expr} AS TIMESTAMP)
        WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN {to_utc_sql(f"try_cast({text_expr} AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text_expr}, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace({text_expr}, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
    END"""


def hour_histogram_sql(query: str) -> str:
    """Build SQL for a ranked histogram of the ``hour`` column of ``query``."""
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, hour NULLS FIRST)::INT AS rank,
           hour::INT AS hour, count(*) AS n
    FROM ({query}) GROUP BY hour"""


def unpivot_features_sql(query: str) -> str:
    """Build SQL that unpivots the features, adding ``feature``, ``feature_no`` and ``value``."""
    return f"""
    SELECT *, unnest({FEATURES}) AS feature, unnest(range({len(FEATURES)})) AS feature_no,
           unnest([{for_each_feature()}]) AS value
    FROM ({query})"""


def auc_sql(query: str) -> str:
    """Build SQL that computes ``n_star``, ``n_galaxy`` and ``auc`` per ``part``.

    ``query`` must provide the ``part``, ``type`` and ``score`` columns.
    """
    return f"""
    SELECT part, sum(stars)::BIGINT AS n_star, sum(galaxies)::BIGINT AS n_galaxy,
           sum(stars * (galaxies_so_far - galaxies / 2)) / nullif(n_star * n_galaxy, 0) AS auc
    FROM (SELECT part, count(*) FILTER (type = 'star') AS stars,
                 count(*) FILTER (type = 'galaxy') AS galaxies,
                 sum(galaxies) OVER (PARTITION BY part ORDER BY score) AS galaxies_so_far
          FROM ({query}) GROUP BY part, score)
    GROUP BY part"""


def visited_nodes_sql(query: str) -> str:
    """Build SQL that lists the nodes on each row's decision paths through the saved trees.

    ``query`` must provide a unique ``id`` and the feature columns.
    """
    return f"""
    WITH RECURSIVE scaled AS MATERIALIZED (
        SELECT id, feature_no, value::DOUBLE / std_dev AS value
        FROM ({unpivot_features_sql(query)}) JOIN saved_scales USING (feature_no)
    ), visits AS (
        SELECT id, root.model_id, root.tree_no, 0 AS node_no, 0 AS depth
        FROM (SELECT id, unnest((SELECT list(n) FROM saved_nodes n WHERE node_no = 0)) AS root
              FROM scaled WHERE feature_no = 0)
        UNION ALL
        SELECT id, model_id, tree_no, if(value <= threshold, left_no, right_no), depth + 1
        FROM visits JOIN saved_nodes USING (model_id, tree_no, node_no)
        JOIN scaled USING (id, feature_no)
    )
    SELECT visits.*, left_no = -1 AS is_leaf, star_weight,
           star_weight / (galaxy_weight + star_weight) AS star_fraction
    FROM visits JOIN saved_nodes USING (model_id, tree_no, node_no)"""


def predictions_sql(query: str) -> str:
    """Build SQL for ``star_share``, ``star_weight`` and ``prediction`` per row and model."""
    return f"""
    SELECT id, model_id, avg(star_fraction) AS star_share, avg(star_weight) AS star_weight,
           if(round(star_share, 9) > 0.5, 'star', 'galaxy') AS prediction
    FROM ({visited_nodes_sql(query)}) WHERE is_leaf GROUP BY id, model_id"""


COMPLETE_OBJECTS = f"""
    SELECT object_id AS id, * FROM sky_objects WHERE {for_each_feature("isfinite({f})", " AND ")}"""

USABLE_OBJECTS = f"{COMPLETE_OBJECTS} AND type IN ('galaxy', 'star')"

USABLE_VALUES = unpivot_features_sql(USABLE_OBJECTS)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

REQUEST_FIELDS = f"""
    SELECT request_id, caller, sent_at, lower(key) AS feature,
           CASE WHEN kind IN {_NUMBER_TYPES} THEN try_cast(object ->> key AS FLOAT) END AS value,
           CASE WHEN object IS NULL THEN 'not_an_object'
                WHEN kind IS NULL THEN 'absent'
                WHEN kind = 'NULL' THEN 'null'
                WHEN kind NOT IN {_NUMBER_TYPES} THEN 'wrong_type'
                WHEN NOT coalesce(isfinite(value), false) THEN 'not_finite' END AS fault
    FROM (SELECT *, json_type(object, key) AS kind
          FROM (SELECT *, unnest({list(FEATURE_KEYS)}) AS key,
                       if(json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS object
                FROM (SELECT DISTINCT * FROM score_requests)))"""

_VALID_VALUES = ", ".join(
    f"if(status = 'malformed', NULL, max(value) FILTER (feature = '{name}' AND fault IS NULL))"
    f' AS "{name}"'
    for name in FEATURES
)

DECODED_REQUESTS = f"""
    SELECT request_id,
           CASE WHEN bool_or(fault IN ('not_an_object', 'wrong_type')) THEN 'malformed'
                WHEN count(fault) > 0 THEN 'invalid_feature' ELSE 'valid' END AS status,
           {_VALID_VALUES}
    FROM ({REQUEST_FIELDS}) GROUP BY request_id"""

REQUEST_PREDICTIONS = predictions_sql(
    f"SELECT request_id AS id, * FROM ({DECODED_REQUESTS}) WHERE status = 'valid'"
)

FOREST_RESPONSES = f"""
    SELECT request_id, prediction, nullif(status, 'valid') AS error
    FROM ({DECODED_REQUESTS})
    LEFT JOIN ({REQUEST_PREDICTIONS}) ON id = request_id AND model_id = 'rf'"""
