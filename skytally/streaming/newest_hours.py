"""Track the hour of each incident's latest report in Spark's keyed state."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_NULL_HOUR = 24
# Up to 256 consecutive IDs share a state entry to amortize the Python call overhead.
_GROUP_BITS = 8
_VERSION_SCHEMA = "incident_id BIGINT, updated_at BIGINT, report_id BIGINT, hour BIGINT"


def hour_count_deltas(versions: DataFrame) -> DataFrame:
    """Compute each batch's incident count delta ``n`` per ``hour`` from a stream of versions.

    Each task shuffles only its latest version of an incident, and a batch reads state only for
    the incidents it contains. Requires update mode.
    """
    numeric_versions = versions.select(
        "incident_id",
        F.unix_micros("updated_at").alias("updated_at"),
        "report_id",
        F.coalesce("hour", F.lit(_NULL_HOUR)).cast("bigint").alias("hour"),
    )
    deltas = (
        numeric_versions.mapInPandas(_deduplicate_locally, _VERSION_SCHEMA)
        .withColumn("group", F.shiftright("incident_id", _GROUP_BITS))
        .groupBy("group")
        .applyInPandasWithState(
            _update_state,
            "hour INT, n BIGINT",
            "versions BINARY",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return deltas.withColumn("hour", F.nullif("hour", F.lit(_NULL_HOUR)))


def _deduplicate_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(_latest_versions(batch.to_numpy()), columns=batch.columns)


def _update_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = previous = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, 4)
    for batch in batches:
        latest = _latest_versions(
            np.concatenate((latest, batch.drop(columns="group").to_numpy()))
        )
    state.update((latest.tobytes(),))
    new_counts, old_counts = (
        np.bincount(rows[:, -1], minlength=_NULL_HOUR + 1)
        for rows in (latest, previous)
    )
    changed_hours = np.flatnonzero(new_counts != old_counts)
    yield pd.DataFrame(
        {
            "hour": changed_hours.astype(np.int32),
            "n": (new_counts - old_counts)[changed_hours],
        }
    )


def _latest_versions(versions: np.ndarray) -> np.ndarray:
    """Sort rows lexicographically and return the last row for each incident."""
    ordered = versions[np.lexsort(versions.T[::-1])]
    is_last = np.ones(len(ordered), bool)
    is_last[:-1] = ordered[1:, 0] != ordered[:-1, 0]
    return ordered[is_last]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
