"""A keyed Parquet table with atomic, idempotent batch upserts."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.layout import fits_broadcast
from skytally.sources import folders

# Avoiding a shuffle of the oldest part requires scanning it twice, which pays off once it is
# this many times the combined size of the other parts.
_MOSTLY_UNCHANGED = 10


class MergeTable:
    """Merge-on-read upserts on plain Parquet, for a single writer and any number of readers.

    Each batch is written to a new directory under ``parts/`` and becomes visible once a manifest
    under ``commits/`` lists it. A failure before the commit leaves the previous snapshot intact.
    The manifest also tracks merged batches, so replayed batches are skipped.

    ``combine`` reduces the rows of each ``key`` and must be associative. It runs on read and
    during compaction, triggered when the part count exceeds ``max_parts``, so merge cost scales
    with batch size rather than table size. Omit it if batches never share a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._reader = spark.read.schema(schema)
        self._key = list(key)
        self._combine = combine
        self._max_parts = max_parts
        commits = folders.list_names(spark, f"{path}/commits")
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Key filters are pushed down to the Parquet scan."""
        return self._combined(self._state()["parts"])

    def holds(self, source: str, batch_id: int = 0) -> bool:
        """Return whether the given batch has already been merged."""
        return self._state()["merged"].get(source, -1) >= batch_id

    def merge(self, batch_df: DataFrame, source: str, batch_id: int = 0) -> bool:
        """Upsert a batch that is already reduced by key, and return whether it was new.

        A batch is identified by its ``source`` name. A source that produces multiple batches,
        such as a stream, must number them with an increasing ``batch_id``.
        """
        if self.holds(source, batch_id):
            return False
        state = self._state()
        parts = [*state["parts"], self._write_part(batch_df)]
        if len(parts) > self._max_parts:
            parts = self._fold_newest(parts)
        self._commit(state["version"] + 1, parts, {**state["merged"], source: batch_id})
        return True

    def compact(self) -> None:
        """Compact all parts into one so that reading the table is a plain scan."""
        state = self._state()
        if len(state["parts"]) > 1:
            self._commit(
                state["version"] + 1, [self._fold(state["parts"])], state["merged"]
            )

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded or uncommitted parts for a retention job to delete."""
        active_names = {part["name"] for part in self._state()["parts"]}
        names = folders.list_names(self._spark, f"{self._path}/parts")
        return [self._part_path(name) for name in names if name not in active_names]

    def _scan(self, parts: list[dict]) -> DataFrame:
        return self._reader.parquet(*[self._part_path(part["name"]) for part in parts])

    def _may_share_keys(self, parts: list[dict]) -> bool:
        return self._combine is not None and len(parts) > 1

    def _combined(self, parts: list[dict]) -> DataFrame:
        """Return one row per key. For small change sets, unaffected rows skip the shuffle."""
        if not self._may_share_keys(parts):
            return self._scan(parts)
        if _total_bytes(parts[:1]) >= _MOSTLY_UNCHANGED * _total_bytes(parts[1:]):
            changes_df = self._scan(parts[1:])
            if fits_broadcast(changes_df.select(*self._key)):
                return self._patched(self._scan(parts[:1]), changes_df)
        return self._combine(self._scan(parts))

    def _patched(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = F.broadcast(changes_df.select(*self._key))
        join_condition = [
            base_df[name].eqNullSafe(changed_keys[name]) for name in self._key
        ]
        affected_df = base_df.join(
            changed_keys, join_condition, "left_semi"
        ).unionByName(changes_df)
        return base_df.join(changed_keys, join_condition, "left_anti").unionByName(
            self._combine(affected_df)
        )

    def _fold_newest(self, parts: list[dict]) -> list[dict]:
        """Compact the newest parts, stopping at a part larger than all newer ones combined."""
        start = len(parts) - 2
        while start and parts[start - 1]["bytes"] <= _total_bytes(parts[start:]):
            start -= 1
        return [*parts[:start], self._fold(parts[start:])]

    def _fold(self, parts: list[dict]) -> dict:
        return self._write_part(self._combined(parts).sortWithinPartitions(*self._key))

    def _write_part(self, df: DataFrame) -> dict:
        name = uuid.uuid4().hex
        df.write.parquet(self._part_path(name))
        return {
            "name": name,
            "bytes": folders.size_in_bytes(self._spark, self._part_path(name)),
        }

    def _state(self) -> dict:
        while folders.exists(self._spark, self._commit_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "parts": [], "merged": {}}
        return folders.read_json(self._spark, self._commit_path(self._version))

    def _commit(
        self, version: int, parts: list[dict], last_batch_ids: dict[str, int]
    ) -> None:
        state = {"version": version, "parts": parts, "merged": last_batch_ids}
        folders.write_json(self._spark, self._commit_path(version), state)

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:012d}.json"

    def _part_path(self, name: str) -> str:
        return f"{self._path}/parts/{name}"


def _total_bytes(parts: list[dict]) -> int:
    return sum(part["bytes"] for part in parts)
