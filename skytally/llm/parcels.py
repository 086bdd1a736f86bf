"""Shuffle many small records as compressed payloads, one per batch and destination.

The overhead of a shuffle row far exceeds a 20-byte record, so records with the same destination are
packed together. The caller must choose enough shards for each to fit in memory. When there are too
many shards for a batch to fill their payloads, records are first routed to a shard range and
repacked there.

A retried task must produce identical payloads, so its input must be materialized or sorted.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import mix_hash64, run_starts
from skytally.llm.frames import shuffle_partitions
from skytally.llm.tasks import Batches, map_batches, iter_row_groups

PAYLOAD_SCHEMA = "kind STRING, shard INT, payload BINARY"

_FAN_OUT = 4096
_ARROW_PAYLOAD_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.int32(), "payload": pa.binary()}
)


def compute_num_shards(df: DataFrame, total_units: int, units_per_shard: int) -> int:
    """Return enough shards for ``total_units`` of work, as a multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(df)
    return num_partitions * (1 + total_units // (num_partitions * units_per_shard))


class ShardRouter:
    """Hash-partitions records of one ``kind``, with NumPy dtype ``layout``, into ``shards`` shards."""

    def __init__(self, kind: str, layout: np.dtype, shards: int) -> None:
        self._kind = kind
        self._layout = layout
        self._shards = shards
        # Number of shards that one payload covers at each shuffle stage.
        self._spans = [1]
        while shards > self._spans[0] * _FAN_OUT:
            self._spans.insert(0, self._spans[0] * _FAN_OUT)

    def pack(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into payloads, routing equal 64-bit ``keys`` to the same shard."""
        return self._pack(
            records, (mix_hash64(keys) % self._shards).astype(np.uint32), self._spans[0]
        )

    def reduce(
        self,
        payloads: DataFrame,
        reduce_fn: Callable[[np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle the payloads of this kind and call ``reduce_fn`` on the records of each shard."""
        payloads = self._own(payloads)
        for span, next_span in pairwise(self._spans):
            salted_shard = F.col("shard") + F.pmod(F.hash("payload"), F.lit(span))
            repack = partial(self._relay, span, next_span)
            payloads = self._gather(
                payloads.withColumn("shard", salted_shard), span, repack, PAYLOAD_SCHEMA
            )
        return self._gather(payloads, 1, lambda _, records: reduce_fn(records), schema)

    def rows(self, payloads: DataFrame) -> DataFrame:
        """Unpack the records of this kind into rows of BIGINT columns, without a shuffle."""
        names = self._layout.names

        def unpack_batches(batches: Batches) -> Batches:
            for batch in batches:
                for payload in batch["payload"]:
                    records = self._unpack(payload.as_py(), self._spans[0])
                    yield pa.record_batch(
                        {name: records[name].astype(np.int64) for name in names}
                    )

        schema = ", ".join(f"{name} BIGINT" for name in names)
        return map_batches(self._own(payloads), unpack_batches, schema)

    def _own(self, payloads: DataFrame) -> DataFrame:
        return payloads.where(F.col("kind") == self._kind).select("shard", "payload")

    def _gather(
        self,
        payloads: DataFrame,
        span: int,
        shard_fn: Callable[[int, np.ndarray], Batches],
        schema: str,
    ) -> DataFrame:
        def process_shards(batches: Batches) -> Batches:
            for shard, rows in iter_row_groups(batches, "shard"):
                records = np.concatenate(
                    [self._unpack(row["payload"], span) for row in rows]
                )
                yield from shard_fn(shard, records)

        partitioned = payloads.repartitionById(
            shuffle_partitions(payloads), F.col("shard")
        )
        return map_batches(
            partitioned.sortWithinPartitions("shard"), process_shards, schema
        )

    def _relay(
        self, span: int, next_span: int, salted_shard: int, records: np.ndarray
    ) -> Batches:
        yield self._pack(
            records,
            salted_shard - salted_shard % span + records["shard_in_span"],
            next_span,
        )

    def _pack(
        self, records: np.ndarray, shards: np.ndarray, span: int
    ) -> pa.RecordBatch:
        base_shards = (shards // span * span).astype(np.min_scalar_type(self._shards))
        order = np.argsort(base_shards, kind="stable")
        base_shards = base_shards[order]
        starts = run_starts(base_shards).tolist()
        columns = [records[name][order] for name in self._layout.names]
        if span > 1:
            columns.append(shards[order] % span)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(b"".join([column[start:end].tobytes() for column in columns]))
            for start, end in pairwise([*starts, len(base_shards)])
        ]
        kinds = [self._kind] * len(starts)
        return pa.record_batch(
            [kinds, base_shards[starts].astype(np.int32), payloads],
            _ARROW_PAYLOAD_SCHEMA,
        )

    def _unpack(self, payload: bytes, span: int) -> np.ndarray:
        layout = self._layout
        buffer = zstandard.decompress(payload)
        if span > 1:
            layout = np.dtype([*layout.descr, ("shard_in_span", "u4")])
        records = np.empty(len(buffer) // layout.itemsize, layout)
        for name, (field_dtype, offset) in layout.fields.items():
            records[name] = np.frombuffer(
                buffer, field_dtype, len(records), offset * len(records)
            )
        return records


def build_records(layout: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``columns``, sized by the first one. Other fields are zero."""
    records = np.zeros(len(next(iter(columns.values()))), layout)
    for name, column in columns.items():
        records[name] = column
    return records
