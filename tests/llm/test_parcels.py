import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.parcels import PAYLOAD_SCHEMA, ShardRouter, build_records
from skytally.llm.tasks import map_batches
from tests.support import get_physical_plan, collect_sorted_rows

RECORD_DTYPE = np.dtype([("key", "i8"), ("pair", "u2", (2,))])


@pytest.mark.parametrize(("fan_out", "shuffles"), [(4096, 1), (3, 3)])
def test_colocates_records_by_key_in_single_and_multi_stage_shuffles(
    spark, monkeypatch, fan_out, shuffles
):
    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            records = build_records(
                RECORD_DTYPE, key=ids % 100 - 50, pair=np.column_stack((ids, ids + 1))
            )
            yield router.pack(records, records["key"])

    def sum_by_key(records):
        keys, key_indices = np.unique(records["key"], return_inverse=True)
        yield pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, records["pair"][:, 1])}
        )

    monkeypatch.setattr("skytally.llm.parcels._FAN_OUT", fan_out)
    router = ShardRouter("example", RECORD_DTYPE, shards=20)
    payloads = map_batches(
        spark.range(1000, numPartitions=5), pack_batches, PAYLOAD_SCHEMA
    )
    totals = router.reduce(payloads, sum_by_key, "key BIGINT, total DOUBLE")
    assert get_physical_plan(totals).count("Exchange") == shuffles
    assert collect_sorted_rows(totals) == [
        (n - 50, sum(range(n + 1, 1001, 100))) for n in range(100)
    ]
