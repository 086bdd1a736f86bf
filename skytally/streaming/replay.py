"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import utc_date
from skytally.sources import folders
from skytally.sources.inboxes import read_inbox, read_text_inbox
from skytally.sources.tables import write_table
from skytally.sources.text_files import write_partitioned_lines
from skytally.streaming.job import StreamJob

NUM_DELIVERIES = 3


def assign_random_delivery(deliveries: int = NUM_DELIVERIES) -> Column:
    """Assign rows to random deliveries to simulate out-of-order data and delayed duplicates."""
    return F.floor(F.rand(seed=0) * deliveries)


class Replay:
    """Stages a table's rows, unchanged, as numbered file deliveries for ``stream`` to read.

    The format is ``parquet``, ``json`` lines, or plain ``text`` partitioned by load day.
    """

    def __init__(
        self, rows: DataFrame, folder: str, delivery: Column, file_format: str
    ) -> None:
        self._spark = spark = rows.sparkSession
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        folders.make_folder(spark, self._inbox)
        with_delivery = rows.withColumn("delivery", delivery)
        if file_format == "text":
            with_day = with_delivery.withColumn("day", utc_date(F.col("loaded_at")))
            write_partitioned_lines(with_day, self._waiting, ["delivery", "day"])
            self.stream = read_text_inbox(spark, self._inbox)
            return
        if file_format == "json":
            with_delivery.write.partitionBy("delivery").json(self._waiting)
        else:
            write_table(with_delivery, self._waiting, divide_by="delivery")
        self.stream = read_inbox(spark, self._inbox, rows.schema, file_format)

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery's staged files, if any, into the inbox."""
        source = f"{self._waiting}/delivery={delivery_id}"
        if folders.exists(self._spark, source):
            folders.move(self._spark, source, f"{self._inbox}/{delivery_id}")


@contextmanager
def replaying(
    rows: DataFrame, delivery: Column, file_format: str = "parquet"
) -> Iterator[Replay]:
    """Yield a :class:`Replay` of ``rows``, staged in the shared folder until the context exits."""
    with folders.scratch_folder(rows.sparkSession) as temp_dir:
        yield Replay(rows, temp_dir, delivery, file_format)


def replay(
    job: StreamJob, rows: DataFrame, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Run ``job`` over all ``rows``, stopping and resuming it after each random delivery."""
    with replaying(rows, assign_random_delivery(deliveries)) as source:
        for delivery_id in range(deliveries):
            source.deliver(delivery_id)
            job.run(source.stream)
    return job.result()
