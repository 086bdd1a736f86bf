"""Hour-of-day histograms.

A histogram has at most 25 groups: the 24 UTC hours and null. Only partial counts are shuffled,
and every window function here runs over the small aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import to_timestamp, utc_date, utc_hour
from skytally.operators.ranking import with_rank

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
# Z-score for a 95% confidence interval.
_Z_95 = 1.96


def with_event_time(
    df: DataFrame, time_col: str, strict: bool = False, layout: str | None = None
) -> DataFrame:
    """Add ``happened_at``, its UTC ``hour`` and ``time_status`` from a time column of any type.

    The status is ``missing``, ``unreadable`` or ``ok``. With ``strict``, an unparseable value fails
    the job instead. ``layout`` is a datetime pattern for strings in a custom format.
    """
    value = F.col(time_col)
    timestamp = to_timestamp(value, df.select(value).schema[0].dataType, layout)
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("unreadable time: "), value.cast("string"))
        )
        timestamp = F.when(value.isNotNull(), F.coalesce(timestamp, parse_error))
    status = F.when(value.isNull(), "missing").when(
        F.isnull("happened_at"), "unreadable"
    )
    return df.withColumn("happened_at", timestamp).withColumns(
        {"hour": utc_hour(F.col("happened_at")), "time_status": status.otherwise("ok")}
    )


def count_hours(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n``) per ``hour`` in the output of :func:`with_event_time`.

    The count for the null hour includes the ``n_unreadable`` rows with unparseable timestamps.
    """
    return events.groupBy(*by, "hour").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("time_status") == "unreadable").alias("n_unreadable"),
    )


def rank_hours(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prepend a ``rank`` by descending count, breaking ties by ascending hour with nulls first."""
    ranked = with_rank(counts, [F.desc("n"), F.asc_nulls_first("hour")], by)
    return ranked.select("rank", *counts.columns)


def hour_histogram(df: DataFrame, time_col: str, strict: bool = False) -> DataFrame:
    """Return ``rank``, ``hour`` and ``n`` for each non-empty hour, aggregated across all days."""
    return rank_hours(
        count_hours(with_event_time(df, time_col, strict)).select("hour", "n")
    )


def grouped_hour_histogram(df: DataFrame, time_col: str, by: str) -> DataFrame:
    """Build a histogram per ``by`` group, with each hour's ``share`` and ``rank`` in its group."""
    share = F.col("n") / F.sum("n").over(Window.partitionBy(by))
    ranked = rank_hours(count_hours(with_event_time(df, time_col), [by]), [by])
    return ranked.select(by, "hour", "n", share.alias("share"), "rank")


def as_documents(histogram: DataFrame) -> DataFrame:
    """Convert a histogram to ``{_id: {hour}, N}`` documents in one partition, sorted by rank."""
    sorted_df = histogram.repartition(1).sortWithinPartitions("rank")
    return sorted_df.select(F.struct("hour").alias("_id"), F.col("n").alias("N"))


def weekly_clock_histogram(df: DataFrame, time_col: str, timezone: str) -> DataFrame:
    """Count rows (``n``) for all 168 hours of the week in ``timezone``; Monday is ``weekday`` 1."""
    local_time = F.from_utc_timestamp("happened_at", timezone)
    slot = F.weekday(utc_date(local_time)) * HOURS_PER_DAY + utc_hour(local_time)
    events = with_event_time(df, time_col).where(F.isnotnull("happened_at"))
    counts = _count_slots(
        events.select(slot.alias("slot")), DAYS_PER_WEEK * HOURS_PER_DAY
    )
    return counts.select(
        (F.col("slot") / HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        F.pmod("slot", HOURS_PER_DAY).alias("hour"),
        "n",
    )


def sampled_hour_histogram(
    df: DataFrame, time_col: str, fraction: float = 0.1, seed: int = 123
) -> DataFrame:
    """Estimate counts for all 25 groups from a Bernoulli sample, with 95% margins of error."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must lie in (0, 1], not {fraction}")
    sampled = with_event_time(df.sample(fraction=float(fraction), seed=seed), time_col)
    null_slot = F.lit(HOURS_PER_DAY)
    slots = sampled.select(F.coalesce("hour", null_slot).alias("slot"))
    weight = 1 / fraction
    return _count_slots(slots, HOURS_PER_DAY + 1).select(
        F.nullif(F.col("slot"), null_slot).alias("hour"),
        F.col("n").alias("n_sampled"),
        F.rint(F.col("n") * weight).cast("bigint").alias("n_estimate"),
        (_Z_95 * F.sqrt(F.col("n") * (weight * (weight - 1)))).alias("margin"),
    )


def _count_slots(df: DataFrame, n_slots: int) -> DataFrame:
    """Count rows (``n``) per ``slot`` in ``[0, n_slots)``, zero-filling empty slots."""
    all_slots = df.sparkSession.range(n_slots, numPartitions=1)
    zeros = all_slots.select(F.col("id").cast("int").alias("slot"), F.lit(0).alias("n"))
    ones = df.select("slot", F.lit(1).alias("n"))
    return ones.unionByName(zeros).groupBy("slot").agg(F.sum("n").alias("n"))
