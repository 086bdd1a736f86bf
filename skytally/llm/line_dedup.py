"""Remove boilerplate lines based on the fraction of a site's pages that contain them.

Uses only built-in DataFrame functions. Large sites and very common lines are never collected into a
single task: lines are counted with partial aggregation, and the counts are joined back per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import null_safe_join, deduplicate_by_id, materialize
from skytally.sources.folders import scratch_folder


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``max_ratio`` of the ``host``'s pages.

    A line must also appear on at least ``min_pages`` pages, so small sites don't lose all their
    text. Lines are split on line feeds and trimmed for comparison, and each counts once per page.
    Blank lines and lines exactly at the ratio are kept. Returns ``page_id``, ``host``, the
    remaining ``text``, and the page's ``n_lines`` and ``n_dropped``.

    Null text is treated as empty, with no lines, and texts are never truncated. Pages with a null
    or empty host keep all their lines. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns
    no rows.
    """
    pages = deduplicate_by_id(pages.select("page_id", "host", "text"), "page_id")
    pages_with_host = pages.where(F.col("host") != "")
    with scratch_folder(pages.sparkSession) as scratch_dir:
        lines = materialize(_line_digests(pages_with_host), scratch_dir)
        site_sizes = pages_with_host.groupBy("host").agg(
            F.count("*").alias("site_pages")
        )
        counts = lines.groupBy("host", "digest").agg(
            F.count_distinct("page_id").alias("pages")
        )
        boilerplate = null_safe_join(
            counts.where(F.col("pages") >= min_pages), site_sizes, ["host"]
        ).where(F.col("pages") / F.col("site_pages") > max_ratio)
        dropped_lines = null_safe_join(
            lines, boilerplate, ["digest", "host"], "left_semi"
        ).groupBy("page_id")
        dropped_lines = materialize(
            dropped_lines.agg(F.collect_list("place").alias("dropped"))
        )
    annotated_pages = pages.join(dropped_lines, "page_id", "left").select(
        "page_id",
        "host",
        _split_lines().alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda _, index: index), "dropped"
    )
    return annotated_pages.select(
        "page_id",
        "host",
        F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _line_digests(pages: DataFrame) -> DataFrame:
    """Return the index (``place``) and a 128-bit ``digest`` of every non-blank line."""
    trimmed_line = F.btrim("line", F.lit(" \t\r\f\v"))
    return (
        pages.select(
            "page_id", "host", F.posexplode(_split_lines()).alias("place", "line")
        )
        .where(trimmed_line != "")
        .select(
            "page_id", "host", "place", F.unhex(F.md5(trimmed_line)).alias("digest")
        )
    )
