import random
from collections import Counter

from pyspark.sql import functions as F

from skytally.llm.line_dedup import drop_site_boilerplate
from skytally.llm.web import visible_text
from tests.llm.support import with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows, table

PAGES_SCHEMA = "page_id BIGINT, host STRING, text STRING"


def brute_force(rows, ratio, min_pages):
    lines = {page_id: text.split("\n") if text else [] for page_id, _, text in rows}
    pages_per_host = Counter(host for _, host, _ in rows)
    counts = Counter(
        (host, x)
        for page_id, host, _ in rows
        for x in set(map(str.strip, lines[page_id]))
    )
    frequencies = {
        key: n / pages_per_host[key[0]]
        for key, n in counts.items()
        if all(key) and n >= min_pages
    }
    boilerplate = {key for key, frequency in frequencies.items() if frequency > ratio}
    for page_id, host, _ in rows:
        kept_lines = [
            line for line in lines[page_id] if (host, line.strip()) not in boilerplate
        ]
        yield page_id, host, "\n".join(kept_lines), len(lines[page_id]), len(
            lines[page_id]
        ) - len(kept_lines)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    sample_lines = ["", " ", "menu", " menu\r", "Menu", "menu"] + [
        f"line {n}" for n in range(14)
    ]
    hosts = ["big"] * 30 + ["small", "small", "tiny", None, ""]
    rows = [
        (
            page_id,
            rng.choice(hosts),
            "\n".join(rng.choices(sample_lines, k=rng.randrange(12))),
        )
        for page_id in range(200)
    ] + [(200, "big", None)]
    expected = list(brute_force(rows, 0.25, 3))
    cleaned = drop_site_boilerplate(table(spark, rows, PAGES_SCHEMA), 0.25)
    assert collect_sorted_rows(cleaned) == expected
    assert 0 < sum(row[4] for row in expected) < sum(row[3] for row in expected)
    assert "Python" not in get_physical_plan(
        cleaned
    ) and "Arrow" not in get_physical_plan(cleaned)


def test_ratio_threshold_is_exclusive_and_applied_per_host(spark):
    rows = [
        (n, "a", "at\n" * (n < 3) + "over\n" * (n < 4) + f"own {n}") for n in range(10)
    ]
    cleaned = collect_sorted_rows(
        drop_site_boilerplate(
            table(spark, [*rows, (10, "b", "over")], PAGES_SCHEMA), 0.3
        )
    )
    assert (cleaned[0], cleaned[10]) == (
        (0, "a", "at\nown 0", 3, 1),
        (10, "b", "over", 1, 0),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    rows = [(n, "a", f"{long_text}\nend {n}") for n in range(3)]
    rows += [(7, "b", "x")] * 4 + [(None, "b", "x")]
    pages = with_clashing_columns(
        table(spark, rows, "page_id BIGINT, origin STRING, text STRING")
    )
    pages = pages.withColumn("host", F.col("origin"))
    assert collect_sorted_rows(drop_site_boilerplate(pages)) == [
        *[(n, "a", f"end {n}", 100_001, 100_000) for n in range(3)],
        (7, "b", "x", 1, 0),
    ]
    assert drop_site_boilerplate(pages.limit(0)).collect() == []


def test_extracts_visible_text(spark):
    cases = {
        None: "",
        "<!DOCTYPE html><title>t</title><p>a <b>b</b>\nc<br><P class='x>y'>d</p>": "a b c\nd",
        '<script>x = "</p>"</script>a<!-- <p> -->b<li><a href=/>c</a>': "ab\nc",
        "amp; &amp;lt; &copy;&#233;&#x1F600;": "amp; &lt; ©é😀",
        "&nope; &#0; && 1 < 2": "&nope; &#0; && 1 < 2",
        "<p " + 'a="b" ' * 50_000 + ">long<style>" + "x" * 500_000: "long",
    }
    pages = table(spark, [(html,) for html in cases], "html STRING")
    assert dict(pages.select("html", visible_text(F.col("html"))).collect()) == cases
