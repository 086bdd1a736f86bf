import itertools

import pytest

from skytally.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, table

SAMPLE_RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "org", None),
    ("allow", "tie.net", "/"),
    ("block", "tie.net", "/"),
]


def judged(spark, urls, rules, **options):
    pages = with_clashing_columns(
        table(spark, enumerate(urls), "page_id BIGINT, url STRING")
    )
    result = apply_url_rules(pages, table(spark, rules, RULES_SCHEMA), **options)
    assert result.columns == pages.columns
    return [
        row[1:]
        for row in collect_sorted_rows(
            result.select("page_id", "host", "path", "rule", "verdict")
        )
    ]


def test_url_parsing_rule_precedence_and_edge_cases(spark):
    long_url_parts = "a." * 50_000 + "example.com", "/en/" + "b/" * 50_000
    cases = [
        (
            "https://M.EXAMPLE.com/en/a?b#c",
            ("m.example.com", "/en/a", "example.com/en/", "block"),
        ),
        (
            "x://www.example.com/en/",
            ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ),
        ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("http://example.com/EN/", ("example.com", "/EN/", "com/", "allow")),
        ("http://example.com?to=http://a.org/", ("example.com", "", None, "allow")),
        ("http://É.org#/x", ("É.org", "", "org", "block")),
        *[("http://tie.net/", ("tie.net", "/", "tie.net/", "block"))] * 2,
        *[(url, ("", "", None, "allow")) for url in (None, "", "example.com/en/")],
        (
            "://" + "".join(long_url_parts),
            (*long_url_parts, "example.com/en/", "block"),
        ),
    ]
    urls, expected = zip(*cases)
    assert judged(spark, urls, SAMPLE_RULES) == list(expected)


def test_resolves_hash_prefix_collisions(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/xy", "/x/", "/x/y", "/y"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        ("allow" if n % 3 else "block", *host_path)
        for n, host_path in enumerate(host_paths[3::5])
    ]

    def brute_force(host, path):
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        return host, path, rule, verdict

    urls = [f"http://{host}{path}" for host, path in host_paths]
    expected = list(itertools.starmap(brute_force, host_paths))
    assert judged(spark, urls, rules, default="block", prefix_bytes=1) == expected


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    assert judged(spark, [], SAMPLE_RULES) == []
    assert judged(spark, ["http://a.com/"], []) == [("a.com", "/", None, "allow")]
    for rule in [("deny", "com", "/"), ("block", None, "/"), ("block", "com", "en")]:
        with pytest.raises(ValueError, match="not a rule"):
            judged(spark, [], [rule])
