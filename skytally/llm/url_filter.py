"""Allow and block rules for urls, matched by an equi-join on short hash prefixes.

A rule is a host and the start of a path. A url is expanded into every host suffix and path prefix
that a rule could be. These join the rules on the first bytes of their SHA-256, the whole digest
then confirms a match, and the longest confirmed rule decides. The rules may be a table of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import null_safe_join, unique_column_name
from skytally.llm.web import lower_ascii, url_host, url_path

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_RULE = 128


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the deciding ``rule`` and its ``verdict``.

    A rule (``verdict``, ``host``, ``path``) fits its host and all subdomains where the path starts
    with the rule's. Of equally long rules the one with the longer host wins, and then ``block``.
    Where none fits, the rule is null and the verdict is ``default``. A rule's null path is empty.
    Rules without a host, with another verdict, or with a path that lacks its slash are refused.

    A url that is null, empty or without ``://`` has an empty host and path, and no rule fits it.
    Urls of any length are read whole. Repeated rows stay, and an empty table gives no rows. Other
    columns pass through, but those with the names of the new ones are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default}")
    rules, shapes = _index_rules(rules, prefix_bytes)
    # Urls that agree as far as any rule can see are judged once.
    reach = max((length for _, length in shapes), default=0)
    site = unique_column_name()
    decision = unique_column_name()
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    parsed = parsed.withColumn(
        site, F.struct("host", F.substring("path", 1, reach).alias("path"))
    )
    sites = parsed.select(site).distinct()
    expanded = sites.withColumn(
        "expression", F.explode(_lookup_expressions(F.col(site), shapes))
    )
    decisions = (
        _with_digest(expanded, "expression", prefix_bytes)
        .join(rules.withColumnRenamed("digest", "rule_digest"), "prefix")
        # A plain equality would become part of the join's key.
        .where(F.startswith("digest", "rule_digest"))
        .groupBy(site)
        .agg(F.max("decision").alias(decision))
    )
    verdict = F.coalesce(F.col(decision)["verdict"], F.lit(default))
    judged = null_safe_join(parsed, decisions, [site])
    return judged.withColumns(
        {"rule": F.col(decision)["rule"], "verdict": verdict}
    ).drop(site, decision)


def _index_rules(
    rules: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Each rule's digest and ``decision``, which sorts by precedence, and the rules' shapes.

    A shape is a number of host labels and a path length, so there are few however many rules.
    """
    host, path = F.col("host"), F.col("path")
    rules = rules.select("verdict", lower_ascii(host).alias("host"), "path").fillna("")
    rules = rules.withColumn("rule", F.concat(host, path))
    has_form = host.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)")
    is_sound = has_form & F.col("verdict").isin(ALLOW, BLOCK)
    shapes, size, unsound = rules.agg(
        F.collect_set(F.struct(F.size(F.split(host, r"\.")), F.length(path))),
        F.sum(F.octet_length("rule") + _BYTES_PER_RULE),
        F.min(F.when(~is_sound, F.concat_ws(" ", "verdict", host, path))),
    ).first()
    if unsound is not None:
        raise ValueError(f"not a rule of verdict, host and path: {unsound!r}")
    decision = F.struct(F.length("rule"), F.length(host), "verdict", "rule").alias(
        "decision"
    )
    indexed = _with_digest(rules, "rule", prefix_bytes).select(
        "prefix", "digest", decision
    )
    is_small = (size or 0) <= _MAX_BROADCAST_BYTES
    return F.broadcast(indexed.distinct()) if is_small else indexed.distinct(), sorted(
        shapes
    )


def _lookup_expressions(site: Column, shapes: list[tuple[int, int]]) -> Column:
    """The site's host suffix and path prefix in each of the rules' shapes."""

    def in_shape(shape: Column) -> Column:
        suffix = F.call_function("substring_index", site["host"], F.lit("."), -shape[0])
        return F.concat(suffix, F.left(site["path"], shape[1]))

    listed = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    return F.array_distinct(F.transform(listed, in_shape))


def _with_digest(rows: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    digested = rows.withColumn("digest", F.unhex(F.sha2(column, 256)))
    return digested.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
