"""URL allowlist and blocklist filtering with alias resolution, implemented entirely as SQL expressions.

A blocked site is often reachable through another URL, such as a short link, mirror or moved domain. URLs
connected by redirects or canonical links, in either direction and over any number of hops, form an alias
class. Members that match no rule inherit their verdict from the members that do.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from shoppulse.llm.columns import unique_column_name
from shoppulse.operators.components import connected_components
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import scratch_tables, stage, with_columns_no_pushdown

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]+)?"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``); empty if missing."""
    return _ascii_lower(coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit(""))


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for ``apply_url_rules`` from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*(lit(list(rule)) for rule in rules)).cast(
        "array<array<string>>"
    )
    rules_df = spark.range(1, numPartitions=1).select(explode(rule_array).alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the canonical link and meta refresh redirect in each page's ``html`` as (``source``, ``target``) rows.

    Relative targets are resolved against the page's ``url``. Comments and scripts are skipped.
    """
    candidates = pages.filter(col("html").rlike("(?i)canonical|refresh")).select(
        "url", "html"
    )
    cleaned = with_columns_no_pushdown(
        candidates, markup=regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, " ")
    )
    matches = array(
        *(
            regexp_extract("markup", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    links = cleaned.select("url", explode(matches).alias("link")).filter("link != ''")
    target = _resolve_link(col("url"), replace("link", lit("&amp;"), lit("&")))
    return links.select(col("url").alias("source"), target.alias("target"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply ``rules`` (verdict, host, path) to each row's ``url``, resolving aliases via ``links`` (source, target).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    match takes precedence, and ties resolve to allow. An unmatched URL is allowed if a rule allows any of its
    aliases, otherwise blocked if a rule blocks one, and otherwise gets ``default``. URLs that differ only in
    scheme, fragment or host case are aliases even without a link.

    Adds ``host``, ``path``, the directly matched ``rule`` (host and path, or null), ``verdict``, ``reason``
    (rule, alias or default) and ``alias_class``, the minimum normalized URL in the class. A URL that is null
    or has no host has no aliases and gets the default. Links with such an endpoint are ignored, as are
    rules without a host or a known verdict. A null rule path matches all paths. Both tables may be large.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        links = materialize(links.select("source", "target"))
        endpoints = links.select(explode(array("source", "target")).alias("url"))
        urls = materialize(pages.select("url").union(endpoints).fillna("").distinct())
        edges = links.select(
            _normalize_url(col("source")).alias("a"),
            _normalize_url(col("target")).alias("b"),
        )
        url_rules = urls.join(
            _match_longest_rules(urls, rules), "url", "left"
        ).withColumn("node", _normalize_url(col("url")))
        members = join_lookup(
            url_rules, connected_components(edges, materialize), ["node"], "left"
        )
        members = materialize(
            members.withColumn("component", coalesce("component", "node"))
        )
        # "allow" sorts before "block", so taking the minimum verdict gives it precedence.
        class_verdicts = members.groupBy("component").agg(
            F.min("own").alias("inherited"), F.min("node").alias("alias_class")
        )
        verdicts = stage(
            join_lookup(members, class_verdicts, ["component"], "left").drop(
                "component", "node"
            )
        )

    join_key = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "found")
    lookup = verdicts.select(
        col("url").alias(join_key),
        struct("rule", "own", "inherited", "alias_class").alias(match_col),
    )
    joined = pages.withColumn(join_key, coalesce("url", lit(""))).join(
        lookup, join_key, "left"
    )
    direct = col(match_col)["own"]
    inherited = col(match_col)["inherited"]
    output_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": col(match_col)["rule"],
        "verdict": coalesce(direct, inherited, lit(default)),
        "reason": when(direct.isNotNull(), "rule")
        .when(inherited.isNotNull(), "alias")
        .otherwise("default"),
        "alias_class": col(match_col)["alias_class"],
    }
    return joined.withColumns(output_columns).drop(join_key, match_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query for use as a link graph node id; null if it has no host."""
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return concat(
        nullif(url_host(url), lit("")), path, regexp_extract(url, _URL_PARTS_PATTERN, 3)
    )


def _resolve_link(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    link_path = regexp_extract(link, "^[^?#]*", 0)
    base_dir = regexp_extract(
        concat(lit("/"), substring(url_path(base), 2, length(base))), "(?s)^.*/", 0
    )
    path = when(link.startswith("/"), link_path).otherwise(concat(base_dir, link_path))
    segments = split(regexp_replace(path, r"^/|(?<=/\.|/\.\.)\z", "/"), "/")
    resolved_segments = aggregate(
        segments,
        array().cast("array<string>"),
        lambda acc, segment: when(
            segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        )
        .when(segment == ".", acc)
        .otherwise(array_append(acc, segment)),
    )
    origin, query_and_fragment = regexp_extract(
        base, "(?s)^.*?://[^/?#]*", 0
    ), regexp_extract(link, "[?#].*", 0)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), concat(origin, url_path(base), link))
        .otherwise(
            concat(origin, array_join(resolved_segments, "/"), query_and_fragment)
        )
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its verdict (``own``) for each ``url`` that has a match.

    Each URL is exploded by host suffix, then by the distinct path lengths of that suffix's rules. Both
    lookups are equi-joins, so the cost per URL depends on the number of distinct lengths, not of rules.
    """
    rules = rules.withColumns(
        {"domain": _ascii_lower(col("host")), "prefix": coalesce("path", lit(""))}
    )
    rules = rules.filter((col("domain") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.groupBy("domain", "prefix").agg(F.min("verdict").alias("own"))
    lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    parsed = with_columns_no_pushdown(
        urls, host=url_host(col("url")), path=url_path(col("url"))
    )
    suffixes = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    candidates = join_lookup(
        parsed.select("url", "path", explode(suffixes).alias("domain")),
        lengths,
        ["domain"],
    )
    candidates = candidates.withColumn("length", explode("lengths")).filter(
        "length <= length(path)"
    )
    matches = join_lookup(
        candidates.withColumn("prefix", left("path", "length")),
        rules,
        ["domain", "prefix"],
    )
    rule = concat("domain", "prefix")
    best_match = F.min(
        struct((-length(rule)).alias("shortness"), "own", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.own")
    )
