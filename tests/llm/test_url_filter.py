"""Tests for URL filtering. All URLs and pages are synthetic."""

from __future__ import annotations

import pytest

from shoppulse.llm.queries import URL_RULES, get_reference_sql, url_verdicts
from shoppulse.llm.url_filter import (
    apply_url_rules,
    extract_page_links,
    create_rule_table,
)
from shoppulse.plans.explain import get_plan_text
from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from tests.llm.texts import (
    assert_passthrough_columns_unchanged,
    create_df,
    with_clashing_columns,
)

LINKS_SCHEMA = "source string, target string"


def test_longest_rule_matches_on_whole_host_labels_and_path_prefixes(spark):
    cases = {
        "http://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://x.com?u=http://net/es/": ("x.com", "", None, "block"),
        "://net/es/\n1": ("net", "/es/\n1", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org", "allow"),
        f"http://{'a.' * 5000}net/fr/{'b' * 50_000}": (
            f"{'a.' * 5000}net",
            f"/fr/{'b' * 50_000}",
            "net/fr/",
            "block",
        ),
        "net/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    edge_case_rules = [
        ("block", "TIE.org", None),
        ("allow", "tie.org", ""),
        ("block", None, "/"),
        (None, "com", "/en/"),
    ]
    rules = create_df(
        spark,
        [*URL_RULES, *URL_RULES, *edge_case_rules],
        "verdict string, host string, path string",
    )
    pages = with_clashing_columns(
        create_df(spark, [(url,) for url in cases] * 2, "url string"), "host", "verdict"
    )

    rows = apply_url_rules(
        pages, rules, create_df(spark, [], LINKS_SCHEMA), default="block"
    ).collect()

    assert len(rows) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert_passthrough_columns_unchanged(rows)


def test_block_propagates_through_chains_and_cycles_unless_an_alias_is_allowed(spark):
    hops = [f"http://hop.org/{i}" for i in range(40)]
    links = [
        *zip(hops, hops[1:]),
        (hops[-1], hops[0]),
        (hops[-1], "https://unseen.net/es/1"),
    ]
    links += [
        ("http://a.net/fr/", "http://b.org/"),
        ("http://c.com/", "http://b.org"),
        (None, "http://a.net/es/"),
    ]
    links += [("junk", "http://a.net/es/"), ("junk", "http://free.org/")]
    cases = {
        "https://HOP.org/20#top": ("block", "alias"),
        "http://hop.org/20?other": ("allow", "default"),
        "http://a.net/fr/": ("block", "rule"),
        "http://b.org/": ("allow", "alias"),
        "http://c.com/": ("allow", "rule"),
        "http://free.org/": ("allow", "default"),
        "junk": ("allow", "default"),
        None: ("allow", "default"),
    }
    pages = create_df(spark, [(url,) for url in cases], "url string")
    verdicts = apply_url_rules(
        pages,
        create_rule_table(spark, URL_RULES),
        create_df(spark, links, LINKS_SCHEMA),
    )
    assert {row.url: (row.verdict, row.reason) for row in verdicts.collect()} == cases


def test_links_are_extracted_from_markup_only_and_resolved(spark):
    cases = {
        '<link rel="canonical" href="https://b.org/x?a=1&amp;b=2">': "https://b.org/x?a=1&b=2",
        "<LINK href=//b.org/y REL=Canonical>": "http://b.org/y",
        "<link rel='canonical' href='/top'>": "http://a.org/top",
        '<link rel="canonical" href="./../../../up/.">': "http://a.org/up/",
        '<link rel="canonical" href="?page=1">': "http://a.org/one/two/page?page=1",
        '<meta content="0; URL=\'next#x\'" http-equiv="refresh">': "http://a.org/one/two/next#x",
        "<p>" * 50_000
        + '<meta http-equiv=refresh content="5;url=../late">': "http://a.org/one/late",
        '<!-- <link rel="canonical" href="/no"> -->': None,
        '<script>"<link rel=canonical href=/no>"</script>': None,
        '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">': None,
        None: None,
    }
    pages = create_df(
        spark,
        [("http://a.org/one/two/page?q=/z", html) for html in cases],
        "url string, html string",
    )
    assert collect_sorted_rows(extract_page_links(pages), "target") == sorted(
        (target,) for target in cases.values() if target
    )


@pytest.mark.parametrize("urls", [[], [("http://a.org/",)]])
def test_empty_tables(spark, urls):
    verdicts = apply_url_rules(
        create_df(spark, urls, "url string"),
        create_rule_table(spark, []),
        create_df(spark, [], LINKS_SCHEMA),
    )
    assert collect_sorted_rows(verdicts, "verdict") == [("allow",)] * len(urls)


def test_sample_pages_match_reference_sql_without_python_udfs(spark, corpus):
    verdicts = url_verdicts(spark, corpus)
    rule_verdicts = verdicts.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "IF(rule IS NULL, NULL, verdict) AS rule_verdict",
    )
    with connect(corpus) as conn:
        assert_same_rows(
            rule_verdicts.toArrow(),
            conn.sql(get_reference_sql("url_verdicts")).to_arrow_table(),
        )
    assert "Python" not in get_plan_text(verdicts)
