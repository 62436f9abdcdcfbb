"""Tests for URL filtering. All URLs and pages used here are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from riskward.llm import jobs, urls
from riskward.llm.url_filter import filter_urls
from riskward.runtime.small import create_local_df
from tests.llm.brute_force import lower
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_no_python, collect_by_id
from tests.support import read_input

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target_url: str) -> str:
    return f'<head><link href="{target_url}" rel=canonical></head>'


def refresh(target_url: str) -> str:
    return f"""<META http-equiv='Refresh' content="0; URL='{target_url}'">"""


def expected_url_decision(url: str | None) -> dict:
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    matching_rules = [
        r
        for r in jobs.URL_RULES
        if f".{lower(host)}".endswith(f".{r[1]}") and path.startswith(r[2])
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule[1] + rule[2]), default=None
    )
    decision = (
        {"rule": longest_rule[1] + longest_rule[2], "verdict": longest_rule[0]}
        if longest_rule
        else {"rule": None}
    )
    return {"host": lower(host), "path": path} | decision


def test_applies_rules_to_sample_pages_without_python_udfs(spark, sample_dir):
    decisions_df = jobs.judge_urls(spark, sample_dir)
    assert_no_python(decisions_df)
    actual = collect_by_id(decisions_df, "page_id")
    pages = read_input(sample_dir, "pages").to_pylist()
    assert all(
        expected_url_decision(page["url"]).items() <= actual[page["page_id"]].items()
        for page in pages
    )


def test_handles_edge_case_urls_duplicates_and_extra_columns(spark):
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG",
        "x://org/",
        "x://com#/de/",
    ]
    edge_case_urls += ["http://A.Example.ORG/en/12?x=/es/"]
    edge_case_urls += [
        "http://notexample.org/es/",
        "http://a.com:80/de/",
        "http://É.com/DE/",
        "a?b=http://c.com/fr/",
        "x://./\n",
    ]
    rows = [
        (i, url, [None, "", "<!--<link " * 100_000][i % 3])
        for i, url in enumerate(edge_case_urls)
    ]
    pages_df = create_local_df(
        spark, [*rows, rows[5], (None, None, None)], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMNS, "host", "path", "rule", "verdict", "address"], lit(1)
        )
    )
    rules_df = create_local_df(
        spark,
        [*jobs.URL_RULES, *jobs.URL_RULES, (None, "org", "/e"), ("block", None, "/")],
        RULES_SCHEMA,
    )
    decisions_df = filter_urls(pages_df, rules_df)
    actual = collect_by_id(decisions_df, "page_id")
    assert (
        decisions_df.count() == len(edge_case_urls) + 2
        and actual[0]["verdict"] == actual[None]["verdict"] == "allow"
    )
    assert all(
        expected_url_decision(url).items() <= actual[i].items()
        for i, url in enumerate(edge_case_urls)
    )
    assert filter_urls(pages_df.limit(0), rules_df).isEmpty()
    assert (
        filter_urls(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == len(edge_case_urls) + 2
    )


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//other.test/g",
        "?y",
        "g?y#s",
        "../g",
        "../../../g",
        "/a/../g",
        "#s",
    ]
    pairs = [
        (base, ref)
        for base in ("https://a.test/b/c/d?q", "https://a.test")
        for ref in references
    ]
    df = create_local_df(
        spark,
        [(*pair, urljoin(*pair)) for pair in pairs],
        "base string, ref string, expected string",
    )
    is_match = urls.extract_address(
        urls.resolve_url(col("base"), col("ref"))
    ).eqNullSafe(urls.extract_address(col("expected")))
    assert df.filter(~is_match).collect() == []
