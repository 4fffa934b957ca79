import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    reference_components,
    collect_sorted,
    with_conflicting_columns,
)
from tillhouse.llm import urls
from tillhouse.llm.url_filter import apply_url_rules

# All hosts and pages are synthetic test data.
RULES = [
    ("bad.test", "/", "block"),
    ("Good.Bad.test", "/", "allow"),
    ("bad.test", "/open/", "allow"),
    ("tie.test", None, "block"),
    ("tie.test", "", "allow"),
    (None, "/", "block"),
    ("plain.test", "/", None),
]


def run_url_filter(spark, pages, redirects=None):
    pages = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).coalesce(2)
    rules = spark.createDataFrame(
        RULES, "host string, path string, action string"
    ).coalesce(1)
    if redirects is not None:
        redirects = spark.createDataFrame(
            redirects, "url string, target string"
        ).coalesce(1)
    pages = with_conflicting_columns(pages, "host", "rule", "node", "target", "verdict")
    return apply_url_rules(pages, rules, redirects)


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    cases = [
        ("https://WWW.Bad.test/x?q=/open/", "www.bad.test", "/x", "bad.test/", "block"),
        ("https://bad.test/open/a#b", "bad.test", "/open/a", "bad.test/open/", "allow"),
        ("https://bad.test/Open/", "bad.test", "/Open/", "bad.test/", "block"),
        ("ftp://a.good.bad.test/", "a.good.bad.test", "/", "good.bad.test/", "allow"),
        ("https://notbad.test/", "notbad.test", "/", None, "allow"),
        ("https://tie.test?x", "tie.test", "", "tie.test", "allow"),
        ("x://Ä.plain.test/?u=http://bad.test/", "Ä.plain.test", "/", None, "allow"),
        (
            "https://bad.test/" + "a/" * 5_000,
            "bad.test",
            "/" + "a/" * 5_000,
            "bad.test/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("bad.test/x", "", None, None)),
    ]
    result_df = run_url_filter(
        spark, [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    )
    assert [row[1:5] for row in collect_sorted(result_df)] == [
        case[1:] for case in cases
    ]


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    refresh_html = "<META HTTP-EQUIV=Refresh content='0; URL=//mirror.test/a/'>"
    pages = [
        (
            1,
            "http://mirror.test/a",
            canonical_link_html("https://bad.test/never-crawled"),
        ),
        (2, "http://old.test/a", refresh_html),
        (3, "https://www.old.test/a/?utm_source=feed#top", ""),
        (4, "http://short.test/1", None),
        (5, "http://copy.test/b", canonical_link_html("https://bad.test/b")),
        (6, "https://bad.test/b", canonical_link_html("/open/b")),
        (
            7,
            "http://quiet.test/",
            f"<!-- {canonical_link_html('https://bad.test/')} -->",
        ),
        (
            7,
            "http://quiet.test/",
            f"<script>{canonical_link_html('https://bad.test/')}</script>",
        ),
        (None, None, canonical_link_html("https://bad.test/")),
    ]
    result_df = run_url_filter(
        spark, pages, [("http://short.test/1", "http://old.test/a"), (None, None)]
    )
    assert collect_sorted(result_df.select("page_id", "verdict", "inherited_rule")) == [
        (None, "allow", None),
        *((page_id, "block", "bad.test/") for page_id in (1, 2, 3, 4)),
        (5, "allow", None),
        (6, "block", None),
        (7, "allow", None),
        (7, "allow", None),
    ]


def test_random_link_graphs_match_brute_force(spark):
    rng = random.Random(3)
    hosts = rng.choices(["plain.test", "bad.test", "good.bad.test"], [30, 3, 1], k=300)
    links = {page: rng.randrange(300) for page in rng.sample(range(300), 190)}
    page_urls = [f"http://{host}/{page}" for page, host in enumerate(hosts)]
    pages = [
        (
            page,
            url,
            canonical_link_html(page_urls[links[page]]) if page in links else "",
        )
        for page, url in enumerate(page_urls)
    ]
    roots = reference_components(range(300), links.items())

    def get_expected_verdict(page):
        alias_hosts = {hosts[other] for other in roots if roots[other] == roots[page]}
        inherits_block = (
            "bad.test" in alias_hosts and "good.bad.test" not in alias_hosts
        )
        return "block" if hosts[page] == "bad.test" or inherits_block else "allow"

    result_df = run_url_filter(spark, pages).select("page_id", "verdict")
    assert collect_sorted(result_df) == [
        (page, get_expected_verdict(page)) for page in range(300)
    ]


@pytest.mark.parametrize(
    ("target", "normal"),
    [
        ("../c?b=2&a=1&gclid=x", "site.test/c?a=1&b=2"),
        ("./c/", "site.test/a/c"),
        ("?page=2", "site.test/a/b?page=2"),
        ("#part", "site.test/a/b?q=1"),
        ("HTTPS://user@WWW.Other.test.:443", "other.test/"),
        ("//other.test:8080/../x", "other.test:8080/x"),
        ("mailto:someone", None),
    ],
)
def test_links_are_resolved_and_normalized(spark, target, normal):
    resolved = urls.resolve_url(lit("http://site.test/a/b?q=1"), lit(target))
    assert spark.range(1).select(urls.normalize_url(resolved)).first()[0] == normal


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).count() == 0
