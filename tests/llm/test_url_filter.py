"""All hosts and pages in this file are synthetic test data."""

import pytest

from crewhouse.llm.queries import URL_RULES
from crewhouse.llm.url_filter import UrlRule, classify_urls, label_by_content
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, get_executed_plan, collect_sorted_rows


def run_url_filter(spark, urls, examples=(), rules=()):
    pages = add_conflicting_columns(make_df(spark, "page_id bigint, url string", urls))
    return classify_urls(
        pages,
        add_conflicting_columns(make_df(spark, "url string, bad boolean", examples)),
        rules,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.NET/en/1?x=/de/",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("x/y://É.org/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        (
            "http://example.com/de/" + "a/" * 50_000,
            "example.com",
            "/de/" + "a/" * 50_000,
            "example.com/de/",
            "block",
        ),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [
        (0, *cases[0]),
        *[(i, *case) for i, case in enumerate(cases)],
        (None, *cases[1]),
    ]
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.test", "/"),
        UrlRule("block", "tie.test", "/"),
    ]
    result = run_url_filter(spark, [row[:2] for row in rows], rules=rules)
    assert collect_sorted_rows(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == [(row[0], *row[2:]) for row in rows]
    assert "Python" not in get_executed_plan(result)


def test_merges_similar_branches_and_rejects_impure_template(spark):
    sections = "art food news sport tech travel world".split()
    examples = [
        (f"http://a.test/{section}/{i}", False)
        for section in sections
        for i in range(10)
    ]
    examples += [(f"http://a.test/tag/{i}", True) for i in range(10)] + [
        ("http://a.test/tag/1", None)
    ]
    examples += [
        (f"http://b.test/shop/{kind}/{n}", kind == "ads")
        for kind in ("ads", "items")
        for n in range(300)
    ]
    examples += [("http://c.test/only", True)]
    cases = [
        ("http://a.test/tag/777", "/tag/*", "block"),
        ("http://a.test/tag/never-seen", "/tag/*", "block"),
        ("http://a.test/news/777", "/*/*", "allow"),
        ("http://a.test/new-section/0123456789abcdef", "/*/*", "allow"),
        ("http://b.test/shop/ads/777", "/*/ads/*", "block"),
        ("http://b.test/shop/ads/1/2/3/4/5", "/*/ads/*/*/*", "block"),
        ("http://b.test/shop/items/777", "/*/items/*", "allow"),
        ("http://c.test/only", "/*", "allow"),
        ("http://d.test/tag/777", "/*/*", "allow"),
    ]
    result = run_url_filter(
        spark, [(i, case[0]) for i, case in enumerate(cases)], examples
    )
    actual = collect_sorted_rows(result, "page_id", "template", "verdict", "purity")
    assert [row[1:3] for row in actual] == [case[1:] for case in cases]
    host_prior = (10 + 3 * 0.1) / (80 + 3)
    assert actual[0][3] == pytest.approx((10 + 3 * (10 + 3 * host_prior) / 13) / 13)
    assert actual[-1][3] == pytest.approx(0.1)


def test_branches_split_at_any_depth(spark):
    long_path = "/x" * 3000
    cases = [
        ("http://a.test/a/b/c/d/ads", "/*/*/*/*/ads/*", "block"),
        ("http://a.test/a/b/c/d/items/e/new", "/*/*/*/*/items/*/new/*", "allow"),
        ("http://a.test/a/b/c/d/items/e/paid", "/*/*/*/*/items/*/paid/*", "block"),
        (f"http://b.test{long_path}/ads", "/*" * 3000 + "/ads/*", "block"),
        (f"http://b.test{long_path}/items", "/*" * 3000 + "/items/*", "allow"),
        ("http://c.test/a/b/c/d/e", "/*" * 6, "allow"),
        ("http://c.test/a/b/c/d/e/1/2", "/*" * 8, "block"),
    ]
    examples = [
        (f"{url}/{i}", verdict == "block")
        for url, _, verdict in cases
        for i in range(30)
    ]
    result = run_url_filter(
        spark, [(i, f"{case[0]}/777") for i, case in enumerate(cases)], examples
    )
    assert [
        row[1:] for row in collect_sorted_rows(result, "page_id", "template", "verdict")
    ] == [case[1:] for case in cases]


def test_labels_pages_by_visible_text(spark):
    cases = [
        (
            "<p>The alphabets of Europe &amp; Asia.</p><script>casino('</p>$$$')</script>",
            False,
        ),
        ("<p>Best CASINO in town</p>", True),
        ("<p>a$$$ b### c***</p>", True),
        ("<p> </p>", True),
        (None, None),
    ]
    pages = make_df(
        spark,
        "url string, html string",
        [(str(i), html) for i, (html, _) in enumerate(cases)],
    )
    assert [
        bad
        for _, bad in collect_sorted_rows(
            label_by_content(add_conflicting_columns(pages))
        )
    ] == [bad for _, bad in cases]


def test_empty_table(spark):
    assert collect_sorted_rows(run_url_filter(spark, [])) == []
