"""Tests for URL rules and path templates. All hosts are synthetic."""

import pytest

from cardsieve.llm.urls import Rule, TemplateSettings, classify_urls, learn_templates
from cardsieve.session import create_small_df
from tests.compare import get_physical_plan, rows_of
from tests.llm.corpus import with_conflicting_columns

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def labelled(spark, rows):
    return create_small_df(spark, rows, "url string, is_bad boolean")


@pytest.fixture(scope="module")
def blank(spark):
    return learn_templates(labelled(spark, []))


@pytest.fixture(scope="module")
def tree(spark):
    usernames = [first + second for first in "ghijk" for second in "mnopqrstuv"]
    rows = [
        (f"http://a.test/{segment}/{n}.html", segment != "news")
        for segment in ("ads", "promo", "news")
        for n in range(40)
    ]
    rows += [(f"http://a.test/mixed/{n}", n % 5 == 0) for n in range(200)]
    rows += [
        (f"http://b.test/user/{username}/{page}", page == "spam")
        for username in usernames
        for page in ("spam", "posts")
    ]
    rows += [
        ("http://c.test/once", True),
        ("http://c.test/unknown", None),
        (None, False),
    ]
    return learn_templates(
        with_conflicting_columns(labelled(spark, rows)), TemplateSettings(max_depth=3)
    )


def test_similar_branches_merge_and_variable_segments_become_wildcards(tree):
    counts = {
        (host, template): (total, bad_count)
        for host, template, total, bad_count, _ in rows_of(tree.templates())
    }
    assert counts["a.test", "/{ads..promo}/*"] == (80, 80)
    assert (counts["a.test", "/news"], counts["a.test", "/mixed"]) == (
        (40, 0),
        (200, 40),
    )
    assert (counts["b.test", "/*/*/spam"], counts["b.test", "/*/*/posts"]) == (
        (50, 50),
        (50, 0),
    )


def test_unseen_urls_are_blocked_only_by_templates_with_high_purity_and_support(
    spark, tree
):
    expected = {
        "https://A.test/promo/987.html?x=1": "block",
        "http://a.test/ads/deeper/than/ever/seen": "block",
        "http://a.test/news/5.html": "allow",
        "http://a.test/mixed/5": "allow",
        "http://a.test/other/5.html": "allow",
        "http://b.test/user/newcomer/spam/": "block",
        "http://b.test/user/newcomer/posts": "allow",
        "http://b.test/user": "allow",
        "http://c.test/once": "allow",
        "http://d.test/ads/1.html": "allow",
    }
    classified_df = classify_urls(make_pages_df(spark, expected), tree)
    assert dict(rows_of(classified_df.select("url", "verdict"))) == expected
    assert classified_df.where("page_id = 0").first().purity == pytest.approx(
        (80 + 1) / (80 + 4)
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_explicit_rule_overrides_learned_template(spark, tree):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.test/ads/1.html"]),
        tree,
        [Rule("allow", "test", "/ads/")],
    )
    assert rows_of(classified_df.select("rule", "verdict")) == [("test/ads/", "allow")]


def test_parses_urls_and_applies_longest_matching_rule(spark, blank):
    expected = [
        (
            "HTTP://Blog.EXAMPLE.com/en/Page?q=/x#y",
            "blog.example.com",
            "/en/Page",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://example.com?to=http://example.com/en/",
            "example.com",
            "",
            None,
            "allow",
        ),
        (
            "x\n://ÉXAMPLE.org/a\nb" + "/c" * 5000,
            "Éxample.org",
            "/a\nb" + "/c" * 5000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [row[0] for row in expected]), blank, RULES
    )
    assert [row[1:6] for row in rows_of(classified_df)] == expected


def test_preserves_duplicate_rows_and_extra_columns(spark, tree):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["http://a.test/ads/1.html"])
    )
    classified_df = classify_urls(pages_df.union(pages_df), tree).select(
        "parent", "segments", "template", "verdict"
    )
    assert rows_of(classified_df) == [("mine", "mine", "/{ads..promo}/*", "block")] * 2
    assert classify_urls(make_pages_df(spark, []), tree).collect() == []
