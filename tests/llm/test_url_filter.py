"""Tests for URL rules and the weighted term blocklist, using synthetic URLs."""

import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import UrlRule, TermBlocklist, classify_urls
from tests.builders import values
from tests.llm.builders import with_clashing_columns


def make_pages(spark, urls):
    return with_clashing_columns(create_literal_df(spark, zip(urls), "url STRING"))


@pytest.mark.parametrize(
    ("url", "verdict", "terms"),
    [
        ("http://CASINO24.example.net", "block", ["casino"]),
        ("http://example.net/%63asino", "block", ["casino"]),
        ("http://freecasinobonus.example.net", "block", ["casino", "bonus", "free"]),
        ("http://specialist.example.net/essex/alphabets", "allow", []),
        ("http://example.net/poker/poker/poker", "allow", ["poker"]),
        ("http://example.net/free-cheap-flights", "allow", ["cheap", "free"]),
        ("http://example.net/?q=free+poker", "block", ["free", "poker"]),
        ("http://freepokers.example.net", "allow", []),
    ],
)
def test_blocks_on_one_strict_term_or_multiple_soft_terms(url, verdict, terms):
    result = TermBlocklist().judge(url)
    assert (result["verdict"], result["strict_terms"] + result["soft_terms"]) == (
        verdict,
        terms,
    )


def test_longest_matching_rule_overrides_blocklist(spark):
    long_host = "a." * 50_000 + "com"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "casino.org/": ("", "", None, "block"),
        "http://casino.ORG/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org?a=/b": ("casino.org", "", None, "block"),
        "x://m.Example.org/es/1#x": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "x://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/DE/?u=y://z.com/de/": ("É.com", "/DE/", None, "allow"),
        f"x://{long_host}/de/": (long_host, "/de/", "com/de/", "block"),
    }
    classified_df = classify_urls(
        make_pages(spark, [*cases, *cases]), queries.URL_RULES
    )
    actual = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert {url: tuple(rest) for url, *rest in actual} == cases
    assert len(actual) == 2 * len(cases)


def test_handles_tied_rules_empty_blocklist_and_empty_input(spark):
    rules = [UrlRule("allow", "b", "/cd"), UrlRule("block", "a.b")]
    classified_df = classify_urls(
        make_pages(spark, ["x://a.b/cd", "x://casino"]), rules, TermBlocklist((), {})
    )
    assert values(classified_df, "rule", "verdict") == [
        (None, "allow"),
        ("a.b/", "block"),
    ]
    assert classify_urls(make_pages(spark, [])).isEmpty()


def test_classifies_sample_pages(spark, medium_data):
    classified_df = queries.url_verdicts(spark, medium_data)
    assert (
        classified_df.count() == queries.read_table(spark, medium_data, "pages").count()
    )
    unmatched_rows = values(classified_df.filter("rule IS NULL"), "host", "verdict")
    assert {("-" in host, verdict) for host, verdict in unmatched_rows} == {
        (True, "block"),
        (False, "allow"),
    }
