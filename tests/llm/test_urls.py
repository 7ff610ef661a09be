"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import math

import pytest

from candleworks.llm import queries
from candleworks.llm.urls import label_pages_by_content, classify_urls
from tests.support import make_dataframe, collect_sorted_rows


def judged(spark, urls, label_counts=(), rules=()):
    """Classify ``urls`` and return rows in input order. ``label_counts`` maps hosts to (bad, good) page counts."""
    labels = [
        (f"http://{host}/", i < num_bad)
        for host, (num_bad, num_good) in dict(label_counts).items()
        for i in range(num_bad + num_good)
    ]
    labels_df = make_dataframe(
        spark,
        "url string, bad boolean",
        [*labels, (None, True), ("http://a.org/", None)],
    )
    pages_df = make_dataframe(spark, "page_id long, url string", enumerate(urls))
    return classify_urls(pages_df, labels_df, rules).orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/x?q=/": (
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "b.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, expected, rules=queries.URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        expected.values()
    )


def test_posterior_matches_hand_computed_values(spark):
    """With one page per host, every prior has the maximum strength of 100."""
    (row,) = judged(spark, ["http://x.a.com/"], {"x.a.com": (1, 0), "y.b.org": (0, 1)})
    expected_rate = (100 / 3 + 1) / 101
    assert row.bad_rate == pytest.approx(expected_rate)
    assert row.bad_rate_low == pytest.approx(
        expected_rate - 1.644854 * math.sqrt(expected_rate * (1 - expected_rate) / 102)
    )


def test_blocking_requires_sufficient_host_or_domain_evidence(spark):
    label_counts = {f"www.good{i}.co.uk": (1, 30) for i in range(20)} | {
        f"h{i}.spam.co.uk": (9, 1) for i in range(10)
    }
    label_counts |= {
        "once.good1.co.uk": (1, 0),
        "often.good2.co.uk": (60, 2),
        "honest.spam.co.uk": (0, 20),
    }
    expected = {
        "www.good1.co.uk": "allow",
        "once.good1.co.uk": "allow",
        "often.good2.co.uk": "block",
        "user@OFTEN.good2.co.uk.:8080": "block",
        "h1.spam.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "unknown.co.uk": "allow",
    }
    *rows, unseen_host_row = judged(
        spark,
        [f"http://{host}/" for host in [*expected, "new.spam.co.uk"]],
        label_counts,
    )
    assert [row.verdict for row in rows] == list(expected.values())
    assert unseen_host_row.bad_rate > 0.7 > 0.3 > rows[-1].bad_rate


def test_rule_overrides_reputation(spark):
    label_counts = {"bad.com": (50, 0), "bad.org": (50, 0), "good.org": (0, 200)}
    rows = judged(
        spark, ["http://bad.com/", "http://bad.org/"], label_counts, queries.URL_RULES
    )
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_pages_are_labelled_by_visible_text(spark):
    cases = [
        ("<p>Plain words here.</p><script>casino()</script><!-- poker -->", False),
        ("<p>Visit our <b>CASINO</b></p>", True),
        ("<p>buy buy buy buy now</p>", True),
        ("<p>a $$$ ### b</p>", True),
        ("<p> </p>", None),
        (None, None),
    ]
    pages_df = make_dataframe(
        spark,
        "url string, html string",
        [(str(i), html) for i, (html, _) in enumerate(cases)],
    )
    assert [
        is_bad for _, is_bad in collect_sorted_rows(label_pages_by_content(pages_df))
    ] == [is_bad for _, is_bad in cases]


def test_blocklisted_word_in_url_labels_page_as_bad(spark):
    urls = [None, "http://alphabets.org/", "http://best-Bets.org/"]
    pages_df = make_dataframe(
        spark, "url string, html string", [(url, "<p>Plain words.</p>") for url in urls]
    )
    assert collect_sorted_rows(label_pages_by_content(pages_df)) == list(
        zip(urls, [False, False, True])
    )


def test_classify_urls_handles_edge_cases(spark):
    oversized_row = 1, "http://" + "a." * 50_000 + "org/", "<" * 100_000
    rows = [
        (None, "http://a.org/", "<p>x</p>"),
        oversized_row,
        oversized_row,
        (2, None, None),
    ]
    pages_df = make_dataframe(
        spark, "page_id long, url string, html string", rows
    ).selectExpr(
        "*",
        *(f"0 AS {name}" for name in ("host", "path", "site", "bad", "rule", "text")),
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, label_pages_by_content(pages_df)).select(
            "page_id", "verdict"
        )
    ) == [(page_id, "allow") for page_id in (None, 1, 1, 2)]
    assert classify_urls(
        pages_df.limit(0), label_pages_by_content(pages_df.limit(0))
    ).isEmpty()
