"""Tests for URL parsing, rule matching and classifier accuracy on held-out URLs. All URLs are synthetic."""

import random

import pytest

from tallyward.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_rows_equal, create_df

LABELLED_URL_SCHEMA = "url STRING, blocked BOOLEAN"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs, 10% of which have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = [generate_text(rng, 1), generate_text(rng, 1, "oo")]
        blocked = i % 10 == 0
        parts[rng.randrange(2)] += rng.choice(
            ["casino", "-pills"] if blocked else ["", "news", "-wiki"]
        )
        rows.append(
            (f"https://{parts[0]}.example.org/{parts[1]}/{rng.randrange(999)}", blocked)
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(1, 800),
        (None, True),
        ("http://a.example.org/", None),
        ("", False),
        ("", False),
    ]
    return train_url_classifier(
        with_clashing_columns(create_df(spark, LABELLED_URL_SCHEMA, rows))
    )


def create_urls_df(spark, *urls: str | None):
    return create_df(spark, "url STRING", [(url,) for url in urls])


def test_classifies_held_out_urls_by_host_and_path(spark, classifier):
    predictions = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 2000)),
        classifier,
    ).toPandas()
    assert ((predictions.verdict == BLOCK) == predictions.blocked).groupby(
        predictions.blocked
    ).mean().min() >= 0.98


def test_extracts_host_and_path_from_edge_case_urls(spark, classifier):
    expected_parts = {
        None: ("", ""),
        "": ("", ""),
        "example.org/a": ("", ""),
        "://": ("", ""),
        "HTTP://Ann@É.Example.ORG:80/A/b?c=/d#e": ("ann@É.example.org:80", "/A/b"),
        "x://host?next=http://other/": ("host", ""),
        "a\n://b\n/c\n#d": ("b\n", "/c\n"),
        "x://h/" + "p" * 1_500_000: ("h", "/" + "p" * 1_500_000),
    }
    result = classify_urls(
        with_clashing_columns(create_urls_df(spark, *expected_parts, *expected_parts)),
        classifier,
    ).where("verdict IN ('allow', 'block')")
    assert_rows_equal(
        result.select("url", "host", "path", "rule"),
        [(url, *parts, None) for url, parts in expected_parts.items()] * 2,
    )
    assert (
        classify_urls(create_urls_df(spark, None), classifier).first().verdict == ALLOW
    )
    assert classify_urls(create_urls_df(spark), classifier).isEmpty()


def test_longest_matching_rule_overrides_classifier(spark, classifier):
    rules = [
        UrlRule(BLOCK, "net"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "example.net", "/en/"),
    ]
    expected = [
        ("http://casino.example.net/en/casino", "example.net/en/", ALLOW),
        ("http://EXAMPLE.net/en/", "example.net/en/", ALLOW),
        ("http://example.net/EN/", "net/", BLOCK),
        ("http://counterexample.net/en/", "net/", BLOCK),
        ("http://news.example.net?/", None, ALLOW),
        ("http://kacasino.example.org/casino", None, BLOCK),
    ]
    result = classify_urls(
        create_urls_df(spark, *(row[0] for row in expected)), classifier, rules
    )
    assert_rows_equal(result.select("url", "rule", "verdict"), expected)


def test_classifier_trained_on_empty_input_blocks_nothing(spark):
    result = classify_urls(
        create_urls_df(spark, "http://casino.example.org/"),
        train_url_classifier(create_df(spark, LABELLED_URL_SCHEMA, [])),
    )
    assert_rows_equal(result.select("block_probability", "verdict"), [(0.5, ALLOW)])
