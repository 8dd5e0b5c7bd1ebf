"""Tests for URL classification with site rules and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

import pytest

from playtally.llm.queries import SITE_RULES
from playtally.llm.url_rules import MINED_RULE_SCHEMA, classify_urls, mine_rules
from tests.helpers import assert_rows_equal, to_tuples
from tests.llm.corpora import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool, set[str]]]:
    """Generate (url, blocked, tokens) rows, blocking "casino" or the combination of "free" and "pills"."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host_words = rng.sample(["free", "news", "shop", "casino", "wiki", "home"], 2)
        topic = rng.choice(["pills", "books", "maps"])
        blocked = "casino" in host_words or ("free" in host_words and topic == "pills")
        tokens = {f"host:{word}" for word in [*host_words, "test"]} | {f"path:{topic}"}
        urls.append((f"https://{'-'.join(host_words)}.test/{topic}", blocked, tokens))
    return urls


@pytest.fixture(scope="module")
def mined(spark):
    examples = [row[:2] for row in generate_labelled_urls(0, 400)] + [
        ("http://news.test/", None)
    ]
    return mine_rules(
        with_conflicting_columns(table(spark, examples, LABELLED_URLS_SCHEMA)),
        min_support=0.01,
    )


def brute_force_minimal_rules(
    examples: list[tuple[str, bool, set[str]]], min_support_count: int
) -> list[tuple]:
    """Return (items, support, confidence) for each minimal rule by enumerating itemsets of size 1-3."""
    rules = {}
    for size in (1, 2, 3):
        for items in combinations(
            sorted(set().union(*(row[2] for row in examples))), size
        ):
            labels = [
                blocked for _, blocked, tokens in examples if tokens.issuperset(items)
            ]
            is_strong = (
                sum(labels) >= min_support_count and sum(labels) / len(labels) >= 0.9
            )
            if is_strong and not any(set(rule) < set(items) for rule in rules):
                rules[items] = sum(labels) / len(examples), sum(labels) / len(labels)
    return [(list(items), *metrics) for items, metrics in rules.items()]


def make_path_example(words: list[str], blocked: bool) -> tuple[str, bool, set[str]]:
    return f"file:///{'/'.join(words)}", blocked, {f"path:{word}" for word in words}


def test_mined_rules_match_brute_force_minimal_rules(mined):
    expected = brute_force_minimal_rules(generate_labelled_urls(0, 400), 4)
    assert [rule[0] for rule in expected] == [
        ["host:casino"],
        ["host:free", "path:pills"],
    ]
    assert_rows_equal(mined.drop("key"), expected)


@pytest.mark.parametrize("basket_tokens", [3, 12])
def test_mines_all_rules_when_urls_exceed_basket_size(spark, basket_tokens):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(24)]
    examples = []
    for _ in range(60):
        path = rng.sample(words, rng.randint(2, 18))
        blocked = {"w1", "w2", "w3"} <= set(path) or rng.random() < 0.3
        examples.append(make_path_example(path + ["twin"] * ("w1" in path), blocked))
    expected = brute_force_minimal_rules(examples, 3)
    assert ["path:twin", "path:w2", "path:w3"] in [rule[0] for rule in expected]
    labelled_df = table(spark, [row[:2] for row in examples], LABELLED_URLS_SCHEMA)
    assert_rows_equal(
        mine_rules(labelled_df, basket_tokens=basket_tokens).drop("key"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_mines_pair_of_weak_tokens_among_higher_confidence_tokens(spark):
    filler = [f"w{i}" for i in range(500)]
    examples = [make_path_example([*filler, "free", "pills"], True)] * 5
    examples += [
        make_path_example([*filler, word], False) for word in ("free", "pills")
    ]
    examples += [
        make_path_example(["free"], False),
        make_path_example(["pills"], False),
    ] * 20
    rules_df = mine_rules(
        table(spark, [row[:2] for row in examples], LABELLED_URLS_SCHEMA)
    )
    assert_rows_equal(
        rules_df.select("items", "confidence"), [(["path:free", "path:pills"], 1.0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_classifies_held_out_urls(spark, mined):
    held_out = (
        generate_labelled_urls(1, 200) + [("http://casino.test", True, set())] * 100
    )
    pages_df = table(
        spark, [(page_id, row[0]) for page_id, row in enumerate(held_out)], PAGES_SCHEMA
    )
    expected = [
        (page_id, "block" if row[1] else "allow")
        for page_id, row in enumerate(held_out)
    ]
    assert_rows_equal(
        classify_urls(pages_df, [], mined).select("page_id", "verdict"), expected
    )


def test_applies_longest_matching_site_rule_and_handles_edge_case_urls(spark, mined):
    long_path = "/" + "x/" * 50_000 + "pills"
    cases = {
        "http://A.Example.NET/en/X?q": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/#/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/?u=http://a.net/": ("planet", "/", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://casino.org/FR/": ("casino.org", "/FR/", None, "block"),
        "://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        f"http://free.test{long_path}": ("free.test", long_path, None, "block"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages_df, SITE_RULES, mined).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows_equal(classified_df, list(cases.values()) * 2)


def test_mines_repeated_long_url_without_enumerating_all_token_subsets(spark):
    long_url = "http://a.test/" + "/".join(f"word{i}" for i in range(60))
    examples = [(long_url, True), ("http://a.test/", False), (None, True)] * 10
    rules_df = mine_rules(table(spark, examples, LABELLED_URLS_SCHEMA))
    pages_df = table(spark, [(1, long_url), (2, "http://a.test/")], PAGES_SCHEMA)
    classified_df = classify_urls(pages_df, [], rules_df).select("page_id", "verdict")
    assert_rows_equal(classified_df, [(1, "block"), (2, "allow")])


def test_empty_tables(spark):
    assert to_tuples(mine_rules(table(spark, [], LABELLED_URLS_SCHEMA))) == []
    empty_pages_df = table(spark, [], PAGES_SCHEMA)
    empty_rules_df = table(spark, [], MINED_RULE_SCHEMA)
    assert to_tuples(classify_urls(empty_pages_df, SITE_RULES, empty_rules_df)) == []
