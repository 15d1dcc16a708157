"""Tests for listed and mined URL rules, using synthetic URLs."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import pytest

from consort.llm.queries import LISTED_URL_RULES, read_table, url_verdicts
from consort.llm.url_filter import classify_urls, mine_block_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    run_in_duckdb,
    table,
    with_conflicting_columns,
)

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def test_mines_minimal_high_confidence_rules_that_block_unseen_urls(stressed):
    examples = []
    for left, right, page, n in product(
        ["free", "old"], ["spins", "books"], "abc", range(4)
    ):
        blocked = (
            (left, right) == ("free", "spins") or page == "c" or (left, n) == ("old", 0)
        )
        tokens = {f"host:{left}", f"host:{right}", "host:test", f"path:{page}"}
        examples.append((f"http://{left}-{right}.test/{page}/{n}", blocked, tokens))
    expected = {}
    for size in (1, 2, 3):
        for rule in combinations(
            sorted(set().union(*(tokens for *_, tokens in examples))), size
        ):
            matched_labels = [
                blocked for _, blocked, tokens in examples if tokens.issuperset(rule)
            ]
            is_minimal = not any(set(rule).issuperset(shorter) for shorter in expected)
            if (
                is_minimal
                and (sum(matched_labels) + 1) / (len(matched_labels) + 2) >= 0.85
            ):
                expected[rule] = sum(matched_labels)

    labelled = [example[:2] for example in examples] * 2 + [
        (None, True),
        ("http://x/", None),
    ]
    rules_df = mine_block_rules(table(stressed, labelled, LABELLED))
    assert {tuple(row.tokens): row.support for row in rules_df.collect()} == expected
    assert set(expected) == {("path:c",), ("host:free", "host:spins")}

    expected_verdicts = {
        "http://SPINS.free.example/": "block",
        "http://free.example/spins": "allow",
        "http://x.example/c?d": "block",
        "http://free-spins.org/fr/": "allow",
    }
    pages_df = table(stressed, list(enumerate([*expected_verdicts] * 8)), PAGES)
    actual = (
        classify_urls(pages_df, rules_df, LISTED_URL_RULES)
        .select("url", "verdict")
        .collect()
    )
    assert sorted(actual) == sorted([*expected_verdicts.items()] * 8)


@pytest.mark.parametrize("basket_tokens", [3, 10])
def test_mines_all_rules_when_url_tokens_exceed_basket_size(spark, basket_tokens):
    # Only x, y and z together predict blocking; each alone is less predictive than any filler token.
    filler = "/".join("abcdefghijkl")
    labelled = [(f"http://1/{filler}/x/y/z/{n}", True) for n in range(6)]
    for (first, second), prefix, n in product(
        combinations("xyz", 2), [filler, ""], range(4)
    ):
        labelled.append((f"http://1/{prefix}/{first}/{second}/{n}", False))
    rules_df = mine_block_rules(
        table(spark, labelled, LABELLED), basket_tokens=basket_tokens
    )
    assert rules_df.select("tokens", "support").collect() == [
        (["path:x", "path:y", "path:z"], 6)
    ]


def test_mines_no_rules_without_frequent_tokens(spark):
    labelled = [(f"http://{name}/", True) for name in "abcdefgh"]
    assert mine_block_rules(table(spark, labelled, LABELLED)).collect() == []


def test_listed_rules_handle_edge_cases(spark):
    long_path = "/" + "a/" * 100_000
    cases = {
        "http://WWW.Example.NET/en/x?y#z": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?next=http://a.org/fr/": ("example.net", "", None, "allow"),
        "ftp://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_rules_df = mine_block_rules(table(spark, [], LABELLED))
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in cases], PAGES), "host", "rule"
    )
    rows = classify_urls(pages_df, empty_rules_df, LISTED_URL_RULES).collect()
    assert_conflicting_columns_preserved(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert classify_urls(table(spark, [], PAGES), empty_rules_df).collect() == []


def test_sample_pages_match_reference_sql(spark, tables):
    expected = run_in_duckdb(
        "listed_url_rules", pages=read_table(spark, tables, "pages")
    )
    assert_same_rows(
        url_verdicts(spark, tables).select(expected.column_names), expected
    )


def get_url_verdicts(spark, data_dir, urls, labels):
    table(spark, list(enumerate(urls)), PAGES).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    labels = table(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return [row.verdict for row in sorted(url_verdicts(spark, str(data_dir)).collect())]


@pytest.mark.parametrize(
    ("labels", "blocked"),
    [
        pytest.param([], 0, id="empty"),
        pytest.param([(n, 1, 0) for n in range(900, 950)], 0, id="unrelated"),
        pytest.param([(n, 0, 1) for n in range(100)], 0, id="all bad"),
        pytest.param([(n, 1, 0) for n in (101, 103, 105)], 20, id="hardly any good"),
    ],
)
def test_imbalanced_labels_do_not_block_benign_pages(spark, tmp_path, labels, blocked):
    urls = [f"http://casino.com/en/{n}" for n in range(20)]
    urls += [
        f"http://news.{'edu/it' if n % 2 else 'com/en'}/{n}" for n in range(20, 300)
    ]
    expected = ["block" if n < blocked else "allow" for n in range(300)]
    assert get_url_verdicts(spark, tmp_path, urls, labels) == expected


def test_verdicts_match_brute_force_when_signal_is_only_in_labels(spark, tmp_path):
    rng, urls, labels = random.Random(2), [], {}
    for n in range(1500):
        host = rng.choice("abcde")
        topic = rng.choice("vwxyz")
        urls.append(f"http://{host}.example.edu/{topic}/{n}")
        is_bad = ((host, topic) == ("a", "v") or topic == "z") != (rng.random() < 0.03)
        labels |= {n: is_bad} if n % 2 else {}
    token_sets = [set(re.findall("[a-z]+", url.removeprefix("http"))) for url in urls]
    n_bad, n_good = (
        sum(label == target for label in labels.values()) for target in (True, False)
    )

    def meets_thresholds(rule: tuple) -> bool:
        matched_labels = [
            labels.get(n)
            for n, tokens in enumerate(token_sets)
            if tokens.issuperset(rule)
        ]
        smoothed_tp = matched_labels.count(True) + 1
        smoothed_fp = matched_labels.count(False) + 1
        is_safe = matched_labels.count(None) <= 0.05 * 750 or smoothed_fp <= 0.05 * (
            n_good + 2
        )
        beats_base_rate = smoothed_tp / smoothed_fp >= 2 * (n_bad + 1) / (n_good + 1)
        return (
            smoothed_tp / (smoothed_tp + smoothed_fp) >= 0.85
            and beats_base_rate
            and is_safe
        )

    candidates = (
        rule
        for size in (1, 2, 3)
        for rule in combinations(set().union(*token_sets), size)
    )
    rules = list(filter(meets_thresholds, candidates))
    expected = [
        "block" if any(map(tokens.issuperset, rules)) else "allow"
        for tokens in token_sets
    ]
    label_rows = [(n, 1, int(is_bad)) for n, is_bad in labels.items()]
    assert get_url_verdicts(spark, tmp_path, urls, label_rows) == expected
    assert expected == [
        "block" if "z" in tokens or tokens > {"a", "v"} else "allow"
        for tokens in token_sets
    ]
