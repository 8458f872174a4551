"""Tests for listed (allowlist/blocklist) and mined URL rules. All URLs are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.llm import queries
from starloom.llm.tables import PAGES
from starloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_url_rules,
    mine_rules,
)
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    statement,
    with_clashing_columns,
)
from tests.support import assert_same_result, make_df, listed, get_physical_plan

LABELED_URL_SCHEMA = "url string, blocked boolean"


def make_pages_df(urls):
    return make_df(PAGES, enumerate(urls))


@pytest.fixture(scope="module")
def examples():
    """Return (host, path, blocked) examples.

    Most "casino" URLs are blocked. The "free" host and the "download" path are blocked in
    combination, but neither implies a block on its own.
    """
    rng = random.Random(0)
    host_path_pairs = [
        (
            rng.choice(["casino", "free", "news", "shop"]),
            rng.choice(["download", "faq", "blog"]),
        )
        for _ in range(600)
    ]
    return [
        (
            host,
            path,
            rng.random() < 0.9 if host == "casino" else host + path == "freedownload",
        )
        for host, path in host_path_pairs
    ]


@pytest.fixture(scope="module")
def mined(examples):
    rows = [
        (f"http://{host}/{path}/{i}", is_blocked)
        for i, (host, path, is_blocked) in enumerate(examples)
    ]
    return mine_rules(make_df(LABELED_URL_SCHEMA, rows))


def test_listed_rules_match_reference_sql(spark, duck, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    listed_verdicts_df = result_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    expected = duck.sql(statement("listed_url_rules")).to_arrow_table()
    assert_same_result(listed_verdicts_df.select(expected.column_names), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_longest_rule_matching_host_or_parent_domain_takes_precedence():
    cases = {
        "https://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None, ALLOW),
        "://net/es/\n": ("net", "/es/\n", "net/es/", BLOCK),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result_df = apply_url_rules(make_pages_df(cases), queries.URL_RULES, [])
    assert listed(result_df, "host", "path", "rule", "verdict") == list(cases.values())


def test_block_takes_precedence_between_listed_rules_of_equal_length():
    rules = [ListedRule(ALLOW, "a.org", "/"), ListedRule(BLOCK, "org", "/ab")]
    assert (
        apply_url_rules(make_pages_df(["http://a.org/ab"]), rules, []).first().verdict
        == BLOCK
    )


def test_mined_rules_match_brute_force(examples, mined):
    baskets = [
        (frozenset([f"host:{host}", f"path:{path}"]), is_blocked)
        for host, path, is_blocked in examples
    ]
    itemsets = {
        frozenset(subset)
        for tokens, _ in baskets
        for n in (1, 2)
        for subset in combinations(tokens, n)
    }
    strong_rules = {}
    for tokens in itemsets:
        verdicts = [
            BLOCK if is_blocked else ALLOW
            for basket, is_blocked in baskets
            if tokens <= basket
        ]
        for verdict in set(verdicts):
            if verdicts.count(verdict) >= max(10, 0.8 * len(verdicts)):
                strong_rules[tokens, verdict] = verdicts.count(verdict) / len(verdicts)
    expected = {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            confidence > strong_rules.get((subset, verdict), 0)
            for subset in itemsets
            if subset < tokens
        )
    }
    assert {
        (frozenset(rule.tokens), rule.verdict): rule.confidence for rule in mined
    } == expected


@pytest.mark.parametrize("slug_lengths", [(13, 14), (0, 2, 5, 14)])
def test_mined_rules_match_brute_force_for_long_urls(slug_lengths):
    """The "hot" host alone is less predictive than any slug token, but all its downloads are blocked."""
    rng = random.Random(1)
    rows, support_counts = [], Counter()
    for _ in range(600):
        slug_length = rng.choice(slug_lengths)
        action = rng.choice(["download", "faq"])
        host = rng.choice(["hot", "news", "shop"] if slug_length else ["hot", "tiny"])
        is_blocked = (
            action == "download" if host in ("hot", "tiny") else rng.random() < 0.5
        )
        vocabulary = (
            "abcdefghijklmn"
            if rng.random() < (0.7 if is_blocked else 0.3)
            else "mnopqrstuvwxyz"
        )
        path_words = [action, *rng.sample(vocabulary, slug_length)]
        rows.append((f"http://{host}/{'-'.join(path_words)}", is_blocked))
        tokens = sorted([f"host:{host}", *(f"path:{word}" for word in path_words)])
        itemsets = (subset for n in (1, 2, 3) for subset in combinations(tokens, n))
        support_counts.update(
            (itemset, BLOCK if is_blocked else ALLOW) for itemset in itemsets
        )
    confidence_by_rule = {
        (tokens, verdict): count
        / (support_counts[tokens, BLOCK] + support_counts[tokens, ALLOW])
        for (tokens, verdict), count in support_counts.items()
    }
    expected = {
        (tokens, verdict, support_counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if support_counts[tokens, verdict] >= 10
        and confidence >= 0.8
        and all(
            confidence_by_rule[subset, verdict] < confidence
            for n in range(1, len(tokens))
            for subset in combinations(tokens, n)
        )
    }
    assert (("host:hot", "path:download"), BLOCK) in {rule[:2] for rule in expected}
    rules = mine_rules(make_df(LABELED_URL_SCHEMA, rows))
    actual = {
        (tuple(sorted(r.tokens)), r.verdict, r.support, r.confidence) for r in rules
    }
    assert actual == expected


def test_mined_rules_apply_when_no_listed_rule_matches(mined):
    cases = {
        "http://my-casino.org/": BLOCK,
        "http://free.org/x/download.html": BLOCK,
        "http://free.org/faq": ALLOW,
        "http://other.org/download": ALLOW,
        "http://download.org/free": ALLOW,
        "http://casino.com/": ALLOW,
    }
    result_df = apply_url_rules(make_pages_df(cases), queries.URL_RULES, mined)
    assert listed(result_df, "verdict") == [*zip(cases.values())]


def test_handles_edge_case_rows():
    long_url = "http://bad.org/" + "/".join("a" * length for length in range(1, 300))
    rows = [(long_url, True)] * 20 + [("http://fine.org/", False)] * 20
    rows += [(None, True), ("", False), ("http://bad.org/", None)]
    edge_case_df = with_clashing_columns(make_df(LABELED_URL_SCHEMA, rows)).withColumn(
        "host", lit(1)
    )
    result_rows = apply_url_rules(edge_case_df, [], mine_rules(edge_case_df)).collect()
    assert [row.verdict for row in result_rows[:42]] == [BLOCK] * 20 + [ALLOW] * 22
    assert_preserves_extra_columns(result_rows)


def test_empty_input_yields_no_rules_and_no_rows(mined):
    assert mine_rules(make_df(LABELED_URL_SCHEMA, [])) == []
    assert apply_url_rules(make_pages_df([]), queries.URL_RULES, mined).isEmpty()
