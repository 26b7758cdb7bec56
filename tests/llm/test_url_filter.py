"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import generate_prose
from tests.support import rows_of

ALLOWS_ALL = UrlModel([0.0], -1.0)
BLOCKS_ALL = UrlModel([0.0], 1.0)
LABELLED_SCHEMA = "url string, blocked boolean"
# Each case is (URL, expected host, expected path, expected matching rule).
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.net/en/", "", "", None),
    ("http://", "", "", None),
    ("http://a.net", "a.net", "", None),
    ("http://a.net?x=/", "a.net", "", None),
    ("http://net/", "net", "/", "net/"),
    ("http://internet/", "internet", "/", None),
    (
        "http://WWW.Example.NET/en/Page?q=1#top",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://counterexample.net/en/", "counterexample.net", "/en/", "net/"),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("http://m.example.com/de/1#a?b", "m.example.com", "/de/1", "example.com/de/"),
    ("http://example.com/de", "example.com", "/de", None),
    ("x\n://Ü.org/fr/\nhttp://b.net/", "Ü.org", "/fr/\nhttp://b.net/", "org/fr/"),
    ("http://long.test/" + "ab😀" * 30_000, "long.test", "/" + "ab😀" * 30_000, None),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(enumerate(urls), "page_id long, url string")


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for n in range(400):
        parts = [generate_prose(rng, 1).lower().strip(".") for _ in range(4)]
        if n % 3 == 0:
            parts[rng.randrange(4)] = rng.choice(
                ["casino", "casinos", "pills", "bestpills"]
            )
        rows.append(("https://{}-{}.example/{}/{}".format(*parts), n % 3 == 0))
    return rows


@pytest.mark.parametrize(
    ("model", "otherwise"), [(ALLOWS_ALL, ALLOW), (BLOCKS_ALL, BLOCK)]
)
def test_uses_longest_matching_rule_and_falls_back_to_model(spark, model, otherwise):
    verdicts = {str(rule): rule.verdict for rule in URL_RULES}
    pages_df = make_pages_df(spark, [case[0] for case in CASES]).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS winner"
    )
    expected = [
        (n, host, path, rule, verdicts.get(rule, otherwise))
        for n, (_, host, path, rule) in enumerate(CASES)
    ]
    assert (
        rows_of(classify_urls(pages_df, URL_RULES, model).drop("block_probability"))
        == expected
    )


def test_block_rule_wins_ties_and_duplicate_rows_are_preserved(spark):
    pages_df = spark.createDataFrame(
        [(None, "http://a.test/bc")] * 2, "page_id long, url string"
    )
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/bc")]
    assert (
        rows_of(classify_urls(pages_df, rules, ALLOWS_ALL).select("rule", "verdict"))
        == [("test/bc", BLOCK)] * 2
    )
    assert classify_urls(pages_df.limit(0), [], ALLOWS_ALL).isEmpty()


def test_model_generalizes_to_unseen_urls(spark):
    model = fit_url_model(
        spark.createDataFrame(
            [*generate_labelled_urls(1), (None, False), ("x", None)], LABELLED_SCHEMA
        )
    )
    held_out = generate_labelled_urls(2)
    predictions = classify_urls(
        make_pages_df(spark, [url for url, _ in held_out]), [], model
    ).collect()
    assert sum(
        (row.verdict == BLOCK) == held_out[row.page_id][1] for row in predictions
    ) >= 0.98 * len(held_out)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False, None], ALLOW), ([True, True], BLOCK)]
)
def test_verdict_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    model = fit_url_model(
        spark.createDataFrame(
            [("http://a.test/", label) for label in labels], LABELLED_SCHEMA
        )
    )
    assert (
        classify_urls(make_pages_df(spark, ["http://b.test/"]), [], model)
        .first()
        .verdict
        == verdict
    )
