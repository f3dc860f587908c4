"""Test URL canonicalization, site rules and the blocklist. All URLs are synthetic."""

import pytest

from ledgerloom.llm import urls
from ledgerloom.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_url_rules
from tests.comparison import get_final_plan, values
from tests.llm.made_up import documents


def pages(spark, page_urls, *conflicting_columns):
    return documents(
        spark, list(enumerate(page_urls)), *conflicting_columns
    ).withColumnRenamed("text", "url")


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://me@WWW.Shop.Example.:443/a/./b/../c//?utm_source=x&b=2&a=1#top": "shop.example/a/c?a=1&b=2",
        "http://shop.example/%7euser/%2fx%zz%/index.html": "shop.example/~user/%2Fx%zz%",
        "http://shop.example": "shop.example/",
        "http://shop.example:8080/../A?": "shop.example:8080/A",
        "shop.example/a": None,
        "file:///etc": None,
        None: None,
    }
    assert (
        dict(
            pages(spark, expected).select("url", urls.canonicalize_url("url")).collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/es/"),
        UrlRule(ALLOW, "x.com"),
        UrlRule(BLOCK, "com", "/de"),
    ]
    expected = {
        "http://M.A.ORG/es/1?x#y": ("m.a.org", "/es/1", "a.org/es/", BLOCK),
        "http://ba.org/es/1": ("ba.org", "/es/1", "org/", ALLOW),
        "http://a.org/ES/listed": ("a.org", "/ES/listed", "org/", ALLOW),
        "http://x.com/de": ("x.com", "/de", "com/de", BLOCK),
        "http://a.org?/es/": ("a.org", "", None, ALLOW),
        "http://Ä.net/u?to=http://a.org/es/": ("Ä.net", "/u", None, ALLOW),
        "https://www.b.net/listed/#part": ("www.b.net", "/listed/", None, BLOCK),
        "a.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = pages(
        spark,
        [
            "http://b.net/listed",
            "http://b.net/listed",
            "http://a.org/ES/listed",
            None,
            "",
        ],
    )
    result_df = evaluate_url_rules(
        pages(spark, [*expected] * 2, "host", "Verdict", "listed", "_block", "_words"),
        blocklist_df,
        rules,
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert {(row["_block"], row["_words"]) for row in rows} == {("mine", "mine")}


def test_hash_join_removes_false_positives_from_saturated_bloom_filter(
    spark, as_if_large
):
    crawl_df = spark.range(3000).selectExpr(
        "id", "concat('http://a.example/', IF(id < 1000, 0, id)) AS url"
    )
    result_df = evaluate_url_rules(
        crawl_df, crawl_df.where("id % 7 = 0"), max_blocks=1
    ).select("id", "verdict")
    assert "ShuffledHashJoin" in get_final_plan(result_df)
    assert values(result_df) == [
        (n, BLOCK if n < 1000 or n % 7 == 0 else ALLOW) for n in range(3000)
    ]


def test_handles_very_long_url_and_empty_inputs(spark):
    long_url_df = pages(spark, ["http://a.example/" + "x/../y/" * 50_000])
    empty_df = pages(spark, [])
    assert values(evaluate_url_rules(long_url_df, long_url_df), "verdict") == [(BLOCK,)]
    assert values(evaluate_url_rules(long_url_df, empty_df), "verdict") == [(ALLOW,)]
    assert evaluate_url_rules(empty_df, long_url_df).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "org")
