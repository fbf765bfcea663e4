"""Test URL rules and blocklists. All hosts are fictitious."""

import pytest
from pyspark.sql import functions as F

from swathkit.llm.bloom import BlockedBloomFilter
from swathkit.llm.frames import create_local_df
from swathkit.llm.url_filter import canonical_url, classify_urls
from tests.support.compare import to_tuples

RULES = [
    ("test/", "allow"),
    ("Shop.test/en/", "block"),
    ("www.shop.test/en/", "allow"),
    ("tie.example/a", "allow"),
    ("example/a/bcd", "block"),
    ("both.example/", "allow"),
    ("both.example/", "block"),
    ("whole.example", "block"),
    (None, "block"),
    ("/", "block"),
    ("invalid/", "perhaps"),
]
BLOCKED_URLS = [
    "https://bad.example/x?b=2&a=1",
    "http://bad.test/x",
    "http://bad.test/x",
    None,
    "no host",
]
# Each case is a URL followed by its expected host, path, matching rule, verdict and blocklist flag.
CASES = [
    (
        "http://A.Shop.TEST/en/Ü?x=/#y",
        "a.shop.test",
        "/en/Ü",
        "shop.test/en/",
        "block",
        False,
    ),
    (
        "https://m.www.shop.test/en/",
        "m.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
        False,
    ),
    ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow", False),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow", False),
    ("http://shop.test/en", "shop.test", "/en", "test/", "allow", False),
    ("http://shop.test?to=http://x/en/", "shop.test", "", None, "allow", False),
    (
        "http://tie.example/a/bcd",
        "tie.example",
        "/a/bcd",
        "example/a/bcd",
        "block",
        False,
    ),
    ("http://both.example/", "both.example", "/", "both.example/", "block", False),
    ("http://whole.example", "whole.example", "", "whole.example", "block", False),
    (
        "http://WWW.bad.example:80/x/?a=1&utm_source=z&b=2#top",
        "www.bad.example:80",
        "/x/",
        None,
        "block",
        True,
    ),
    ("http://bad.example/x?a=1", "bad.example", "/x", None, "allow", False),
    ("http://bad.test/x", "bad.test", "/x", "test/", "allow", True),
    (
        "http://É.invalid/" + "a/" * 50_000,
        "É.invalid",
        "/" + "a/" * 50_000,
        None,
        "allow",
        False,
    ),
    ("shop.test/en/", "", "", None, "allow", False),
    ("", "", "", None, "allow", False),
    (None, "", "", None, "allow", False),
]


@pytest.fixture
def lists(spark):
    return create_local_df(
        spark, RULES, "rule string, verdict string"
    ), create_local_df(spark, zip(BLOCKED_URLS), "url string")


@pytest.mark.parametrize("is_overfull", [False, True])
def test_verdicts_are_independent_of_bloom_saturation_and_join_strategy(
    spark, configure, lists, is_overfull
):
    rules_df, blocklist_df = lists
    if is_overfull:
        blocklist_df = blocklist_df.union(
            spark.range(3000).selectExpr("concat('http://filler.example/', id)")
        )
        configure("spark.swathkit.broadcastBytes", -1)
        configure("spark.swathkit.rowsPerSalt", 1)
    pages_df = create_local_df(
        spark,
        [(case[0], "own", "own") for case in CASES * 2],
        "url string, key string, host string",
    )
    classified_df = classify_urls(pages_df, rules_df, blocklist_df, max_filter_bytes=64)
    assert sorted(
        to_tuples(classified_df.filter("key = 'own'").drop("key")), key=repr
    ) == sorted(CASES * 2, key=repr)


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark, lists):
    rules_df, blocklist_df = lists
    assert {
        row.verdict
        for row in classify_urls(
            blocklist_df, rules_df.limit(0), blocklist_df.limit(0)
        ).collect()
    } == {"allow"}
    assert classify_urls(blocklist_df.limit(0), rules_df, blocklist_df).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.of(
        keys_df.filter("id < 20000"), bits_per_key=16, max_bytes=1 << 20
    )
    hits_df = keys_df.groupBy(F.col("id") < 20_000).agg(
        F.sum(F.size(bloom.possible(F.array("key"))))
    )
    counts = dict(to_tuples(hits_df))
    assert counts[True] == 20_000 and 0 < counts[False] < 60


def test_equivalent_urls_share_a_canonical_url(spark):
    urls = [
        "https://user@WWW.Site.example.:443//a//b/?z=1&gclid=7&a=&#part",
        "http://site.example/a/b?a=&z=1",
    ]
    canonical_df = create_local_df(spark, zip(urls), "url string").select(
        canonical_url(F.col("url"))
    )
    assert to_tuples(canonical_df) == [("site.example/a/b?a=&z=1",)] * 2
