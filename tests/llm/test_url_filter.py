import numpy as np
import pytest
from pyspark.sql import functions as F

from minutetally.llm.bloom import build_bloom_filter, probe_bloom_filter
from minutetally.llm.url_filter import ALLOW, BLOCK, Rule, canonical_url, classify_urls
from tests.llm.corpus import sort_rows, table, collect_tuples

PAGES = "page_id BIGINT, url STRING"
LIST = "url STRING"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select(F.xxhash64("id"))
    blocks = build_bloom_filter(keys).value
    assert len(probe_bloom_filter(blocks, keys.toArrow()[0].to_numpy())) == 20_000
    absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000)
    assert len(probe_bloom_filter(blocks, absent_keys)) < 300
    assert build_bloom_filter(keys, max_bytes=1024).value.nbytes <= 1024


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Example.com.:443/A/?utm_source=x&b=2&a=1#top": "example.com/A?a=1&b=2",
        "http://example.com:8080?ref=x": "example.com:8080",
        "http://example.com/?referrer=1": "example.com?referrer=1",
        "example.com/no-scheme": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in expected], LIST)
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


def test_longest_matching_rule_takes_precedence_over_block_list(spark):
    rules = [
        Rule(BLOCK, "net"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(ALLOW, "tie.org"),
        Rule(BLOCK, "tie.org"),
    ]
    blocked_urls = [
        "http://www.bad.com/x/",
        "https://bad.com/x",
        "http://example.net/en/1",
        None,
        "",
    ]
    long_path = "/" + "p" * 100_000
    cases = {
        "https://A.Example.NET/en/2?x#y": (
            "a.example.net",
            "/en/2",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/", ALLOW),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "https://example.net?to=http://x.net/": ("example.net", "", None, ALLOW),
        "https://internet/": ("internet", "/", None, ALLOW),
        "https://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        "https://bad.com/x#top": ("bad.com", "/x", None, BLOCK),
        "://É.com/a\nb": ("É.com", "/a\nb", None, ALLOW),
        f"http://bad.com{long_path}": ("bad.com", long_path, None, ALLOW),
        "bad.com/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [*enumerate(cases), *enumerate(cases), (None, "https://bad.com/x#top")]
    block_list = table(spark, [(url,) for url in blocked_urls], LIST)
    result = classify_urls(table(spark, pages, PAGES), block_list, rules)
    assert collect_tuples(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows((page_id, *cases[url]) for page_id, url in pages)


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(6000).selectExpr(
        "id AS page_id", "'http://example.org/' || id AS url"
    )
    result = classify_urls(pages, pages.filter("page_id < 3000"), bits_per_key=1)
    assert collect_tuples(result.filter("listed"), "page_id") == sort_rows(
        (n,) for n in range(3000)
    )


def test_empty_tables_and_unknown_verdicts(spark):
    pages = table(spark, [(1, "http://example.org/")], PAGES)
    assert collect_tuples(classify_urls(pages, pages.limit(0)), "verdict") == [(ALLOW,)]
    assert classify_urls(pages.limit(0), pages).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, pages, [Rule("deny", "org")])
