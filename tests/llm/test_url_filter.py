from urllib.parse import quote, urljoin

from pyspark.sql import functions as F

from weathermart.llm.url_filter import RULE_SCHEMA, apply_url_rules
from weathermart.llm.urls import canonicalize_url, resolve_url

# All hostnames are fictitious.
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/ok"),
    ("block", "a.bad.test", "/ok/not"),
    ("allow", "Good.test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
]


def collect_filter_results(spark, pages, redirects=()):
    pages_df = spark.createDataFrame(pages, "url string, html string").withColumns(
        {"host": F.lit(1), "node": F.lit(2)}
    )
    redirects_df = spark.createDataFrame(list(redirects), "url string, target string")
    rows = apply_url_rules(
        pages_df, spark.createDataFrame(RULES, RULE_SCHEMA), redirects_df
    ).collect()
    assert len(rows) == len(pages) and all(row.node == 2 for row in rows)
    return {row.url: row for row in rows}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://X.BAD.test/a?b#c": ("x.bad.test", "/a", "bad.test/", "block"),
        "http://a.bad.test/okay": ("a.bad.test", "/okay", "bad.test/ok", "allow"),
        "http://a.bad.test/ok/not": (
            "a.bad.test",
            "/ok/not",
            "a.bad.test/ok/not",
            "block",
        ),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "http://good.test?to=http://bad.test/": ("good.test", "", "good.test", "allow"),
        "bad.test/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_filter_results(spark, [(url, None) for url in expected] * 2)
    assert {
        url: (row.host, row.path, row.rule, row.verdict) for url, row in rows.items()
    } == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    hops = [f"http://hop.test/{(7 * i) % 20}" for i in range(20)]
    pages = {
        "http://m.test/a/1": (
            "x" * 500_000 + '<LINK href="../b?y=2&amp;x=1" rel=canonical>',
            "block",
        ),
        "https://www.m.test/b?x=1&y=2": (
            f"<meta content='0; URL={hops[0]}' http-equiv='refresh'>",
            "block",
        ),
        "http://good.test/": ('<link rel="canonical" href="//hop.test/3">', "allow"),
        "http://m.test/c": (
            '<!-- <link rel="canonical" href="http://bad.test/"> -->',
            "allow",
        ),
        "http://m.test/d": (
            '<link rel="icon" href="http://bad.test/"><link rel="canonical" href="c">',
            "allow",
        ),
        None: ('<link rel="canonical" href="http://bad.test/">', "allow"),
        **{f"http://many.test/{i}": ("", "block") for i in range(300)},
    }
    redirects = [
        *zip(hops, hops[1:]),
        (hops[-1], hops[5]),
        (hops[-1], "http://bad.test/end"),
    ]
    redirects += [(f"http://many.test/{i}", hops[9]) for i in range(300)] + [
        ("http://m.test/c", None)
    ]
    rows = collect_filter_results(
        spark, [(url, html) for url, (html, _) in pages.items()], redirects
    )
    assert {url: row.verdict for url, row in rows.items()} == {
        url: verdict for url, (_, verdict) in pages.items()
    }
    assert {row.blocked_through for row in rows.values() if row.verdict == "block"} == {
        "http://bad.test/end"
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_filter_results(spark, []) == {}


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user@WWW.Site.test:80": "site.test/",
        "https://site.test:443/a/./b/../C/?z=1&utm_source=x&a=2#top": "site.test/a/C/?a=2&z=1",
        "http://site.test.:443/a/..": "site.test.:443/",
        "ftp://site.test/.well?": "ftp://site.test/.well",
        "nothing": None,
        "http:///a": None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_canonicalizes_percent_encoding(spark):
    expected = {
        f"http://site.test/a%{code:02x}b": f"site.test/a{quote(bytes([code]), '')}b"
        for code in range(256)
    }
    expected |= {
        "http://%53ite.test/a/%2e%2E/b?%75tm_source=x&q=%3d": "site.test/b?q=%3D",
        "http://site.test/100%/%zz/%é/%4": "site.test/100%/%zz/%é/%4",
        "http://site.test/%2541": "site.test/%2541",
        "%41": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_block_rule_applies_to_percent_encoded_url(spark):
    urls = [
        "http://site.test/ads/1",
        "http://site.test/%61ds/1",
        "http://site.test/ads%2F1",
    ]
    pages_df = spark.createDataFrame(
        [(url, None) for url in urls], "url string, html string"
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame([("block", "site.test", "/ads/")], RULE_SCHEMA)
    )
    assert dict(result_df.select("url", "verdict").collect()) == dict(
        zip(urls, ["block", "block", "allow"])
    )


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g/",
        "/g",
        "//other.test/g",
        "?y",
        "#s",
        "",
        "..",
        "../../../g",
        "https://other.test",
    ]
    bases = ["http://site.test/b/c/d?q", "https://site.test"]
    cases = [
        (base, reference, urljoin(base, reference))
        for base in bases
        for reference in references
    ]
    df = spark.createDataFrame(cases, "base string, reference string, expected string")
    result_df = df.select(
        F.array(resolve_url(F.col("base"), F.col("reference")), "expected").alias(
            "both"
        )
    )
    assert all(
        actual == expected
        for ((actual, expected),) in result_df.select(
            F.transform("both", canonicalize_url)
        ).collect()
    )
