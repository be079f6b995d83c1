import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom.llm import queries
from skyloom.llm.urls import (
    UrlRule,
    _lower_quantile,
    _with_domain_and_suffix,
    host_reputation,
    classify_urls,
    spam_label,
)
from tests.helpers import assert_rows, make_df, rows
from tests.llm.corpora import assert_native_plan, with_conflicting_columns

PAGES_SCHEMA = "url string, bad boolean"


def make_labelled_pages(host, bad_count, good_count):
    """Return labelled page rows for a synthetic host, or one unlabelled row if both counts are zero."""
    return [
        (f"http://{host}/{i}", i < bad_count) for i in range(bad_count + good_count)
    ] or [(f"http://{host}", None)]


@pytest.fixture(scope="module")
def reputation(spark):
    data = [
        page
        for i in range(12)
        for page in make_labelled_pages(f"www.site{i}.test", 1, 40)
    ]
    data += [
        page
        for i in range(6)
        for page in make_labelled_pages(f"m{i}.shady.co.uk", 12, 0)
    ]
    data += make_labelled_pages("new.shady.co.uk", 0, 0) + make_labelled_pages(
        "me@new.shady.co.uk.:80", 0, 0
    )
    data += make_labelled_pages("honest.co.uk", 0, 70)
    data += (
        make_labelled_pages("once.site1.test", 1, 0)
        + make_labelled_pages("hacked.site2.test", 30, 0)
        + make_labelled_pages("10.0.0.1", 20, 0)
    )
    data += (
        make_labelled_pages("11.0.0.1", 0, 20)
        + [(None, True), ("no scheme", True)] * 20
    )
    return host_reputation(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, data), "host", "prior")
    )


def test_only_hosts_with_few_labels_shrink_to_domain_prior(spark, reputation):
    expected = {
        "new.shady.co.uk": "block",
        "me@new.shady.co.uk.:80": "block",
        "honest.co.uk": "allow",
        "once.site1.test": "allow",
        "hacked.site2.test": "block",
        "www.site2.test": "allow",
        "10.0.0.1": "block",
        "11.0.0.1": "allow",
        "unlisted.test": "allow",
    }
    classified_df = classify_urls(
        make_df(spark, "url string", [(f"https://{host}/",) for host in expected]),
        reputation,
    )
    assert dict(rows(classified_df, "host", "verdict")) == expected
    assert reputation.filter(
        "NOT (bad_rate_bound BETWEEN 0 AND bad_rate AND bad_rate < 1)"
    ).isEmpty()


def test_new_host_of_bad_domain_is_blocked_under_any_public_suffix(spark):
    # Synthetic sites under real public suffixes.
    suffixes = [
        "gov.uk",
        "com.mx",
        "com.tr",
        "co.id",
        "k12.ca.us",
        "any.ck",
        "公司.cn",
        "xn--55qx5d.cn",
    ]
    data, expected = [], {}
    for suffix in suffixes:
        data += [
            page
            for i in range(12)
            for page in make_labelled_pages(f"www.site{i}.{suffix}", 1, 40)
        ]
        data += [
            page
            for i in range(6)
            for page in make_labelled_pages(f"m{i}.shady.{suffix}", 12, 0)
        ]
        expected |= {f"new.shady.{suffix}": "block", f"new.site1.{suffix}": "allow"}
    unlabelled = [page for host in expected for page in make_labelled_pages(host, 0, 0)]
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, unlabelled),
        host_reputation(make_df(spark, PAGES_SCHEMA, data + unlabelled)),
    )
    assert dict(rows(classified_df, "host", "verdict")) == expected


def test_suffix_rules_support_wildcards_and_exceptions(spark):
    # Synthetic hosts.
    expected = [
        ("a.b.c.kobe.jp", "b.c.kobe.jp", "c.kobe.jp"),
        ("a.city.kobe.jp", "city.kobe.jp", "kobe.jp"),
        ("a.b.jp", "b.jp", "jp"),
        ("a.b.test", "b.test", "test"),
    ]
    hosts_df = make_df(spark, "host string", [row[:1] for row in expected])
    assert_rows(
        _with_domain_and_suffix(hosts_df, ["jp", "*.kobe.jp", "!city.kobe.jp"]),
        expected,
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(0.6, 3.0), (2.5, 0.6), (5.0, 5.0), (40.0, 1.0), (3.0, 900.0)]
    bounds_df = make_df(spark, "a double, b double", shapes).select(
        _lower_quantile(F.col("a"), F.col("b"), 0.9)
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.1)
        for shape in shapes
    ]
    assert [bound for (bound,) in rows(bounds_df)] == pytest.approx(
        sample_quantiles, abs=0.02
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark, reputation):
    rules = [
        UrlRule("allow", "uk", "/"),
        UrlRule("block", "co.uk", "/es/"),
        UrlRule("allow", "a.co.uk", "/e"),
    ]
    expected = [
        ("HTTP://M1.Shady.CO.uk/ES/?q#f", "m1.shady.co.uk", "/ES/", "uk/", "allow"),
        ("http://m1.shady.co.uk?/", "m1.shady.co.uk", "", None, "block"),
        ("http://a.co.uk/es/", "a.co.uk", "/es/", "co.uk/es/", "block"),
        ("x://co.uk/es/1\n2#http://b", "co.uk", "/es/1\n2", "co.uk/es/", "block"),
        ("http://Éuk/es/", "Éuk", "/es/", None, "allow"),
        ("://uk/" + "p" * 100_000, "uk", "/" + "p" * 100_000, "uk/", "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "co.uk/es/")],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [row[:1] for row in expected]), "host", "verdict"
    )
    assert_rows(
        classify_urls(pages_df, reputation, rules),
        expected,
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )


def test_empty_table(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    assert classify_urls(pages_df, host_reputation(pages_df)).isEmpty()


def test_weak_labels(spark):
    # Synthetic pages.
    data = [
        ("http://a-casino.test", ""),
        ("http://a.test", "POKER, pills"),
        ("http://alphabets.test", "spam spam"),
    ]
    pages_df = make_df(spark, "url string, html string", [*data, ("x", None)])
    assert rows(pages_df.select(spam_label())) == [(True,), (True,), (False,), (None,)]


def test_classifies_corpus_urls_without_python_udfs(spark, medium_data):
    classified_df = queries.url_verdicts(spark, medium_data)
    assert set(rows(classified_df.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }
    assert_native_plan(classified_df)
