"""Feed and card pages with unusual but legal markup; all bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoutline.functions import markup
from scoutline.plans.articles import resolve_run_time
from scoutline.plans.jobs import salary_bands
from scoutline.sources import feeds
from scoutline.sources.tables import FEED_REGISTRY_SCHEMA, PAYLOADS_SCHEMA

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def payload(spark, body, source="Feed", url="http://feed.example/rss"):
    return spark.createDataFrame([(1, url, source, "CTO", "Berlin", AT, body)], PAYLOADS_SCHEMA)


@pytest.fixture(scope="module")
def registry(spark):
    feed = ("http://feed.example/rss", "Feed", None, None, None, False)
    return spark.createDataFrame([(0, "rss_feeds", True, [feed])], FEED_REGISTRY_SCHEMA)


def test_spaced_end_tags_and_comments_keep_items_apart(spark, registry):
    body = (
        "<rss><channel><item><title>one</title><link>http://a</link></item >"
        "<item><title>two</title><!-- not the end: </item> --><link>http://b</link></item></channel></rss>"
    )
    rows = feeds.bronze_articles(payload(spark, body), registry).select("title", "url").collect()
    assert sorted(map(tuple, rows)) == [("one", "http://a"), ("two", "http://b")]


def test_undeclared_prefix_is_not_well_formed(spark, registry):
    body = '<rss xmlns:dc="d"><item><dc:creator>x</dc:creator></item><item><media:title>y</media:title></item></rss>'
    rows = feeds.feed_entries(payload(spark, body), registry).orderBy("entry_pos").collect()
    assert [r["well_formed"] for r in rows] == [True, False]


def test_empty_items_stand_alone(spark, registry):
    body = '<rss><item/><item id="1" /><item><title>one</title><link>http://a</link></item><items/></rss>'
    rows = feeds.bronze_articles(payload(spark, body), registry).orderBy("entry_pos").select("entry_pos", "title", "url").collect()
    assert [tuple(r) for r in rows] == [(0, "", ""), (1, "", ""), (2, "one", "http://a")]


def test_entries_may_have_a_prefix(spark, registry):
    body = (
        '<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:entry><a:title>one</a:title><a:link href="http://a"/></a:entry>'
        "<b:entry><b:title>two</b:title></b:entry></a:feed>"
    )
    entries = feeds.feed_entries(payload(spark, body), registry).orderBy("entry_pos").collect()
    assert [r["well_formed"] for r in entries] == [True, False] and entries[0]["entry_xml"].startswith("<a:entry>")
    assert [tuple(r) for r in feeds.bronze_articles(payload(spark, body), registry).select("title", "url").collect()] == [("one", "http://a")]


def test_attribute_prefixes_must_be_declared(spark, registry):
    body = (
        '<rss xmlns:m="m"><item><title m:a="1">x</title></item><item><title foo:bar="1">y</title></item>'
        '<item><title a="foo:bar=1 and <b foo:c=\'\'>" xml:lang="en">z: no foo:bar="1"</title></item></rss>'
    )
    rows = feeds.feed_entries(payload(spark, body.replace("<b", "&lt;b").replace("\'>\"", "\'&gt;\"")), registry).orderBy("entry_pos").collect()
    assert [r["well_formed"] for r in rows] == [True, False, True]
    lenient = feeds.lenient_articles(payload(spark, body), registry).select("title", "repaired").collect()
    assert ("y", True) in [tuple(r) for r in lenient]


def test_a_limited_run_knows_what_it_left(spark, registry):
    body = "<rss>" + "<item><title>x</title></item>" * 2 + "</rss>"
    outcomes = lambda limit: [r["outcome"] for r in feeds.parsed_entries(payload(spark, body), registry, limit).orderBy("entry_pos").collect()]
    assert outcomes(1) == ["loaded", "later"] and outcomes(2) == outcomes(None) == ["loaded", "loaded"]


def test_atom_markup_content_is_kept(spark, registry):
    body = '<feed><entry><title>t</title><summary>short</summary><content type="xhtml"><div>long <b>text</b></div></content></entry></feed>'
    assert feeds.bronze_articles(payload(spark, body), registry).first()["content"] == "<div>long <b>text</b></div>"


@pytest.mark.parametrize("text, wanted", [
    ("a&#11;b", "ab"), ("a\x0bb", "ab"), ("El Ni&ntilde;o &laquo;x&raquo; 2&times;3", "El Niño «x» 2×3"),
    ("R&D &unknown; &amp;lt;", "R&D &unknown; &lt;"), ("", ""), (None, None),
    ("Q&amp;A &#55357;&#56832; &eacute; &check;", "Q&A 😀 é ✓"), ("&#xD83D;&#xDE00;&#55357; &#1114112;&lt;", "😀 <"),
])
def test_entities(spark, text, wanted):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(markup.decode_entities(F.col("t"))).first()[0] == wanted


def test_run_time_is_midnight_utc():
    assert resolve_run_time(dt.date(2024, 3, 31), None) == dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    assert resolve_run_time(dt.date(2024, 3, 31), "2024-04-02T03:00:00").utcoffset() == dt.timedelta(0)


@pytest.mark.parametrize("text, low, high", [
    ("$120000 - $150000", 120_000, 150_000), ("$120-150k", 120_000, 150_000), ("$90,000 - $1,200,000", 90_000, 1_200_000),
])
def test_salary_amounts(spark, text, low, high):
    silver = spark.createDataFrame([(["cto"], "europe", text)], "job_categories array<string>, region string, salary_range string")
    row = salary_bands(silver).first()
    assert (row["min_low"], row["max_high"]) == (low, high)


def test_bodies_are_not_read_again_for_each_entry(spark):
    plan = feeds.entries_of(payload(spark, "<item/><item/>"))._jdf.queryExecution().optimizedPlan().toString()
    after_split, generate, _ = plan.partition("Generate ")
    assert generate and "body" not in after_split
