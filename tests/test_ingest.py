"""Round trips: rows rendered as RSS, Atom and card pages parse back to the same rows.

All feeds, hosts, companies and people below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from scoutline.sources import feeds
from scoutline.sources.tables import FEED_REGISTRY_SCHEMA, PAYLOADS_SCHEMA

REGISTRY = [
    (0, "rss_feeds", False, [("https://old.example/rss", "old_feed", "x", "global", [], False)]),
    (1, "rss_feeds", True, [
        ("https://a.example/rss", "feed_a", "startups", "europe", ["DE"], False),
        (None, "no_url", "tech", "sea", None, False),
        ("https://b.example/atom", None, None, None, None, True),
    ]),
    (2, "other", True, [("https://c.example/rss", "feed_c", "x", "global", [], False)]),
]

RSS = """<?xml version="1.0"?>
<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:content="http://purl.org/rss/1.0/modules/content/">
<channel><title>a</title><description><![CDATA[not an <item>inside</item> channel text]]></description>
<item><title>Acme &amp; Co raises $5M</title><link>https://a.example/1</link>
<pubDate>Mon, 26 Feb 2024 09:50:02 EST</pubDate><dc:creator>Jo Doe</dc:creator>
<category>Funding</category><category></category><category><![CDATA[Deals]]></category>
<description><![CDATA[<p>Seed round</p>]]></description>
<content:encoded><![CDATA[<p>Full text</p>]]></content:encoded></item>
<item><title>Broken &nbsp; entry</title><link>https://a.example/2</link></item>
<item><title>No link or date</title></item>
</channel></rss>"""

ATOM = """<?xml version="1.0" encoding="utf-8"?>
<feed xmlns="http://www.w3.org/2005/Atom"><title>b</title>
<entry><title type="html">Orbit acquires Nova</title>
<link rel="self" href="https://b.example/self"/><link rel="alternate" href="https://b.example/7"/>
<updated>2024-01-27T11:06:55+01:00</updated><author><name>Ana Roe</name></author>
<category term="M&amp;A"/><summary type="html">&lt;p&gt;S&lt;/p&gt;</summary></entry>
</feed>"""

CARDS = """<ul><li><div class="base-card job-search-card" data-id="0">
<a class="base-card__full-link" href="https://jobs.example/view/cto-1?ref=x&amp;trk=y"><span>CTO</span></a>
<h3 class="base-search-card__title">  Chief Technology Officer  </h3>
<h4 class="base-search-card__subtitle"><a href="#">  Acme &amp; Co </a></h4>
<span class="job-search-card__location"> Berlin, Germany </span></div></li>
<li><div class="base-card job-search-card" data-id="1">
<h3 class="base-search-card__title">No link here</h3></div></li>
<li><div class="base-card job-search-card" data-id="2">
<a class="base-card__full-link" href="https://jobs.example/view/vp-2"></a>
<h3 class="base-search-card__title">VP Engineering</h3></div></li></ul>"""

JOB_RSS = """<rss version="2.0"><channel>
<item><title>Head of AI</title><link>https://jobs.example/j/1?from=rss</link>
<pubDate>Tue, 20 Feb 2024 12:24:11 +0000</pubDate>
<description><b>Acme</b> - Vienna<br/>&lt;p&gt;Pay $120k-$150k &amp;amp; equity</description></item>
</channel></rss>"""

FETCHED = dt.datetime(2024, 3, 1, 6, 30, 0, 123456)


def _payloads(spark):
    rows = [
        (1, "https://a.example/rss", "feed_a", None, None, FETCHED, RSS),
        (2, "https://b.example/atom", None, None, None, FETCHED, ATOM),
        (3, "https://a.example/rss", "feed_a", None, None, FETCHED, "<rss><channel></channel></rss>"),
        (4, "https://c.example/rss", "feed_c", None, None, FETCHED, RSS),
        (5, "https://jobs.example/search", "linkedin", "CTO", "Germany", FETCHED, CARDS),
        (6, "https://jobs.example/rss", "indeed", "Head of AI", "Austria", FETCHED, JOB_RSS),
        (7, "https://remote.example/rss", "remoteok", "Head of AI", "Remote", FETCHED, JOB_RSS),
    ]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def _registry(spark):
    return spark.createDataFrame(REGISTRY, FEED_REGISTRY_SCHEMA)


def test_active_feeds_takes_first_enabled_group(spark):
    rows = feeds.active_feeds(_registry(spark)).orderBy("feed_pos").collect()
    assert [(r.feed_pos, r.url, r.name, r.region, r.countries) for r in rows] == [
        (0, "https://a.example/rss", "feed_a", "europe", ["DE"]),
        (2, "https://b.example/atom", "unknown", "global", []),
    ]


def test_bronze_articles_round_trip(spark):
    rows = feeds.to_bronze(feeds.bronze_articles(_payloads(spark), _registry(spark))).collect()
    by_url = {r.url: r for r in rows}
    assert set(by_url) == {"https://a.example/1", "", "https://b.example/7"}
    first = by_url["https://a.example/1"]
    assert first.title == "Acme & Co raises $5M"
    assert first.published_date == "2024-02-26T14:50:02"
    assert first.author == "Jo Doe"
    assert first.categories == ["Funding", "Deals"]
    assert first.description == "<p>Seed round</p>"
    assert first.content == "<p>Full text</p>"
    assert (first.source, first.region, first.country_codes) == ("feed_a", "europe", ["DE"])
    assert first.ingestion_timestamp == "2024-03-01T06:30:00.123456"
    assert first.ingestion_date == "2024-03-01"
    no_link = by_url[""]
    assert no_link.article_id == "d41d8cd98f00b204e9800998ecf8427e"
    assert no_link.published_date is None
    atom = by_url["https://b.example/7"]
    assert atom.published_date == "2024-01-27T10:06:55"
    assert atom.author == "Ana Roe"
    assert atom.categories == ["M&A"]
    assert atom.description == "<p>S</p>"
    assert atom.source == "unknown"


def test_one_bad_entry_loses_only_itself(spark):
    entries = feeds.feed_entries(_payloads(spark), _registry(spark)).orderBy("payload_id", "entry_pos").collect()
    assert [(e.payload_id, e.entry_pos, e.well_formed) for e in entries] == [
        (1, 0, True), (1, 1, False), (1, 2, True), (2, 0, True),
    ]
    rejects = feeds.feed_rejects(_payloads(spark), _registry(spark)).orderBy("payload_id").collect()
    assert [(r.payload_id, r.entry_pos, r.kind) for r in rejects] == [(1, 1, "entry"), (3, None, "empty")]


def test_entry_limit(spark):
    entries = feeds.feed_entries(_payloads(spark), _registry(spark), limit=1).collect()
    assert sorted((e.payload_id, e.entry_pos) for e in entries) == [(1, 0), (2, 0)]


def test_lenient_parse_repairs_the_broken_entry(spark):
    rows = feeds.lenient_articles(_payloads(spark), _registry(spark)).collect()
    repaired = [r for r in rows if r.repaired]
    assert [r.title for r in repaired] == ["Broken \xa0 entry"]
    assert len(rows) == 4


def test_parsing_runs_without_python_workers(spark):
    plan = feeds.bronze_articles(_payloads(spark), _registry(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
