"""Acquisitions, company groups, events, signals, article versions, outages and matches on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from scoutline.plans import companies, ingest, marts, matching, queries, runs, versions
from scoutline.sources import storage
from scoutline.sources.tables import FEED_REGISTRY_SCHEMA, PAYLOADS_SCHEMA, read_table
from tests.test_deals import news, postings


@pytest.mark.parametrize("partitions", [1, 5])
def test_acquisitions_are_gathered_from_both_kinds_of_headline(spark, partitions):
    rows = [
        {"article_id": "1", "title": "Update: Orbit acquires Nova Labs, again", "published_date": "2024-01-05T01:00:00", "source": "b"},
        {"article_id": "2", "title": "NOVA Labs is acquired by Orbit for $5 million", "published_date": "2024-01-04T01:00:00", "source": "a"},
        {"article_id": "2", "title": "NOVA Labs is acquired by Orbit for $5 million", "published_date": "2024-01-04T01:00:00", "source": "a"},
        {"article_id": "3", "title": "Orbit acquires orbit", "source": "a"},
        {"article_id": "4", "title": "Orbit buys ORBIT"},
        {"article_id": "5", "title": "Today Älv buys Berg buys Calm for $2 billion"},
        {"article_id": "6", "title": "startup acquires Nova"},
        {"article_id": "7", "title": "Orbit Acquires Nova"},
        {"article_id": "8", "title": None},
    ]
    found = companies.acquisition_deals(news(spark, rows).repartition(partitions)).orderBy("acquirer").collect()
    assert [tuple(r) for r in found] == [
        ("Berg", "Calm", None, 2e9, 1, ["s"]),
        ("Orbit", "Nova Labs", "2024-01-04", 5e6, 2, ["a", "b"]),
        ("Today Älv", "Berg", None, 2e9, 1, ["s"]),
    ]


def test_groups_equal_those_found_by_joining_sets(spark):
    chain = [(f"C{i:03}", f"c{i + 1:03}") for i in range(0, 40)]
    deals = [*chain, ("Orbit", "Nova"), ("Vega", "Nova"), ("Nova", "Vega"), ("X", "Y")]
    group = {}
    for a, b in ((a.lower(), b.lower()) for a, b in deals):
        both = group.get(a, {a}) | group.get(b, {b})
        group |= dict.fromkeys(both, both)
    expected = {(c, min(g), len(g), sum(a.lower() in g for a, _ in deals)) for c, g in group.items()}
    found = companies.company_groups(spark.createDataFrame(deals, "acquirer string, target string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert ("vega", "nova", 3, 3) in expected
    assert companies.company_groups(spark.createDataFrame([], "acquirer string, target string")).count() == 0


def test_events_end_after_a_gap(spark):
    def article(i, day, title, **more):
        return {"article_id": i, "title": title, "published_date": day and f"{day}T10:00:00"} | more

    rows = [
        article("2", "2024-01-01", "Orbit plans layoffs"), article("1", "2024-01-01", "Orbit confirms layoffs", source="a"),
        article("3", "2024-01-04", "Orbit layoffs go on"), article("3", "2024-01-04", "Orbit layoffs go on"),
        article("4", "2024-01-08", "Orbit layoffs again"),
        article("5", None, "Orbit layoffs once more", ingestion_date="2024-01-11"),
        article("6", "2024-01-01", "Orbit says hello"), article("7", "2024-01-01", "layoffs everywhere"), article("8", None, None),
    ]
    found = companies.company_timeline(news(spark, rows)).orderBy("topic", "started_on").collect()
    assert [tuple(r) for r in found] == [
        ("orbit", "layoffs", "2024-01-01", "2024-01-04", 3, ["a", "s"], "Orbit confirms layoffs"),
        ("orbit", "layoffs", "2024-01-08", "2024-01-11", 2, ["s"], "Orbit layoffs again"),
    ]
    assert companies.company_timeline(news(spark, rows), gap=4).count() == 1


def test_signals_count_when_a_new_job_follows_in_time(spark):
    silver = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 12), ["Orbit", " ORBIT "], ["fresh_funding"]),
        (dt.datetime(2024, 1, 5), ["Orbit"], []),
        (dt.datetime(2024, 1, 6), ["Nobody"], ["fresh_funding"]),
        (dt.datetime(2024, 1, 12), ["Orbit"], ["fresh_funding"]),
        (None, ["Orbit"], ["fresh_funding"]),
        (dt.datetime(2024, 1, 2), ["Moon"], ["leadership_change"]),
    ], "published_timestamp timestamp, mentioned_companies array<string>, opportunity_signals array<string>")
    jobs = postings(spark, [
        {"url": "a", "company": "Orbit ", "ingestion_date": "2024-01-05"},
        {"url": "a", "company": "Orbit", "ingestion_date": "2024-01-08"},
        {"url": None, "company": "Moon", "ingestion_date": "2024-01-03"},
        {"url": "b", "company": None, "ingestion_date": "2024-01-01"}, {"url": "c", "company": "Else", "ingestion_date": "2024-01-15"},
    ])
    found = {r["signal"]: tuple(r)[1:] for r in companies.signal_backtest(silver, jobs, window=5).collect()}
    assert found == {"any": (3, 1, 1 / 3, 1.0), "fresh_funding": (1, 1, 1.0, 3.0), "leadership_change": (1, 0, 0.0, 0.0)}
    assert companies.signal_backtest(silver, jobs.limit(0)).count() == 0


def plain_versions(rows):
    """The history of each article, built row by row."""
    key = lambda text: [(part is not None, part or "") for part in text]
    seen = defaultdict(dict)
    for article, at, *text in rows:
        old = seen[article].get(at)
        seen[article][at] = text if old is None else min(old, text, key=key)
    out = []
    for article, times in seen.items():
        starts = [(next(same)[0], text) for text, same in groupby(sorted(times.items()), key=lambda x: x[1])]
        ends = [at for at, _ in starts[1:]] + [None]
        out += [(article, i, *text, at, end, end is None) for i, ((at, text), end) in enumerate(zip(starts, ends), 1)]
    return sorted(out, key=str)


def test_late_rows_split_versions_as_if_all_came_at_once(spark, tmp_path):
    def row(article, day, title, content=None):
        return {"article_id": article, "title": title, "content": content, "url": "u", "ingestion_timestamp": f"2024-01-0{day}T00:00:00"}

    first = [row("1", 1, "old"), row("1", 3, "old"), row("1", 5, "new"), row("1", 7, "old"), row("2", 1, None), row("2", 2, ""), row("1", 3, "tie lost")]
    later = [row("1", 2, "late"), row("1", 5, "a smaller text"), row("2", 1, None), row("3", 1, "x", "y")]
    merged = lambda: versions.versions(versions.stored_changes(spark, str(tmp_path)))
    for part in (first, later):
        assert versions.take_in(news(spark, part), str(tmp_path))
        assert versions.take_in(news(spark, part), str(tmp_path)) is None
    # A run that stops before its commit leaves rows that nobody reads.
    versions.changes(versions.texts_seen(news(spark, [row("1", 9, "lost")]))).write.parquet(f"{tmp_path}/{versions.TABLE}/batch_id=00000009-stopped")
    expected = plain_versions([(r["article_id"], r["ingestion_timestamp"], r["title"], None, r["content"]) for r in first + later])
    assert sorted((tuple(r) for r in merged().collect()), key=str) == expected
    assert len([r for r in expected if r[0] == "1"]) == 5


def test_versions_equal_a_plain_version(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = read_table(spark, base, "raw_news_articles").filter("url != ''").select(
        "article_id", "ingestion_timestamp", "title", "description", "content").collect()
    assert sorted((tuple(r) for r in versions.article_versions(spark, base).collect()), key=str) == plain_versions(rows)


def test_outages_run_from_the_first_to_the_last_silent_day(spark):
    item = "<rss><item><title>x</title><link>http://x.example</link></item></rss>"
    at = lambda day: dt.datetime(2024, 1, day, 23, 30)
    given = [(1, "a", item, at(2)), (2, "a", "<rss></rss>", at(3)), (3, "a", "<item><title></item>", at(3)), (4, "a", item, at(5)),
             (5, "b", item, at(1)), (6, "b", item, at(2)), (7, "b", item, at(3)), (8, "b", item, at(4)), (9, "b", item, at(5)), (10, "a", item, at(9))]
    payloads = spark.createDataFrame(
        [{"payload_id": i, "feed_url": url, "body": body, "fetched_at": time} for i, url, body, time in given], PAYLOADS_SCHEMA)
    feeds = [{"url": u, "name": u and u.upper()} for u in ("a", "b", None, "c")]
    registry = spark.createDataFrame([{"group_pos": 0, "group_name": "rss_feeds", "enabled": True, "feeds": feeds}], FEED_REGISTRY_SCHEMA)
    found = ingest.silent_days(payloads, registry, dt.date(2024, 1, 5)).orderBy("feed_pos", "first_day").collect()
    assert [tuple(r) for r in found] == [
        (0, "A", "a", "2024-01-01", "2024-01-01", 1, 0, False), (0, "A", "a", "2024-01-03", "2024-01-04", 2, 2, False),
        (3, "C", "c", "2024-01-01", "2024-01-05", 5, 0, True),
    ]
    assert {r["source"] for r in ingest.silent_days(payloads, registry).filter("is_ongoing").collect()} == {"B", "C"}
    assert ingest.silent_days(payloads.limit(0), registry).count() == 0


def test_matches_equal_a_plain_cosine(spark, data_dir):
    base = f"{data_dir}/odd"
    latest = {}
    key = lambda r: [(x is not None, x or "") for x in (r["title"], r["description"], r["company"])]
    for r in read_table(spark, base, "raw_job_postings").collect():
        old = latest.get(r["url"])
        if r["url"] and (not old or r["ingestion_timestamp"] > old["ingestion_timestamp"]
                         or (r["ingestion_timestamp"] == old["ingestion_timestamp"] and key(r) < key(old))):
            latest[r["url"]] = r
    words = lambda text: Counter(w.lower() for w in re.findall(r"[^\W_]+", re.sub("<[^>]*>", " ", text)))
    texts = {u: words(f"{r['title'] or ''} {r['description'] or ''}") for u, r in latest.items()}
    having = Counter(w for t in texts.values() for w in t)
    weigh = lambda t: {w: n * math.log(len(texts) / having[w]) for w, n in t.items() if having[w]}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    wanted = weigh(words(matching.PROFILE))
    expected = {}
    for u, t in texts.items():
        own = weigh(t)
        if (shared := sum(own.get(w, 0) * x for w, x in wanted.items())) > 0:
            expected[u] = shared / length(own) / length(wanted)
    found = queries.profile_job_matches(spark, base).collect()
    assert {r["url"]: r["match_score"] for r in found} == pytest.approx(expected)
    assert {r["url"]: r["title"] for r in found} == {u: latest[u]["title"] for u in expected}


def test_a_failed_check_keeps_the_stored_tables(spark, data_dir, tmp_path, monkeypatch):
    base, wh = f"{data_dir}/sf0.001", str(tmp_path)
    checks = runs.verified_refresh(spark, base, wh).collect()
    assert len(checks) == 6 and all(r["passed"] for r in checks)
    stored = lambda: {t: sorted(map(str, spark.read.parquet(f"{wh}/{t}").collect())) for t in ("silver_articles", *marts.MART_BUILDERS)}
    before = stored()
    broken = marts.MART_BUILDERS["gold_category_analysis"]
    monkeypatch.setitem(marts.MART_BUILDERS, "gold_category_analysis", lambda silver: broken(silver).filter("category != 'funding'"))
    with pytest.raises(RuntimeError, match="gold_category_analysis"):
        runs.verified_refresh(spark, base, wh, as_of="2024-05-01")
    assert stored() == before
    assert storage.committed(spark, f"{wh}/gold_category_analysis")
