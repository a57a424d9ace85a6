"""Deals, investors, job alerts and hiring trends on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scoutline.plans import deals, jobs
from scoutline.sources.tables import RAW_JOBS_SCHEMA, RAW_NEWS_SCHEMA

RUN = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def news(spark, rows):
    """Articles given as dictionaries; other columns are NULL."""
    full = [{"source": "s", "ingestion_timestamp": "2024-01-01T00:00:00", "ingestion_date": "2024-01-01"} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_NEWS_SCHEMA.fieldNames()) for r in full], RAW_NEWS_SCHEMA)


def postings(spark, rows):
    full = [{"source": "indeed", "ingestion_timestamp": r["ingestion_date"] + "T00:00:00"} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_JOBS_SCHEMA.fieldNames()) for r in full], RAW_JOBS_SCHEMA)


ARTICLES = [
    {"article_id": "1", "title": "Orbit raises Series A", "url": "u1", "published_date": "2024-01-03T08:00:00", "source": "b"},
    {"article_id": "2", "title": "ORBIT raises $5 million Series A", "url": "u2", "published_date": "2024-01-04T08:00:00", "source": "a"},
    {"article_id": "2", "title": "ORBIT raises $5 million Series A", "url": "u2", "published_date": "2024-01-04T08:00:00", "source": "a"},
    {"article_id": "3", "title": "Orbit raises $7 million Series A", "url": "u3", "published_date": None, "source": "b"},
    {"article_id": "4", "title": "Orbit closes $20 million Series B", "url": "u4", "published_date": "2024-02-01T08:00:00"},
    {"article_id": "5", "title": "Orbit acquired by someone", "url": "u5"},
    {"article_id": "6", "title": "series a for nobody", "url": "u6"},
    {"article_id": "7", "title": None, "description": "Orbit raises Series C", "url": "u7"},
    {"article_id": "8", "title": "Orbit cuts staff: layoffs", "url": "u8"},
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_one_row_per_company_and_round(spark, partitions):
    found = deals.vc_pe_deals(news(spark, ARTICLES).repartition(partitions)).orderBy("funding_round").collect()
    assert [tuple(r) for r in found] == [
        ("Orbit", "A", 5e6, "2024-01-03", "Orbit raises Series A", "u1", 3, ["a", "b"]),
        ("Orbit", "B", 20e6, "2024-02-01", "Orbit closes $20 million Series B", "u4", 1, ["s"]),
    ]


def test_investors_end_at_other_words_tags_and_punctuation(spark):
    rows = [
        {"article_id": "1", "title": "Orbit raises Series A led by Oak Partners", "description": "LED BY  OAK\tPartners and friends", "published_date": "2024-01-02"},
        {"article_id": "2", "title": "Orbit gets Series A", "content": "A round led by Oak Partners</b> Inc. Also led by Älv, Berg"},
        {"article_id": "2", "title": "Orbit gets Series A", "content": "A round led by Oak Partners</b> Inc. Also led by Älv, Berg"},
        {"article_id": "3", "title": "Led by existing backers", "content": "led by Led by Elm; led byOak"},
    ]
    found = {tuple(r) for r in deals.investor_activity(news(spark, rows)).collect()}
    assert found == {("Oak Partners", 2, 1, "2024-01-02"), ("Älv", 1, 1, None), ("Elm", 1, 0, None), ("Led", 1, 0, None)}


def test_jobs_get_the_latest_deal_known_on_the_day(spark):
    raw_jobs = postings(spark, [
        {"url": "j1", "title": "CTO", "company": "orbit ", "location": "Berlin, Germany", "ingestion_date": "2024-01-01"},
        {"url": "j2", "title": "cto", "company": "Orbit", "location": "Remote", "ingestion_date": "2024-01-02"},
        {"url": "j3", "title": "CTO", "company": "Orbit", "location": "New York", "ingestion_date": "2024-01-03"},
        {"url": "j4", "title": "CTO", "company": "", "location": "Remote", "ingestion_date": "2024-01-01"},
        {"url": "j5", "title": "CTO", "company": None, "location": "Remote", "ingestion_date": "2024-01-01"},
        {"url": "j6", "title": "Office clerk", "company": "Orbit", "location": "Remote", "ingestion_date": "2024-01-01"},
    ])
    silver, articles = jobs.silver_job_postings(raw_jobs, RUN), news(spark, ARTICLES)

    def rows(day):
        found = deals.gold_job_opportunities(silver, articles, day).orderBy("url").collect()
        return [(r["url"], r["funding_round"], r["funding_amount_usd"], r["funded_on"], r["layoff_articles"]) for r in found]

    unnamed = [("j4", None, None, None, 0), ("j5", None, None, None, 0)]
    assert rows(dt.date(2024, 1, 2)) == [("j2", None, None, None, 1), *unnamed]
    assert rows(dt.date(2024, 1, 31)) == [("j2", "A", 5e6, "2024-01-03", 1), *unnamed]
    assert rows(dt.date(2024, 2, 1)) == [("j2", "B", 20e6, "2024-02-01", 1), *unnamed]


def test_a_posting_is_new_on_one_day_only(spark):
    raw = postings(spark, [
        {"url": "a", "title": "CTO", "location": "Remote", "ingestion_date": "2024-01-01"},
        {"url": "a", "title": "CTO", "location": "Remote", "ingestion_date": "2024-01-02", "source": "remoteok"},
        {"url": "b", "title": "VP of Engineering", "location": "Remote", "ingestion_date": "2024-01-02"},
        {"url": "c", "title": "Developer", "location": "Remote", "ingestion_date": "2024-01-02"},
        {"url": "d", "title": "CTO", "location": "New York", "ingestion_date": "2024-01-02"},
        *[{"url": u, "title": "CTO", "location": "Remote", "ingestion_date": "2024-01-02"} for u in ("", None)],
    ])
    new = lambda day: [r["url"] for r in jobs.new_job_alerts(raw, dt.date(2024, 1, day), RUN).collect()]
    assert (new(1), new(2), new(3)) == (["a"], ["b"], [])


def test_weeks_without_postings_count_as_none(spark):
    raw = postings(spark, [
        {"url": "a", "title": "CTO", "company": " Orbit", "ingestion_date": "2024-01-01"},
        {"url": "a", "title": "CTO", "company": "Orbit", "ingestion_date": "2024-01-08"},
        {"url": "b", "title": "Developer", "company": "ORBIT", "ingestion_date": "2024-01-14"},
        {"url": "c", "title": "Developer", "company": "orbit", "ingestion_date": "2024-01-08"},
        {"url": "d", "title": "Developer", "company": "orbit", "ingestion_date": "2024-01-22"},
        {"url": "e", "title": "Developer", "company": " ", "ingestion_date": "2024-01-22"},
        *[{"url": None, "title": "Director of IT", "company": "Moon", "ingestion_date": d} for d in ("2024-01-10", "2024-01-02")],
    ])
    found = jobs.company_hiring_trend(raw).orderBy("company", "week_start").collect()
    assert [tuple(r) for r in found] == [
        ("moon", "2024-01-01", 1, 1, 0, 1),
        ("orbit", "2024-01-01", 1, 1, 0, 1), ("orbit", "2024-01-08", 2, 0, 1, 1), ("orbit", "2024-01-22", 1, 0, 0, 1),
    ]
