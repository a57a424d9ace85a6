"""Queries without reference SQL, checked against brute-force versions of what they return."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoutline.plans import ingest, queries, runs
from scoutline.sources import storage
from scoutline.sources.tables import RAW_NEWS_COLUMNS, read_table

from .compare import as_multiset


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_approx_company_reach_is_within_five_percent(spark, odd):
    approx = {(r.region, r.month): r.approx_companies for r in queries.approx_company_reach(spark, odd).collect()}
    silver = queries.NewsTables(spark, odd).silver
    exact = (
        silver.select("region", F.substring("ingestion_date", 1, 7).alias("month"),
                      F.explode_outer("mentioned_companies").alias("company"))
        .groupBy("region", "month").agg(F.countDistinct("company").alias("n")).collect()
    )
    assert set(approx) == {(r.region, r.month) for r in exact}
    for r in exact:
        got = approx[(r.region, r.month)]
        assert (got == 0) if r.n == 0 else abs(got - r.n) <= 0.05 * r.n


def test_dedup_news_matches_a_window_version(spark, odd):
    raw = read_table(spark, odd, "raw_news_articles")
    w = Window.partitionBy("article_id").orderBy(
        F.col("ingestion_timestamp").desc(), F.col("source").asc_nulls_first(), F.col("title").asc_nulls_first()
    )
    brute = raw.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    keys = ["article_id", "ingestion_timestamp", "source", "title"]
    ours = queries.dedup_news(spark, odd)
    assert ours.columns == RAW_NEWS_COLUMNS
    assert as_multiset(ours.select(*keys).collect()) == as_multiset(brute.select(*keys).collect())


def test_spot_checks_are_real_rows(spark, odd):
    t = queries.NewsTables(spark, odd)
    day = t.as_of.isoformat()
    sample = queries.ingested_on(spark, odd).collect()
    pool = t.raw.filter(F.col("ingestion_date") == day).select("source", "title", "published_date", "region")
    assert len(sample) == min(10, pool.count())
    pool_rows = as_multiset(pool.collect())
    for row in as_multiset(sample):
        assert row in pool_rows
    deals = queries.deal_articles(spark, odd).collect()
    assert len(deals) == 10 and all(r.funding_round is not None or "acquisition" in r.article_categories
                                    for r in deals)
    jobs = queries.jobs_ingested_on(spark, odd).collect()
    job_pool = as_multiset(read_table(spark, odd, "raw_job_postings").filter(F.col("ingestion_date") == day)
                           .select("source", "title", "company", "location", "search_title").collect())
    assert len(jobs) == min(20, len(job_pool)) and all(r in job_pool for r in as_multiset(jobs))


def test_run_summaries_match_counts(spark, odd):
    summary = ingest.news_run_summary(spark, odd).first()
    rows = ingest.bronze_articles(spark, odd)
    per_source = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
    assert summary.rows_fetched == summary.rows_written == sum(per_source.values())
    assert summary.per_source == per_source and summary.sources == sorted(per_source)
    jobs = ingest.job_run_summary(spark, odd).first()
    job_rows = ingest.job_pages.job_rows(read_table(spark, odd, "payloads"))
    assert jobs.per_source == {r.source: r["count"] for r in job_rows.groupBy("source").count().collect()}


def _wh(spark, name):
    return f"{storage.checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_write_jobs_report_what_the_queries_return(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    marts = {r.table_name: r.row_count for r in runs.news_marts_refresh(spark, base, _wh(spark, "marts")).collect()}
    for name, count in marts.items():
        assert count == getattr(queries, name)(spark, base).count()
    detection = runs.opportunity_detection_run(spark, base, _wh(spark, "detect")).first()
    assert tuple(detection) == tuple(queries.detection_summary(spark, base).first())
    cards = runs.daily_digest_run(spark, base, _wh(spark, "digest")).collect()
    summary = queries.digest_summary(spark, base).first()
    assert sum(c.kind == "opportunity" for c in cards) == summary.opportunity_count
    assert sum(c.kind == "company" for c in cards) == summary.company_count
    assert all(c.should_send for c in cards)
