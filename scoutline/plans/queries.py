"""Every query as a function of (spark, base path): read the tables, build the plan.

``base`` is the folder holding the input tables. ``as_of`` defaults to the latest
ingestion date of the bronze articles, and the run time to midnight UTC after it,
so a query never reads the clock.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators.select import top_k
from ..sources import storage
from ..sources.tables import RAW_NEWS_COLUMNS, read_table
from . import companies, dashboards, deals, digest, jobs, leads, marts, matching, reports
from .articles import (
    EPOCH,
    as_of_of,
    load_news,
    resolve_as_of,
    resolve_run_time,
    score_opportunities,
    silver_articles,
    use_utc,
    written_scores,
)


class NewsTables:
    """Lazily built news layers over one bronze article table."""

    def __init__(self, spark: SparkSession, base: str, as_of=None, run_time=None):
        self.spark = spark
        self.base = base
        self.raw = load_news(spark, base)
        self.as_of: dt.date = as_of_of(spark, base, as_of)
        self.run_time: dt.datetime = resolve_run_time(self.as_of, run_time)

    @cached_property
    def silver(self) -> DataFrame:
        return silver_articles(self.raw, self.as_of, self.run_time)

    @cached_property
    def scored(self) -> DataFrame:
        return score_opportunities(self.silver)

    @cached_property
    def opportunities(self) -> DataFrame:
        return leads.gold_cto_opportunities(self.scored)

    @cached_property
    def company_leads(self) -> DataFrame:
        return leads.gold_company_leads(self.scored)

    @cached_property
    def lead_counts(self) -> DataFrame:
        return leads.company_signal_counts(self.scored)

    @cached_property
    def tracker(self) -> DataFrame:
        return marts.gold_funding_tracker(self.silver)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.gold_daily_activity(self.silver, self.run_time)

    @cached_property
    def trends(self) -> DataFrame:
        return marts.gold_regional_trends(self.silver)

    @cached_property
    def mentions(self) -> DataFrame:
        return marts.gold_company_mentions(self.silver)

    @cached_property
    def categories(self) -> DataFrame:
        return marts.gold_category_analysis(self.silver)


    def scored_once(self) -> NewsTables:
        """These layers over scores that are written once, for results that read them several times.

        Scored articles have every silver column but the long texts, so the marts read them too.
        """
        self.silver = self.scored = written_scores(self.scored)
        return self


class StoredTables(NewsTables):
    """The news layers as written by the refresh jobs under ``warehouse``.

    Serving queries then read the small gold tables instead of recomputing silver
    articles from the whole bronze history: pass an instance wherever the query
    builders in ``dashboards``, ``leads`` and ``digest`` take a layer.
    """

    def __init__(self, spark: SparkSession, warehouse: str, as_of=None, run_time=None):
        use_utc(spark)
        self.spark = spark
        self.base = warehouse
        self.raw = self.silver.select(*RAW_NEWS_COLUMNS)
        self.as_of = resolve_as_of(self.raw, as_of)
        self.run_time = resolve_run_time(self.as_of, run_time)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}")

    @cached_property
    def silver(self) -> DataFrame:
        return self._stored("silver_articles").withColumn("ingestion_date", F.col("ingestion_date").cast("string"))

    @cached_property
    def opportunities(self) -> DataFrame:
        return self._stored("gold_cto_opportunities")

    @cached_property
    def company_leads(self) -> DataFrame:
        return self._stored("gold_company_leads")

    @cached_property
    def lead_counts(self) -> DataFrame:
        return self.company_leads

    @cached_property
    def tracker(self) -> DataFrame:
        return self._stored("gold_funding_tracker")

    @cached_property
    def daily(self) -> DataFrame:
        return self._stored("gold_daily_activity")

    @cached_property
    def trends(self) -> DataFrame:
        return self._stored("gold_regional_trends")

    @cached_property
    def mentions(self) -> DataFrame:
        return self._stored("gold_company_mentions")

    @cached_property
    def categories(self) -> DataFrame:
        return self._stored("gold_category_analysis")

    def register(self) -> list[str]:
        """Make every stored silver and gold table readable by name in SQL; return the names."""
        names = [n for n in storage.list_children(self.spark, self.base) if n.startswith(("silver_", "gold_", "vc_"))]
        for name in names:
            (self.silver if name == "silver_articles" else self._stored(name)).createOrReplaceTempView(name)
        return names


class JobTables:
    """Lazily built job layers over one bronze job table."""

    def __init__(self, spark: SparkSession, base: str, run_time=None):
        use_utc(spark)
        self.raw = read_table(spark, base, "raw_job_postings")
        if run_time is None:
            run_time = resolve_run_time(resolve_as_of(self.raw, None), None)
        self.run_time = resolve_run_time(EPOCH, run_time)

    @cached_property
    def silver(self) -> DataFrame:
        return jobs.silver_job_postings(self.raw, self.run_time)


# Gold marts and scoring.


def gold_daily_activity(spark, base, as_of=None, run_time=None):
    return NewsTables(spark, base, as_of, run_time).daily


def gold_funding_tracker(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).tracker


def gold_regional_trends(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).trends


def gold_company_mentions(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).mentions


def gold_category_analysis(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).categories


def gold_cto_opportunities(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).opportunities


def gold_company_leads(spark, base, as_of=None):
    return NewsTables(spark, base, as_of).company_leads


# Dashboards.


def regional_overview(spark, base, as_of=None):
    return dashboards.regional_overview(NewsTables(spark, base, as_of).trends)


def recent_funding_rounds(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.recent_funding_rounds(t.tracker, t.as_of)


def daily_activity_trend(spark, base, as_of=None):
    return dashboards.daily_activity_trend(NewsTables(spark, base, as_of).daily)


def top_companies(spark, base, as_of=None):
    return dashboards.top_companies(NewsTables(spark, base, as_of).mentions)


def category_breakdown(spark, base, as_of=None):
    return dashboards.category_breakdown(NewsTables(spark, base, as_of).categories)


def funding_by_round(spark, base, as_of=None):
    return dashboards.funding_by_round(NewsTables(spark, base, as_of).tracker)


def source_performance(spark, base, as_of=None):
    return dashboards.source_performance(NewsTables(spark, base, as_of).daily)


def hiring_vs_layoffs(spark, base, as_of=None):
    return dashboards.hiring_vs_layoffs(NewsTables(spark, base, as_of).daily)


def high_value_deals(spark, base, as_of=None):
    return dashboards.high_value_deals(NewsTables(spark, base, as_of).tracker)


def weekly_summary(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.weekly_summary(t.silver, t.as_of)


def content_freshness(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.content_freshness(t.raw, t.as_of)


def top_headlines(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.top_headlines(t.silver, t.as_of)


def funding_by_month(spark, base, as_of=None):
    return dashboards.funding_by_month(NewsTables(spark, base, as_of).tracker)


def latest_deals(spark, base, as_of=None):
    return dashboards.latest_deals(NewsTables(spark, base, as_of).tracker)


def deals_this_week(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.deals_this_week(t.tracker, t.as_of)


def biggest_deals_this_month(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.biggest_deals_this_month(t.tracker, t.as_of)


def most_active_regions(spark, base, as_of=None):
    return dashboards.most_active_regions(NewsTables(spark, base, as_of).trends)


def most_mentioned_companies(spark, base, as_of=None):
    return dashboards.most_mentioned_companies(NewsTables(spark, base, as_of).mentions)


def trending_companies(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.trending_companies(t.mentions, t.as_of)


def job_market_health(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.job_market_health(t.daily, t.as_of)


def ingestion_monitor(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.ingestion_monitor(t.raw, t.as_of)


def todays_articles(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.todays_articles(t.raw, t.as_of)


def recent_articles(spark, base):
    return dashboards.recent_articles(load_news(spark, base))


def last_ingested(spark, base):
    return dashboards.last_ingested(load_news(spark, base))


def ingested_on(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return dashboards.ingested_on(t.raw, t.as_of)


def deal_articles(spark, base, as_of=None):
    return dashboards.deal_articles(NewsTables(spark, base, as_of).silver)


# Lead lists.


def top_opportunities(spark, base, as_of=None):
    return leads.top_opportunities(NewsTables(spark, base, as_of).opportunities)


def expansion_opportunities(spark, base, as_of=None):
    return leads.expansion_opportunities(NewsTables(spark, base, as_of).opportunities)


def leadership_changes(spark, base, as_of=None):
    return leads.leadership_changes(NewsTables(spark, base, as_of).opportunities)


def funded_and_hiring(spark, base, as_of=None):
    return leads.funded_and_hiring(NewsTables(spark, base, as_of).opportunities)


def ranked_company_leads(spark, base, as_of=None):
    return leads.ranked_company_leads(NewsTables(spark, base, as_of).lead_counts)


def scaling_stage_companies(spark, base, as_of=None):
    return leads.scaling_stage_companies(NewsTables(spark, base, as_of).company_leads)


def europe_opportunities(spark, base, as_of=None):
    return leads.regional_opportunities(NewsTables(spark, base, as_of).opportunities, "europe")


def sea_opportunities(spark, base, as_of=None):
    return leads.regional_opportunities(NewsTables(spark, base, as_of).opportunities, "sea")


def recent_opportunities(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return leads.recent_opportunities(t.opportunities, t.as_of)


def tech_transformations(spark, base, as_of=None):
    return leads.tech_transformations(NewsTables(spark, base, as_of).opportunities)


def multi_signal_companies(spark, base, as_of=None):
    return leads.multi_signal_companies(NewsTables(spark, base, as_of).company_leads)


def weekly_regional_digest(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return leads.weekly_regional_digest(t.opportunities, t.as_of)


def company_watchlist(spark, base, as_of=None, prefix: str = rules.CAREERS_SEARCH_PREFIX):
    t = NewsTables(spark, base, as_of)
    return leads.company_watchlist(t.company_leads, t.as_of, prefix=prefix)


def high_score_opportunities(spark, base, as_of=None):
    return leads.high_score_opportunities(NewsTables(spark, base, as_of).opportunities)


def companies_to_research(spark, base, as_of=None):
    return leads.companies_to_research(NewsTables(spark, base, as_of).company_leads)


def europe_focus(spark, base, as_of=None):
    return leads.europe_focus(NewsTables(spark, base, as_of).opportunities)


# Digest.


def digest_opportunities(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return digest.digest_opportunities(t.opportunities, t.as_of)


def digest_companies(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return digest.digest_companies(t.lead_counts, t.as_of)


def opportunity_cards(spark, base, as_of=None):
    return digest.opportunity_cards(NewsTables(spark, base, as_of).opportunities)


def company_cards(spark, base, as_of=None, prefix: str = rules.CAREERS_SEARCH_PREFIX):
    return digest.company_cards(NewsTables(spark, base, as_of).company_leads, prefix)


def digest_summary(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of).scored_once()
    return digest.digest_summary(
        digest.digest_opportunities(t.opportunities, t.as_of), digest.digest_companies(t.lead_counts, t.as_of)
    )


# Reports and checks.


def news_counts_by(spark, base):
    return reports.news_counts_by(load_news(spark, base))


def silver_quality_summary(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return reports.silver_quality_summary(t.raw, t.silver)


def detection_summary(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of).scored_once()
    return reports.detection_summary(t.scored, t.opportunities, t.company_leads)


def label_frequencies(spark, base, as_of=None):
    t = NewsTables(spark, base, as_of)
    return reports.label_frequencies(t.silver, t.scored, JobTables(spark, base).silver)


def data_quality_report(spark, base):
    return reports.data_quality_report(load_news(spark, base))


def dedup_news(spark, base):
    return reports.dedup_news(load_news(spark, base))


def approx_company_reach(spark, base, as_of=None):
    return reports.approx_company_reach(NewsTables(spark, base, as_of).silver)


# Jobs.


def enrich_jobs(spark, base, run_time=None):
    t = JobTables(spark, base, run_time)
    return jobs.enrich_jobs(t.raw, t.run_time)


def latest_per_url(spark, base):
    return jobs.latest_per_url(JobTables(spark, base).raw)


def silver_job_postings(spark, base, run_time=None):
    return JobTables(spark, base, run_time).silver


def job_categories(spark, base):
    return jobs.job_categories_of(JobTables(spark, base).raw)


def seniority_level(spark, base):
    return jobs.seniority_of(JobTables(spark, base).raw)


def job_region(spark, base):
    return jobs.region_of(JobTables(spark, base).raw)


def salary_range(spark, base):
    return jobs.salary_range_of(JobTables(spark, base).raw)


def top_jobs(spark, base):
    return jobs.top_jobs(JobTables(spark, base).silver)


def job_counts_by(spark, base):
    t = JobTables(spark, base)
    return reports.job_counts_by(t.raw, t.silver)


def job_date_range(spark, base):
    return reports.job_date_range(JobTables(spark, base).raw)


def job_dedup_summary(spark, base):
    t = JobTables(spark, base)
    return reports.job_dedup_summary(t.raw, t.silver)


def salary_bands(spark, base):
    return jobs.salary_bands(JobTables(spark, base).silver)


def dedup_jobs_across_boards(spark, base):
    return jobs.dedup_jobs_across_boards(JobTables(spark, base).silver)


def jobs_with_company_funding(spark, base, as_of=None):
    news = NewsTables(spark, base, as_of)
    return jobs.jobs_with_company_funding(JobTables(spark, base).silver, news.company_leads)


def jobs_ingested_on(spark, base, as_of=None):
    t = JobTables(spark, base)
    day = as_of_of(spark, base, as_of)
    return t.raw.filter(F.col("ingestion_date") == F.lit(day.isoformat())).select(
        "source", "title", "company", "location", "search_title"
    ).limit(20)


# Deals and previews.


def vc_pe_deals(spark, base):
    return deals.vc_pe_deals(load_news(spark, base))


def investor_activity(spark, base):
    return deals.investor_activity(load_news(spark, base))


def company_groups(spark, base):
    return companies.company_groups(companies.acquisition_deals(load_news(spark, base)))


def company_timeline(spark, base, gap: int = 3):
    return companies.company_timeline(load_news(spark, base), gap)


def signal_backtest(spark, base, window: int = 30):
    scored = score_opportunities(silver_articles(load_news(spark, base), EPOCH))
    return companies.signal_backtest(scored, read_table(spark, base, "raw_job_postings"), window)


def profile_job_matches(spark, base, profile: str = matching.PROFILE):
    return matching.profile_matches(JobTables(spark, base, EPOCH.isoformat()).raw, profile)


def new_job_alerts(spark, base, as_of=None):
    raw = JobTables(spark, base, EPOCH.isoformat()).raw
    day = resolve_as_of(raw, as_of)
    return jobs.new_job_alerts(raw, day, resolve_run_time(day, None))


def company_hiring_trend(spark, base):
    return jobs.company_hiring_trend(JobTables(spark, base, EPOCH.isoformat()).raw)


def preview_of(t: NewsTables) -> DataFrame:
    """The leading rows of each main gold table in one listing."""
    articles = [F.col("article_id").asc_nulls_first(), F.col("ingestion_date").desc_nulls_last(), F.col("source").asc_nulls_first()]
    region = F.col("region").asc_nulls_first()
    companies = [F.col("company").asc_nulls_first(), region]
    shown = [
        ("gold_regional_trends", t.trends, 20, ["total_articles"], [region], F.lit(None)),
        ("gold_company_mentions", t.mentions, 10, ["mention_count"], companies, F.col("company")),
        ("gold_funding_tracker", t.tracker, 10, ["published_date"], articles, F.col("title")),
        ("gold_company_leads", t.company_leads, 15, ["total_signals", "last_mentioned"], companies, F.col("company")),
        ("gold_cto_opportunities", t.opportunities, 20, ["opportunity_score", "published_date"], articles, F.col("title")),
    ]
    parts = []
    for table, rows, n, order, ties, name in shown:
        value = "funding_amount_millions" if table == "gold_funding_tracker" else order[0]
        leading = top_k(rows, [*[F.col(c).desc_nulls_last() for c in order], *ties], n)
        parts.append(leading.select(
            F.lit(table).alias("table_name"), "rank", name.cast("string").alias("name"), "region", F.col(value).cast("double").alias("value")
        ))
    return reduce(DataFrame.unionByName, parts)


def table_preview(spark, base, as_of=None):
    return preview_of(NewsTables(spark, base, as_of).scored_once())


# SQL access.


def register_views(spark: SparkSession, base: str, as_of=None, run_time=None) -> list[str]:
    """Register the bronze, silver and gold tables as temporary views for SQL users.

    Views are plans, not copies: each query over a view reads the input tables again.
    Returns the view names.
    """
    news = NewsTables(spark, base, as_of, run_time)
    job_tables = JobTables(spark, base, run_time)
    views = {
        "raw_news_articles": news.raw,
        "raw_job_postings": job_tables.raw,
        "silver_articles": news.silver,
        "silver_job_postings": job_tables.silver,
        "gold_daily_activity": news.daily,
        "gold_funding_tracker": news.tracker,
        "gold_regional_trends": news.trends,
        "gold_company_mentions": news.mentions,
        "gold_category_analysis": news.categories,
        "gold_cto_opportunities": news.opportunities,
        "gold_company_leads": news.company_leads,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
