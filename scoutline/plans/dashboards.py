"""Dashboard queries over the news marts and silver articles.

"Last N days" means on or after ``as_of - N``: N + 1 calendar days, no upper bound.
Ingestion dates are ISO text, so they compare with an ISO literal and the filter
reaches the Parquet scan; published dates are parsed from their first 10 characters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import days_before, leading_date, round_half_up, since
from ..operators.select import sorted_rows, top_k, with_share

def deal_order_tail() -> list[F.Column]:
    """Tie-breaks of deal lists: article id, newest ingestion, source."""
    return [F.col("article_id").asc(), F.col("ingestion_date").desc(), F.col("source").asc()]


def _published_since(as_of: dt.date, days: int) -> F.Column:
    return since(F.col("published_date"), days_before(as_of, days))


def regional_overview(trends: DataFrame) -> DataFrame:
    """Funding, acquisition and hiring news per feed region, with the funding share of articles."""
    return trends.select(
        "region", "total_articles", "funding_count", "total_funding_billions", "acquisition_count",
        "layoff_count", "hiring_count",
        round_half_up(F.lit(100.0) * F.col("funding_count") / F.col("total_articles"), 1).alias("funding_percentage"),
    ).orderBy(F.col("total_articles").desc())


def recent_funding_rounds(tracker: DataFrame, as_of: dt.date, days: int = 30, k: int = 20) -> DataFrame:
    order = [F.col("published_date").desc(), *deal_order_tail()]
    return top_k(tracker.filter(_published_since(as_of, days)), order, k).select(
        "rank", "title", "funding_round", F.col("funding_amount_millions").alias("amount_usd_millions"), "region",
        "mentioned_companies", "published_date", "source",
    )


def daily_activity_trend(daily: DataFrame) -> DataFrame:
    return (
        daily.groupBy("ingestion_date", "region")
        .agg(
            F.sum("total_articles").alias("articles"),
            F.sum("funding_articles").alias("funding_news"),
            F.sum("acquisition_articles").alias("acquisitions"),
            (F.sum("total_funding_usd") / F.lit(1e6)).alias("total_funding_millions"),
        )
        .orderBy(F.col("ingestion_date").desc(), F.col("region").asc_nulls_first())
    )


def top_companies(mentions: DataFrame, k: int = 50) -> DataFrame:
    order = [F.col("mention_count").desc(), F.col("company").asc_nulls_first(), F.col("region").asc_nulls_first()]
    activity = (
        F.when(F.col("funding_mentions") > 0, "Fundraising")
        .when(F.col("acquisition_mentions") > 0, "M&A")
        .otherwise("General News")
    )
    return top_k(mentions, order, k).select(
        "rank", "company", "region", "mention_count", "funding_mentions", "acquisition_mentions", "last_mentioned",
        activity.alias("primary_activity"),
    )


def category_breakdown(categories: DataFrame) -> DataFrame:
    shared = with_share(categories, ["region"], "article_count", "pct_of_region", 1)
    return shared.select("category", "region", "article_count", "pct_of_region").orderBy(
        F.col("region").asc_nulls_first(), F.col("article_count").desc()
    )


def funding_by_round(tracker: DataFrame) -> DataFrame:
    return (
        tracker.groupBy("funding_round", "region")
        .agg(
            F.count(F.lit(1)).alias("deal_count"),
            F.sum("funding_amount_millions").alias("total_millions"),
            round_half_up(F.avg("funding_amount_millions"), 2).alias("avg_deal_size_millions"),
        )
        .orderBy(F.col("region").asc_nulls_first(), F.col("total_millions").desc_nulls_last())
    )


def source_performance(daily: DataFrame) -> DataFrame:
    return (
        daily.groupBy("source", "region")
        .agg(
            F.sum("total_articles").alias("total_articles"),
            F.sum("funding_articles").alias("funding_articles"),
            F.sum("acquisition_articles").alias("acquisition_articles"),
            F.max("ingestion_date").alias("latest_data"),
        )
        .orderBy(F.col("total_articles").desc())
    )


def hiring_vs_layoffs(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("ingestion_date", "region").agg(
        F.sum("hiring_articles").alias("hiring_news"), F.sum("layoff_articles").alias("layoff_news")
    )
    return agg.withColumn("net_hiring_sentiment", F.col("hiring_news") - F.col("layoff_news")).orderBy(
        F.col("ingestion_date").desc(), F.col("region").asc_nulls_first()
    )


def high_value_deals(tracker: DataFrame, min_millions: float = 10.0, k: int = 25) -> DataFrame:
    order = [F.col("funding_amount_millions").desc(), F.col("published_date").desc_nulls_last(), *deal_order_tail()]
    return top_k(tracker.filter(F.col("funding_amount_millions") >= min_millions), order, k).select(
        "rank", "title", "funding_round", "funding_amount_millions", "region", "mentioned_companies", "url",
        "published_date",
    )


def weekly_summary(silver: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    recent = silver.filter(F.col("ingestion_date") >= F.lit(days_before(as_of, days)))
    agg = recent.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if("has_funding").alias("funding_count"),
        F.count_if("has_acquisition").alias("acquisition_count"),
        (F.sum("funding_amount_usd") / F.lit(1e6)).alias("_millions"),
    )
    return agg.select(
        "region", "total_articles", "funding_count", "acquisition_count",
        round_half_up(F.col("_millions"), 2).alias("funding_millions"),
        round_half_up(F.try_divide(F.col("_millions"), F.nullif(F.col("funding_count"), F.lit(0))), 2).alias(
            "avg_deal_size_millions"
        ),
    ).orderBy(F.col("total_articles").desc())


def content_freshness(raw: DataFrame, as_of: dt.date) -> DataFrame:
    agg = raw.groupBy("source", "region").agg(
        F.max("ingestion_date").alias("latest_ingestion"), F.count(F.lit(1)).alias("total_articles")
    )
    return agg.withColumn(
        "days_since_update", F.datediff(F.lit(as_of), F.to_date("latest_ingestion")).cast("int")
    ).orderBy(F.col("days_since_update"), F.col("source"))


def top_headlines(silver: DataFrame, as_of: dt.date, days: int = 7, k: int = 30) -> DataFrame:
    deals = silver.filter((F.col("has_funding") | F.col("has_acquisition")) & _published_since(as_of, days))
    typed = deals.withColumn(
        "news_type",
        F.when(F.col("has_funding") & F.col("has_acquisition"), "Funding + M&A")
        .when(F.col("has_funding"), "Funding")
        .otherwise("Acquisition"),
    ).withColumn("amount_millions", F.col("funding_amount_usd") / F.lit(1e6))
    order = [F.col("published_date").desc(), F.col("article_id").asc(), F.col("ingestion_timestamp").asc(),
             F.col("source").asc()]
    return top_k(typed, order, k).select(
        "rank", "title", "source", "region", "news_type", "funding_round", "amount_millions", "url", "published_date"
    )


# Queries given in the product documents; most reuse a query above with other parameters.


def latest_deals(tracker: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("published_date").desc_nulls_last(), *deal_order_tail()]
    return top_k(tracker, order, k).select("rank", "title", "funding_round", "funding_amount_millions", "region")


def deals_this_week(tracker: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    return sorted_rows(
        tracker.filter(_published_since(as_of, days)), [F.col("funding_amount_millions").desc_nulls_last()]
    ).select("title", "funding_round", "funding_amount_millions", "region")


def biggest_deals_this_month(tracker: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    first = as_of.replace(day=1)
    recent = tracker.filter(since(F.col("published_date"), first))
    order = [F.col("funding_amount_millions").desc_nulls_last(), F.col("published_date").desc(), *deal_order_tail()]
    return top_k(recent, order, k).select("rank", "title", "funding_amount_millions", "region", "url")


def most_active_regions(trends: DataFrame) -> DataFrame:
    return trends.select("region", "funding_count", "total_funding_billions").orderBy(F.col("funding_count").desc())


def most_mentioned_companies(mentions: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("mention_count").desc(), F.col("company").asc_nulls_first(), F.col("region").asc_nulls_first()]
    return top_k(mentions, order, k).select("rank", "company", "region", "mention_count", "funding_mentions")


def trending_companies(mentions: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    return (
        mentions.filter(F.col("last_mentioned") >= F.lit(days_before(as_of, days)))
        .orderBy(F.col("mention_count").desc())
        .select("company", "region", "mention_count", "funding_mentions")
    )


def job_market_health(daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    agg = daily.filter(F.col("ingestion_date") >= F.lit(days_before(as_of, days))).groupBy("region").agg(
        F.sum("hiring_articles").alias("hiring"), F.sum("layoff_articles").alias("layoffs")
    )
    return agg.withColumn("net_sentiment", F.col("hiring") - F.col("layoffs"))


def ingestion_monitor(raw: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        raw.filter(F.col("ingestion_date") == F.lit(as_of.isoformat()))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("article_count"), F.max("ingestion_timestamp").alias("latest_ingestion"))
        .orderBy("source")
    )


def todays_articles(raw: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    today = raw.filter(F.col("ingestion_date") == F.lit(as_of.isoformat()))
    order = [F.col("ingestion_timestamp").desc(), F.col("article_id").asc(), F.col("source").asc()]
    return top_k(today, order, k).select("rank", "source", "title", "published_date", "region", "url")


def recent_articles(raw: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("published_date").desc_nulls_last(), F.col("article_id").asc(), F.col("ingestion_timestamp").asc(),
             F.col("source").asc()]
    return top_k(raw, order, k).select("rank", "source", "title", "published_date", "region", "url")


def last_ingested(raw: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("ingestion_timestamp").desc(), F.col("article_id").asc(), F.col("source").asc()]
    return top_k(raw, order, k).select("rank", "source", "title", "published_date", "region", "ingestion_timestamp")


def ingested_on(raw: DataFrame, as_of: dt.date, n: int = 10) -> DataFrame:
    """Spot-check sample: up to ``n`` bronze rows ingested on ``as_of``."""
    return raw.filter(F.col("ingestion_date") == F.lit(as_of.isoformat())).select(
        "source", "title", "published_date", "region"
    ).limit(n)


def deal_articles(silver: DataFrame, n: int = 10) -> DataFrame:
    """Spot-check sample: up to ``n`` silver rows about funding or acquisitions."""
    return silver.filter(F.col("has_funding") | F.col("has_acquisition")).select(
        "source", "title", "funding_round", "funding_amount_usd", "article_categories", "mentioned_companies",
        "region", "published_date",
    ).limit(n)


def funding_by_month(tracker: DataFrame) -> DataFrame:
    """Funding deals per feed region and publication month, with the change from the calendar month before.

    The month-over-month window runs after the aggregation, over one row per region
    and month, so it never sees article rows.
    """
    monthly = (
        tracker.filter(leading_date(F.col("published_date")).isNotNull())
        .groupBy("region", F.substring("published_date", 1, 7).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("deal_count"),
            F.sum("funding_amount_millions").alias("total_millions"),
        )
    )
    by_month = Window.partitionBy("region").orderBy("month")
    month_before = F.date_format(F.add_months(F.concat("month", F.lit("-01")).cast("date"), -1), "yyyy-MM")
    previous = F.when(F.lag("month").over(by_month) == month_before, F.lag("total_millions").over(by_month))
    return monthly.withColumn("previous_total_millions", previous).withColumn(
        "change_millions", round_half_up(F.col("total_millions") - F.col("previous_total_millions"), 2)
    ).orderBy(F.col("region").asc_nulls_first(), "month")
