"""The five news gold marts, built from silver articles.

Each mart is one hash aggregation. Partial aggregation combines rows map-side, so a
hot region, source or company costs one buffer per map task. Exploded arrays are
projected to the few columns the aggregate needs before the explode, which keeps
long text out of the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round_half_up


def gold_daily_activity(silver: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Per ingestion day, region and source: article and flag counts, total funding, rounds seen."""
    processed = F.lit(run_time).cast("timestamp") if run_time is not None else F.max("processing_timestamp")
    return silver.groupBy("ingestion_date", "region", "source").agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if("has_funding").alias("funding_articles"),
        F.count_if("has_acquisition").alias("acquisition_articles"),
        F.count_if("is_layoff").alias("layoff_articles"),
        F.count_if("is_hiring").alias("hiring_articles"),
        F.sum("funding_amount_usd").alias("total_funding_usd"),
        F.sort_array(F.collect_set("funding_round")).alias("funding_rounds_seen"),
        processed.alias("processed_at"),
    )


def gold_funding_tracker(silver: DataFrame) -> DataFrame:
    """Every silver row that names a funding round, with its amount in millions."""
    return silver.filter(F.col("has_funding")).select(
        "article_id", "title", "source", "region", "funding_round", "funding_amount_usd",
        "mentioned_companies", "published_date", "url", "ingestion_date",
        round_half_up(F.col("funding_amount_usd") / F.lit(1e6), 2).alias("funding_amount_millions"),
    )


def gold_regional_trends(silver: DataFrame) -> DataFrame:
    """Per feed region: counts, total funding, distinct sources, latest data and average deal size."""
    agg = silver.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if("has_funding").alias("funding_count"),
        F.sum("funding_amount_usd").alias("total_funding_usd"),
        F.count_if("has_acquisition").alias("acquisition_count"),
        F.count_if("is_layoff").alias("layoff_count"),
        F.count_if("is_hiring").alias("hiring_count"),
        F.countDistinct("source").alias("source_count"),
        F.max("ingestion_date").alias("latest_data_date"),
    )
    return agg.select(
        "*",
        round_half_up(F.col("total_funding_usd") / F.lit(1e9), 2).alias("total_funding_billions"),
        round_half_up(
            F.try_divide(F.col("total_funding_usd"), F.col("funding_count")) / F.lit(1e6), 2
        ).alias("avg_funding_per_deal_millions"),
    )


def gold_company_mentions(silver: DataFrame, min_mentions: int = 2) -> DataFrame:
    """Companies named in headlines at least ``min_mentions`` times per region."""
    mentions = silver.select(
        F.explode("mentioned_companies").alias("company"),
        "region", "has_funding", "has_acquisition", "source", "ingestion_date",
    )
    return (
        mentions.groupBy("company", "region")
        .agg(
            F.count(F.lit(1)).alias("mention_count"),
            F.count_if("has_funding").alias("funding_mentions"),
            F.count_if("has_acquisition").alias("acquisition_mentions"),
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.max("ingestion_date").alias("last_mentioned"),
        )
        .filter(F.col("mention_count") >= min_mentions)
    )


def gold_category_analysis(silver: DataFrame) -> DataFrame:
    """Per topic label and region: articles, distinct sources, latest ingestion date."""
    labels = silver.select(F.explode("article_categories").alias("category"), "region", "source", "ingestion_date")
    return labels.groupBy("category", "region").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.countDistinct("source").alias("source_count"),
        F.max("ingestion_date").alias("latest_date"),
    )


MART_BUILDERS = {
    "gold_daily_activity": gold_daily_activity,
    "gold_funding_tracker": gold_funding_tracker,
    "gold_regional_trends": gold_regional_trends,
    "gold_company_mentions": gold_company_mentions,
    "gold_category_analysis": gold_category_analysis,
}
