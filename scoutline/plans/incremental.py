"""News marts that take in new articles only.

Every mart is a sum, a set or a maximum over days. What each ingestion day adds is stored once,
as small partial tables beside ``silver_articles``, and the marts are merged from them. A
refresh analyses only days that the stored tables do not hold with all their rows.

The stored ``gold_daily_activity`` partials tell how many rows of each day the marts hold. They
are written last, and each write replaces whole days, so a run that stops is simply done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import as_date, days_before, round_half_up
from ..sources import storage
from ..sources.tables import for_partitioned_write, overwrite_partitioned, overwrite_snapshot, read_table
from . import marts
from .articles import EPOCH, resolve_as_of, resolve_run_time, silver_articles, use_utc


def day_mentions(silver: DataFrame) -> DataFrame:
    """Headline mentions per day, company, region and source."""
    mentions = silver.select(
        F.explode("mentioned_companies").alias("company"), "region", "source", "ingestion_date", "has_funding", "has_acquisition"
    )
    return mentions.groupBy("ingestion_date", "company", "region", "source").agg(
        F.count(F.lit(1)).alias("mention_count"), F.count_if("has_funding").alias("funding_mentions"),
        F.count_if("has_acquisition").alias("acquisition_mentions"),
    )


def day_topics(silver: DataFrame) -> DataFrame:
    """Articles per day, topic, region and source."""
    labels = silver.select(F.explode("article_categories").alias("category"), "region", "source", "ingestion_date")
    return labels.groupBy("ingestion_date", "category", "region", "source").agg(F.count(F.lit(1)).alias("article_count"))


def merged_trends(activity: DataFrame) -> DataFrame:
    """``gold_regional_trends`` from the daily activity."""
    total, deals = F.sum("total_funding_usd"), F.sum("funding_articles")
    return activity.groupBy("region").agg(
        F.sum("total_articles").alias("total_articles"), deals.alias("funding_count"), total.alias("total_funding_usd"),
        F.sum("acquisition_articles").alias("acquisition_count"), F.sum("layoff_articles").alias("layoff_count"),
        F.sum("hiring_articles").alias("hiring_count"), F.countDistinct("source").alias("source_count"),
        F.max("ingestion_date").alias("latest_data_date"),
        round_half_up(total / F.lit(1e9), 2).alias("total_funding_billions"),
        round_half_up(F.try_divide(total, deals) / F.lit(1e6), 2).alias("avg_funding_per_deal_millions"),
    )


def merged_mentions(days: DataFrame, min_mentions: int = 2) -> DataFrame:
    """``gold_company_mentions`` from the mentions of all days."""
    return days.groupBy("company", "region").agg(
        *[F.sum(c).alias(c) for c in ("mention_count", "funding_mentions", "acquisition_mentions")],
        F.sort_array(F.collect_set("source")).alias("sources"), F.max("ingestion_date").alias("last_mentioned"),
    ).filter(F.col("mention_count") >= min_mentions)


def merged_topics(days: DataFrame) -> DataFrame:
    """``gold_category_analysis`` from the topics of all days."""
    return days.groupBy("category", "region").agg(
        F.sum("article_count").alias("article_count"), F.countDistinct("source").alias("source_count"),
        F.max("ingestion_date").alias("latest_date"),
    )


def _replace_days(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``rows`` fall into and keep all others."""
    for_partitioned_write(rows, partition_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def store_days(silver: DataFrame, warehouse: str, run_time: dt.datetime, whole: bool = False) -> None:
    """Write what the days of ``silver`` add to the marts, the record of rows held last.

    Other days stay, unless ``silver`` is the ``whole`` table.
    """
    parts = {"mentions": day_mentions(silver), "topics": day_topics(silver), "activity": marts.gold_daily_activity(silver, run_time)}
    for name, rows in parts.items():
        path = f"{warehouse}/_partials/{name}"
        if whole:
            overwrite_partitioned(rows, path, ["ingestion_date"])
        else:
            _replace_days(rows, path, ["ingestion_date"])


def take_in_days(raw: DataFrame, warehouse: str, as_of: dt.date, run_time: dt.datetime) -> list[str]:
    """Bring silver articles and the five marts up to date with ``raw``; return the days analysed.

    A day is analysed when ``raw`` has more or fewer rows of it than the marts hold. Rows changed
    in place, or a source's last row of a day taken away, call for ``news_marts_refresh`` instead.
    """
    spark, parts = raw.sparkSession, f"{warehouse}/_partials"
    like = silver_articles(raw, as_of, run_time)
    activity = marts.gold_daily_activity(like, run_time)
    held = storage.read_if_present(spark, f"{parts}/activity", activity.schema)
    counts = raw.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
    stored = held.groupBy("ingestion_date").agg(F.sum("total_articles").alias("stored"))
    new = counts.join(stored, "ingestion_date", "left").filter(~F.col("rows").eqNullSafe(F.col("stored")))
    days = sorted(r["ingestion_date"] for r in new.select("ingestion_date").collect())  # at most one row per day
    if days:
        rows = silver_articles(raw.filter(F.col("ingestion_date").isin(days)), as_of, run_time)
        _replace_days(rows, f"{warehouse}/silver_articles", ["source", "ingestion_date"])
        fresh = spark.read.schema(like.schema).parquet(f"{warehouse}/silver_articles").filter(F.col("ingestion_date").isin(days))
        store_days(fresh, warehouse, run_time)
    if not storage.exists(spark, f"{parts}/activity"):
        held, silver, mentions, topics = activity.limit(0), like.limit(0), day_mentions(like).limit(0), day_topics(like).limit(0)
    else:
        held = spark.read.schema(activity.schema).parquet(f"{parts}/activity")
        silver = spark.read.schema(like.schema).parquet(f"{warehouse}/silver_articles")
        mentions = spark.read.schema(day_mentions(like).schema).parquet(f"{parts}/mentions")
        topics = spark.read.schema(day_topics(like).schema).parquet(f"{parts}/topics")
    merged = {
        "gold_daily_activity": held.select(*activity.columns),
        "gold_funding_tracker": marts.gold_funding_tracker(silver),
        "gold_regional_trends": merged_trends(held),
        "gold_company_mentions": merged_mentions(mentions),
        "gold_category_analysis": merged_topics(topics),
    }
    for name, rows in merged.items():
        overwrite_snapshot(rows, f"{warehouse}/{name}")
    return days


def incremental_marts_refresh(spark: SparkSession, base: str, warehouse: str | None = None, new_from=None):
    """Take new articles into silver articles and the five marts; return the company mentions.

    In a warehouse without marts, those of articles ingested before ``new_from`` are built first
    (by default all but the last seven days), and the rest is then taken in as on any later day.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "incremental-marts")
    raw = read_table(spark, base, "raw_news_articles")
    day = resolve_as_of(raw, None)
    run_time = resolve_run_time(day, None)
    if not storage.exists(spark, f"{wh}/_partials/activity") and day > EPOCH:
        first = as_date(new_from).isoformat() if new_from else days_before(day, 7)
        take_in_days(raw.filter(F.col("ingestion_date") < first), wh, day, run_time)
    take_in_days(raw, wh, day, run_time)
    like = marts.gold_company_mentions(silver_articles(raw, day, run_time))
    return spark.read.schema(like.schema).parquet(f"{wh}/gold_company_mentions").select(*like.columns)
