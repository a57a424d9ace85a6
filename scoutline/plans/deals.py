"""Funding deals, the investors that lead them, and job postings with their company's deals.

A deal is reported by many feeds on many days. All its reports are combined by partial
aggregation, first per article and then per deal, so a company that fills the news costs one
row per article and task. What stands first in a deal's order is a minimum over structs, which
needs no sorted group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules, text
from ..functions.numbers import round_half_up
from ..operators.select import newest_first, one_per_key
from .articles import once_per_row
from .jobs import SENIOR_LEVELS

#: Rounds that a company closes once.
DEAL_ROUNDS = ["A", "B", "C", "D", "E", "F", "SEED", "PRE-SEED"]
#: An investor after "led by": capitalised words up to another word, a tag or punctuation. It is
#: matched ahead of the text that follows, so that names inside a match are found too.
LED_BY = r"(?U)(?i:led by)(?=\s+(\p{Lu}[^\s<,.;:]*+(?:\s+\p{Lu}[^\s<,.;:]*+)*+))"


def _nulls_last(column: str) -> list[Column]:
    return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]


def deal_reports(raw: DataFrame) -> DataFrame:
    """Bronze rows with the deal that their title announces: ``company``, ``funding_round``, ``amount``.

    Rows whose title names no round or no company have a NULL ``deal``, which is otherwise the
    company in lower case and the round.
    """
    titled = raw.withColumn("_title", F.lower("title")).withColumn("_words", text.words_of(F.col("title")))
    found = once_per_row(titled, raw.columns, [
        text.funding_round_of("_title").alias("funding_round"),
        text.funding_amount_of("_title").alias("amount"),
        F.get(F.filter(text.companies_of("_words"), lambda c: ~c.contains(":")), 0).alias("company"),
    ])
    announced = F.col("funding_round").isin(DEAL_ROUNDS) & F.col("company").isNotNull()
    return found.withColumn("deal", F.when(announced, F.struct(F.lower("company").alias("company"), "funding_round")))


def vc_pe_deals(raw: DataFrame) -> DataFrame:
    """One row per company and funding round, with its first report, first known amount and sources."""
    order = [c for name in ("published_date", "article_id", "ingestion_timestamp", "title", "url") for c in _nulls_last(name)]
    first = F.struct(*order)
    reports = deal_reports(raw.select("title", "url", "published_date", "article_id", "ingestion_timestamp", "source"))
    per_article = reports.filter("deal IS NOT NULL").groupBy("deal", "article_id").agg(
        F.max("company").alias("company"), F.min(first).alias("first"),
        F.min(F.when(F.col("amount").isNotNull(), F.struct(first.alias("at"), "amount"))).alias("priced"),
        F.min("published_date").alias("published"), F.collect_set("source").alias("sources"),
    )
    return per_article.groupBy("deal").agg(
        F.max("company").alias("company"), F.min("first").alias("first"), F.min("priced").alias("priced"),
        F.min("published").alias("published"), F.count(F.lit(1)).alias("article_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
    ).select(
        "company", "deal.funding_round", F.col("priced.amount").alias("funding_amount_usd"),
        F.substring("published", 1, 10).alias("announced_date"), "first.title", "first.url", "article_count", "sources",
    )


def investors_of(*texts: Column) -> Column:
    """Distinct investors that any of the texts names as leading a round, words joined by single spaces."""
    found = [F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(LED_BY), F.lit(1)) for t in texts]
    return F.array_distinct(F.transform(F.concat(*found), lambda name: F.regexp_replace(name, r"(?U)\s+", " ")))


def investor_activity(raw: DataFrame) -> DataFrame:
    """Per investor that leads rounds: articles, deals and latest appearance."""
    named = raw.select(
        "article_id", "published_date", "title", investors_of(F.col("title"), F.col("description"), F.col("content")).alias("investors")
    ).filter(F.size("investors") > 0)
    mentions = deal_reports(named).select(
        F.explode("investors").alias("investor"), "article_id", "published_date", "deal"
    )
    return mentions.groupBy(F.lower("investor").alias("key")).agg(
        F.max("investor").alias("investor"), F.countDistinct("article_id").alias("article_count"),
        F.countDistinct("deal").alias("deal_count"), F.max("published_date").alias("last_published"),
    ).drop("key")


def company_key(company: Column) -> Column:
    return F.lower(text.strip_ws(company))


def layoff_articles(raw: DataFrame) -> DataFrame:
    """Distinct articles on layoffs per company ``key``."""
    lowered = raw.select("article_id", "title", text.joined_lower(F.col("title"), F.col("description")).alias("_text"))
    layoffs = once_per_row(lowered, ["article_id", "title"], [text.topics_of("_text").alias("topics")]).filter(
        F.array_contains("topics", "layoffs")
    )
    named = layoffs.withColumn("_words", text.words_of(F.col("title"))).select(
        "article_id", F.explode(text.companies_of("_words")).alias("company")
    )
    return named.select("article_id", company_key(F.col("company")).alias("key")).distinct().groupBy("key").agg(
        F.count(F.lit(1)).alias("layoff_articles")
    )


def gold_job_opportunities(silver_jobs: DataFrame, raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Target roles in target regions, one posting per job, with the company's latest deal and layoff news.

    A deal counts from the day it was announced: of those not after ``as_of``, the latest.
    """
    columns = ["url", "title", "company", "location", "region", "seniority_level", "job_categories", "relevance_score", "salary_range"]
    roles = F.col("seniority_level").isin(SENIOR_LEVELS) | F.exists("job_categories", lambda c: c != rules.JOB_FAMILY_FALLBACK)
    wanted = silver_jobs.filter(F.col("region").isin(rules.TARGET_JOB_REGIONS) & roles).select(
        *columns, "ingestion_timestamp", company_key(F.col("company")).alias("key"), company_key(F.col("title")).alias("_title")
    )
    unnamed = F.coalesce(F.col("key"), F.lit("")) == ""
    kept = one_per_key(wanted.filter(~unnamed), ["_title", "key"], [newest_first(F.col("ingestion_timestamp")), F.col("url")])
    latest = vc_pe_deals(raw).filter(F.col("announced_date") <= as_of.isoformat()).groupBy(company_key(F.col("company")).alias("key")).agg(
        F.max(F.struct("announced_date", "funding_round", "funding_amount_usd")).alias("deal")
    )
    jobs = kept.unionByName(wanted.filter(unnamed))
    return jobs.join(latest, "key", "left").join(layoff_articles(raw), "key", "left").select(
        *columns, "deal.funding_round", "deal.funding_amount_usd", F.col("deal.announced_date").alias("funded_on"),
        F.coalesce("layoff_articles", F.lit(0)).cast("long").alias("layoff_articles"),
    )


def high_value_alerts(silver: DataFrame, least_millions: float = 10.0) -> DataFrame:
    """Rows on funding of at least so many millions, with the columns of an alert."""
    millions = round_half_up(F.col("funding_amount_usd") / F.lit(1e6), 2)
    return silver.filter(F.col("has_funding") & (millions >= least_millions)).select(
        "article_id", "title", "source", "region", "funding_round", "funding_amount_usd", "url", "published_date"
    )
