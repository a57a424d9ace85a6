"""Silver job postings: deduplication by url, classification and relevance.

Deduplication runs first and reads only raw columns, so the classification rules
run once per surviving url instead of once per fetched copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules, text
from ..operators.select import newest_first, one_per_key
from ..sources.tables import RAW_JOBS_COLUMNS

ENRICHED_JOB_COLUMNS = RAW_JOBS_COLUMNS + [
    "job_categories", "seniority_level", "region", "salary_range", "is_remote", "processing_timestamp",
]
SENIOR_LEVELS = ["c_level", "vp", "director"]
SILVER_JOB_COLUMNS = ENRICHED_JOB_COLUMNS + ["relevance_score"]


def latest_per_url(raw: DataFrame, also: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per url (NULL and '' are groups of their own): the newest fetch.

    Ties go to the smallest source, then search title, then search location, NULLs first.
    ``also`` names aggregates over all rows of a url.
    """
    order = [newest_first(F.col("ingestion_timestamp")), F.col("source"), F.col("search_title"),
             F.col("search_location")]
    return one_per_key(raw.select(*RAW_JOBS_COLUMNS), ["url"], order, also)


def enrich_jobs(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Role families, seniority, region, salary range and the remote flag of every row."""
    enriched = raw.select(*RAW_JOBS_COLUMNS, *text.job_rules("title", "description", "location", "salary"))
    return enriched.select(
        "*",
        (F.col("region") == "remote").alias("is_remote"),
        F.lit(run_time).cast("timestamp").alias("processing_timestamp"),
    )


def silver_job_postings(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Deduplicate by url, classify, and score relevance (20 to 115)."""
    enriched = enrich_jobs(latest_per_url(raw), run_time)
    return enriched.withColumn(
        "relevance_score",
        text.relevance_score(F.col("seniority_level"), F.col("region"), F.col("job_categories")),
    )


def job_categories_of(raw: DataFrame) -> DataFrame:
    pairs = raw.select("title", "description").distinct()
    return pairs.select("title", "description",
                        text.job_categories(F.col("title"), F.col("description")).alias("job_categories"))


def seniority_of(raw: DataFrame) -> DataFrame:
    return raw.select("title").distinct().select("title", text.seniority_level(F.col("title")).alias("seniority_level"))


def region_of(raw: DataFrame) -> DataFrame:
    return raw.select("location").distinct().select("location", text.job_region(F.col("location")).alias("region"))


def salary_range_of(raw: DataFrame) -> DataFrame:
    pairs = raw.select("description", "salary").distinct()
    return pairs.select("description", "salary",
                        text.salary_range(F.col("description"), F.col("salary")).alias("salary_range"))


def top_jobs(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant postings."""
    order = [F.col("relevance_score").desc(), F.col("url").asc_nulls_first(), F.col("source").asc_nulls_first(),
             F.col("search_title").asc_nulls_first(), F.col("search_location").asc_nulls_first()]
    return silver.orderBy(*order).limit(k).select("title", "seniority_level", "region", "relevance_score")


def dedup_jobs_across_boards(silver: DataFrame) -> DataFrame:
    """One posting per (title, company) across boards, ignoring case and outer white space.

    Rows with an empty company pass through; a group keeps its newest row, ties to the smallest url.
    """
    cols = ["url", "source", "title", "company", "location", "seniority_level", "region", "relevance_score",
            "ingestion_timestamp"]
    company_key = F.lower(text.strip_ws(F.col("company")))
    keyed = silver.select(*cols, company_key.alias("_company"), F.lower(text.strip_ws(F.col("title"))).alias("_title"))
    named = keyed.filter(F.col("_company").isNotNull() & (F.col("_company") != ""))
    unnamed = keyed.filter(F.col("_company").isNull() | (F.col("_company") == "")).select(*cols)
    kept = one_per_key(named, ["_title", "_company"], [newest_first(F.col("ingestion_timestamp")), F.col("url")])
    return kept.select(*cols).unionByName(unnamed)


def jobs_with_company_funding(silver: DataFrame, leads: DataFrame) -> DataFrame:
    """Each named posting with the funding and signal counts of its company's news leads.

    Leads reduce to one row per company key before the join, so the join key is
    unique on that side and a hot company cannot multiply rows.
    """
    company_key = F.lower(text.strip_ws(F.col("company")))
    jobs = silver.select("url", "title", "company", "region", "relevance_score", company_key.alias("_key")).filter(
        F.col("_key").isNotNull() & (F.col("_key") != "")
    )
    per_company = leads.select(company_key.alias("_key"), "latest_funding_round", "latest_funding_amount",
                               "total_signals").groupBy("_key").agg(
        F.max("latest_funding_round").alias("latest_funding_round"),
        F.max("latest_funding_amount").alias("latest_funding_amount"),
        F.sum("total_signals").alias("lead_signals"),
        F.count(F.lit(1)).alias("matching_leads"),
    )
    joined = jobs.join(per_company, "_key", "left")
    return joined.select(
        "url", "title", "company", "region", "relevance_score", "latest_funding_round", "latest_funding_amount",
        F.coalesce(F.col("lead_signals"), F.lit(0)).cast("bigint").alias("lead_signals"),
        F.coalesce(F.col("matching_leads"), F.lit(0)).cast("bigint").alias("matching_leads"),
    )


def new_job_alerts(raw: DataFrame, as_of: dt.date, run_time: dt.datetime) -> DataFrame:
    """Senior postings in target regions whose url appeared for the first time on ``as_of``.

    All rows of such a url carry that day, so only the day's rows are classified; older rows
    give their urls alone.
    """
    day, named = F.lit(as_of.isoformat()), F.coalesce(F.col("url"), F.lit("")) != ""
    older = raw.filter(named & (F.col("ingestion_date") < day)).select("url").distinct()
    new = raw.filter(named & (F.col("ingestion_date") == day)).join(older, "url", "left_anti")
    rows = silver_job_postings(new, run_time).filter(
        F.col("seniority_level").isin(SENIOR_LEVELS) & F.col("region").isin(rules.TARGET_JOB_REGIONS)
    )
    return rows.select(
        "url", "title", "company", "location", "source", "seniority_level", "region", "relevance_score", "salary_range"
    ).orderBy(F.col("relevance_score").desc(), "url")


def company_hiring_trend(raw: DataFrame) -> DataFrame:
    """New postings of each company per week (from Monday), against the calendar week before."""
    postings = latest_per_url(raw, {"first_seen": F.min("ingestion_date")}).select(
        F.lower(text.strip_ws(F.col("company"))).alias("company"), text.seniority_level(F.col("title")).isin(SENIOR_LEVELS).alias("senior"),
        F.date_trunc("week", F.to_date("first_seen")).cast("date").alias("week"),
    ).filter(F.coalesce(F.col("company"), F.lit("")) != "")
    weekly = postings.groupBy("company", "week").agg(
        F.count(F.lit(1)).alias("new_postings"), F.count_if("senior").alias("senior_postings")
    )
    # A range over week numbers, so that a week without postings counts as none.
    number = F.expr("datediff(week, DATE '1970-01-05') div 7")
    before = F.sum("new_postings").over(Window.partitionBy("company").orderBy(number).rangeBetween(-1, -1))
    return weekly.withColumn("previous_postings", F.coalesce(before, F.lit(0))).select(
        "company", F.col("week").cast("string").alias("week_start"), "new_postings", "senior_postings", "previous_postings",
        (F.col("new_postings") - F.col("previous_postings")).alias("change"),
    )


SALARY_NUMBER = r"(?i)(\d+(?:,\d{3})*)\s*(k)?"


def salary_amount(token: F.Column) -> F.Column:
    """Amount of one salary number: '120k' is 120000, '90,000' is 90000, '95' is 95."""
    digits = F.replace(F.regexp_extract(token, SALARY_NUMBER, 1), F.lit(","), F.lit("")).try_cast("long")
    return F.when(F.regexp_extract(token, SALARY_NUMBER, 2) != "", digits * 1000).otherwise(digits)


def salary_bands(silver: DataFrame) -> DataFrame:
    """Parsed salary ranges per role family, target region and currency.

    Each posting with a salary range contributes its low and high amounts once per
    role family; the aggregation is exact and combines map-side.
    """
    numbers = F.regexp_extract_all(F.col("salary_range"), F.lit(SALARY_NUMBER), F.lit(0))
    first, second = F.get(numbers, 0), F.get(numbers, 1)
    # '120-150k' means thousands on both sides.
    shared = second.rlike("(?i)k$") & ~first.rlike("(?i)k$") & (salary_amount(first) < 1000)
    parsed = silver.filter(F.col("salary_range").isNotNull()).select(
        F.explode("job_categories").alias("job_category"),
        "region",
        F.regexp_extract("salary_range", r"[$€£]", 0).alias("currency"),
        F.when(shared, salary_amount(first) * 1000).otherwise(salary_amount(first)).alias("low"),
        salary_amount(second).alias("high"),
    )
    return (
        parsed.groupBy("job_category", "region", "currency")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.min("low").alias("min_low"),
            F.max("high").alias("max_high"),
            F.round(F.avg("low"), 0).alias("avg_low"),
            F.round(F.avg("high"), 0).alias("avg_high"),
        )
        .orderBy("job_category", "region", "currency")
    )
