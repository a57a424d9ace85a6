"""The daily digest: selection, plain-text cards and the send decision.

Cards are ordinary columns added to a lead table of any size; nothing is collected
or rendered on the driver. Text is plain, not HTML-escaped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules, text
from ..functions.numbers import days_before, leading_date, one_decimal_text
from ..operators.select import top_k
from .leads import opportunity_order, spell_signals

DIGEST_OPPORTUNITY_COLUMNS = [
    "rank", "article_id", "title", "source", "region", "opportunity_score", "opportunity_signals", "funding_round",
    "funding_amount_usd", "mentioned_companies", "url", "published_date", "ingestion_date",
]
LEAD_COLUMNS = [
    "company", "region", "mention_count", "funding_signals", "expansion_signals", "leadership_signals",
    "latest_funding_round", "latest_funding_amount", "last_mentioned", "all_signals", "total_signals",
]


def company_order() -> list[F.Column]:
    """Order of digest companies: most signals, latest mention, then company and region."""
    return [F.col("total_signals").desc(), F.col("last_mentioned").desc_nulls_last(), F.col("company").asc(),
            F.col("region").asc_nulls_first()]


def digest_opportunities(opps: DataFrame, as_of: dt.date, days: int = 1, min_score: int = 5, k: int = 10) -> DataFrame:
    """The day's best opportunities: ingested since ``as_of - days``, score ``min_score`` or more."""
    recent = opps.filter(
        (F.col("ingestion_date") >= F.lit(days_before(as_of, days))) & (F.col("opportunity_score") >= min_score)
    )
    return top_k(recent, opportunity_order(), k).select(*DIGEST_OPPORTUNITY_COLUMNS)


def digest_companies(leads: DataFrame, as_of: dt.date, days: int = 1, min_signals: int = 2, k: int = 10) -> DataFrame:
    """Companies with recent, strong signals: last mentioned since ``as_of - days``."""
    recent = leads.filter(
        (leading_date(F.col("last_mentioned")) >= F.lit(days_before(as_of, days)).cast("date"))
        & (F.col("total_signals") >= min_signals)
    )
    return spell_signals(top_k(recent, company_order(), k)).select("rank", *LEAD_COLUMNS)


def funding_text(round_col: F.Column, amount: F.Column) -> F.Column:
    """'<round> - $<m>M', '$<m>M', the round alone, or '' (m is millions with one decimal)."""
    m = one_decimal_text(amount / F.lit(1e6))
    has_amount = amount.isNotNull() & (amount != 0)
    return (
        F.when(has_amount & round_col.isNotNull(), F.concat(round_col, F.lit(" - $"), m, F.lit("M")))
        .when(has_amount, F.concat(F.lit("$"), m, F.lit("M")))
        .when(round_col.isNotNull(), round_col)
        .otherwise(F.lit(""))
    )


def opportunity_cards(opps: DataFrame) -> DataFrame:
    """Display fields of each opportunity."""
    companies = F.col("mentioned_companies")
    return opps.select(
        "article_id", "ingestion_date", "opportunity_score", "title", "url",
        F.upper("region").alias("region"),
        F.when(F.size(companies) > 0, F.array_join(F.slice(companies, 1, 3), ", ")).otherwise("N/A").alias(
            "companies_text"
        ),
        F.array_join("opportunity_signals", ", ").alias("signals_text"),
        funding_text(F.col("funding_round"), F.col("funding_amount_usd")).alias("funding_text"),
    )


def signal_summary() -> F.Column:
    phrases = [
        ("funding_signals", "funding signals"),
        ("expansion_signals", "expansion signals"),
        ("leadership_signals", "leadership changes"),
    ]
    return F.concat_ws(
        " | ",
        *[F.when(F.col(c) > 0, F.concat(F.col(c).cast("string"), F.lit(" " + words))) for c, words in phrases],
    )


def company_cards(leads: DataFrame, prefix: str = rules.CAREERS_SEARCH_PREFIX) -> DataFrame:
    """Display fields of each company lead, with a careers search link."""
    return leads.select(
        "company",
        F.upper("region").alias("region"),
        "total_signals",
        "latest_funding_round",
        text.careers_link(F.col("company"), prefix).alias("careers_link"),
        signal_summary().alias("signal_summary"),
    )


def digest_summary(opportunities: DataFrame, companies: DataFrame) -> DataFrame:
    """One row: both counts (after their limits) and whether to send."""
    o = opportunities.agg(F.count(F.lit(1)).alias("opportunity_count"))
    c = companies.agg(F.count(F.lit(1)).alias("company_count"))
    return o.crossJoin(c).withColumn(
        "should_send", (F.col("opportunity_count") > 0) | (F.col("company_count") > 0)
    )


def digest_cards(opportunities: DataFrame, companies: DataFrame,
                 prefix: str = rules.CAREERS_SEARCH_PREFIX) -> DataFrame:
    """Opportunity cards then company cards, one row per card, in digest order."""
    opp = opportunities.select(
        F.lit("opportunity").alias("kind"),
        F.col("rank"),
        F.col("title").alias("headline"),
        F.upper("region").alias("region"),
        F.col("opportunity_score").cast("bigint").alias("score"),
        funding_text(F.col("funding_round"), F.col("funding_amount_usd")).alias("detail"),
        F.col("url").alias("link"),
    )
    comp = companies.select(
        F.lit("company").alias("kind"),
        F.col("rank"),
        F.col("company").alias("headline"),
        F.upper("region").alias("region"),
        F.col("total_signals").cast("bigint").alias("score"),
        signal_summary().alias("detail"),
        text.careers_link(F.col("company"), prefix).alias("link"),
    )
    return opp.unionByName(comp).withColumn("should_send", F.lit(True)).orderBy(
        F.col("kind").desc(), F.col("rank")
    )
