"""High-priority opportunities, company leads and the lead lists built on them.

Company leads aggregate the signal counts of every scored article per company and
region. A lead lists every signal of every mention; collecting those lists would put
all mentions of a hot company into one buffer, so the aggregate keeps one counter per
signal and rebuilds the sorted list at the end with ``array_repeat``. The result is
identical and the shuffle state stays bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules, text
from ..functions.numbers import days_before, leading_date, round_half_up, since, time_number, time_text
from ..operators.select import sorted_rows, top_k, top_n_per_group

OPPORTUNITY_COLUMNS = [
    "article_id", "title", "source", "region", "opportunity_signals", "opportunity_score", "funding_round",
    "funding_amount_usd", "mentioned_companies", "published_date", "url", "has_fresh_funding", "has_expansion",
    "has_leadership_change", "has_aggressive_hiring", "has_tech_transformation", "ingestion_date",
]

SIGNAL_LABELS_SORTED = sorted(label for label, _, _ in rules.OPPORTUNITY_SIGNALS)


def opportunity_order() -> list[F.Column]:
    """Default order of opportunity lists: best score, newest publication, then stable keys."""
    return [
        F.col("opportunity_score").desc(), F.col("published_date").desc_nulls_last(), F.col("article_id").asc(),
        F.col("ingestion_date").desc(), F.col("source").asc(), F.col("title").asc(),
    ]


def gold_cto_opportunities(scored: DataFrame, min_signals: int = 2, min_score: int = 5) -> DataFrame:
    """Scored rows with at least ``min_signals`` signals and a score of ``min_score`` or more."""
    return scored.filter(
        (F.col("signal_count") >= min_signals) & (F.col("opportunity_score") >= min_score)
    ).select(*OPPORTUNITY_COLUMNS)


def company_signal_counts(scored: DataFrame) -> DataFrame:
    """Per company and region: signal counts over all scored articles; at least one signal.

    Every aggregate is a number, so Spark hashes the mentions instead of sorting them: rounds
    count by their alphabetical place, publication times (``yyyy-MM-ddTHH:mm:ss``) by their digits.
    ``spell_signals`` adds the list of signals, best after the rows to return are chosen.
    """
    rounds = F.array(*[F.lit(r) for r in rules.ROUND_LABELS])
    mentions = scored.select(
        F.explode("mentioned_companies").alias("company"),
        "region", "has_fresh_funding", "has_expansion", "has_leadership_change", "funding_amount_usd", "opportunity_signals",
        F.nullif(F.array_position(rounds, F.col("funding_round")), F.lit(0)).alias("_round"),
        time_number(F.col("published_date")).alias("_published"),
    )
    agg = mentions.groupBy("company", "region").agg(
        F.count(F.lit(1)).alias("mention_count"),
        F.count_if("has_fresh_funding").alias("funding_signals"),
        F.count_if("has_expansion").alias("expansion_signals"),
        F.count_if("has_leadership_change").alias("leadership_signals"),
        F.max("_round").alias("_round"),
        F.max("funding_amount_usd").alias("latest_funding_amount"),
        F.max("_published").alias("_published"),
        *[F.count_if(F.array_contains("opportunity_signals", s)).alias(f"_n_{s}") for s in SIGNAL_LABELS_SORTED],
    )
    total = F.col("funding_signals") + F.col("expansion_signals") + F.col("leadership_signals")
    return agg.select(
        "company", "region", "mention_count", "funding_signals", "expansion_signals", "leadership_signals",
        F.get(rounds, (F.col("_round") - 1).cast("int")).alias("latest_funding_round"), "latest_funding_amount",
        time_text(F.col("_published")).alias("last_mentioned"), total.alias("total_signals"),
        *[f"_n_{s}" for s in SIGNAL_LABELS_SORTED],
    ).filter(F.col("total_signals") >= 1)


def spell_signals(leads: DataFrame) -> DataFrame:
    """``leads`` with ``all_signals``, every signal of every mention; stored leads have it already."""
    if "all_signals" in leads.columns:
        return leads
    repeated = [F.array_repeat(F.lit(s), F.col(f"_n_{s}").cast("int")) for s in SIGNAL_LABELS_SORTED]
    return leads.withColumn("all_signals", F.flatten(F.array(*repeated)))


def gold_company_leads(scored: DataFrame) -> DataFrame:
    """The company leads of all scored articles, with every signal of every mention."""
    return spell_signals(company_signal_counts(scored)).select(
        "company", "region", "mention_count", "funding_signals", "expansion_signals", "leadership_signals",
        "latest_funding_round", "latest_funding_amount", "last_mentioned", "all_signals", "total_signals",
    )


def _funding_millions(col: str = "funding_amount_usd") -> F.Column:
    return round_half_up(F.col(col) / F.lit(1e6), 2)


def top_opportunities(opps: DataFrame, min_score: int = 7, k: int = 25) -> DataFrame:
    ranked = top_k(opps.filter(F.col("opportunity_score") >= min_score), opportunity_order(), k)
    return ranked.select(
        "rank", "title", "opportunity_score", "opportunity_signals", "region", "funding_round",
        _funding_millions().alias("funding_millions"), "mentioned_companies", "url", "published_date",
    )


def expansion_opportunities(opps: DataFrame) -> DataFrame:
    return sorted_rows(opps.filter(F.col("has_expansion")), [F.col("published_date").desc_nulls_last()]).select(
        "title", "region", "mentioned_companies", "opportunity_signals", "url", "published_date"
    )


def leadership_changes(opps: DataFrame) -> DataFrame:
    return sorted_rows(
        opps.filter(F.col("has_leadership_change")),
        [F.col("opportunity_score").desc(), F.col("published_date").desc_nulls_last()],
    ).select("title", "region", "mentioned_companies", "funding_round", "url", "published_date")


def funded_and_hiring(opps: DataFrame) -> DataFrame:
    rows = opps.filter(F.col("has_fresh_funding") & F.col("has_aggressive_hiring")).withColumn(
        "funding_millions", _funding_millions()
    )
    return sorted_rows(
        rows, [F.col("funding_millions").desc_nulls_last(), F.col("published_date").desc_nulls_last()]
    ).select("title", "funding_round", "funding_millions", "region", "mentioned_companies", "url", "published_date")


def ranked_company_leads(leads: DataFrame, min_signals: int = 2) -> DataFrame:
    ranked = leads.filter(F.col("total_signals") >= min_signals).orderBy(
        F.col("total_signals").desc(), F.col("last_mentioned").desc_nulls_last()
    )
    return spell_signals(ranked).select(
        "company", "region", "total_signals", "funding_signals", "expansion_signals", "leadership_signals",
        "latest_funding_round", _funding_millions("latest_funding_amount").alias("latest_funding_millions"),
        "last_mentioned", "all_signals",
    )


def scaling_stage_companies(leads: DataFrame) -> DataFrame:
    return (
        leads.filter(F.col("latest_funding_round").isin(*rules.SCALING_STAGE_ROUNDS))
        .orderBy(F.col("latest_funding_amount").desc_nulls_last())
        .select(
            "company", "region", "total_signals", "latest_funding_round",
            _funding_millions("latest_funding_amount").alias("funding_millions"),
            "expansion_signals", "leadership_signals", "last_mentioned",
        )
    )


def regional_opportunities(opps: DataFrame, region: str, min_score: int = 5) -> DataFrame:
    """High-priority opportunities of one feed region (exact, case-sensitive)."""
    rows = opps.filter((F.col("region") == region) & (F.col("opportunity_score") >= min_score))
    return sorted_rows(rows, [F.col("opportunity_score").desc(), F.col("published_date").desc_nulls_last()]).select(
        "title", "opportunity_score", "opportunity_signals", "funding_round", "mentioned_companies", "url",
        "published_date",
    )


def recent_opportunities(opps: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    day = leading_date(F.col("published_date"))
    rows = opps.filter(since(F.col("published_date"), days_before(as_of, days))).withColumn(
        "days_ago", F.datediff(F.lit(as_of), day).cast("int")
    )
    return sorted_rows(rows, [F.col("opportunity_score").desc(), F.col("published_date").desc_nulls_last()]).select(
        "title", "opportunity_score", "opportunity_signals", "region", "mentioned_companies", "url",
        "published_date", "days_ago",
    )


def tech_transformations(opps: DataFrame) -> DataFrame:
    return sorted_rows(
        opps.filter(F.col("has_tech_transformation")),
        [F.col("opportunity_score").desc(), F.col("published_date").desc_nulls_last()],
    ).select("title", "opportunity_signals", "region", "mentioned_companies", "url", "published_date")


def multi_signal_companies(leads: DataFrame, min_signals: int = 3, k: int = 30) -> DataFrame:
    f, e, lead = (F.col(c) > 0 for c in ("funding_signals", "expansion_signals", "leadership_signals"))
    typed = leads.filter(F.col("total_signals") >= min_signals).withColumn(
        "opportunity_type",
        F.when(f & e, "Funding + Expansion")
        .when(f & lead, "Funding + Leadership Change")
        .when(e & lead, "Expansion + Leadership Change")
        .otherwise("Multiple Signals"),
    )
    order = [F.col("total_signals").desc(), F.col("last_mentioned").desc_nulls_last(), F.col("company").asc(),
             F.col("region").asc_nulls_first()]
    return top_k(typed, order, k).select(
        "rank", "company", "region", "total_signals", "funding_signals", "expansion_signals", "leadership_signals",
        "latest_funding_round", "opportunity_type", "last_mentioned",
    )


def weekly_regional_digest(opps: DataFrame, as_of: dt.date, days: int = 7, per_region: int = 3) -> DataFrame:
    recent = opps.filter(since(F.col("published_date"), days_before(as_of, days)))
    order = [
        F.col("opportunity_score").desc(), F.col("published_date").desc(), F.col("article_id").asc(),
        F.col("ingestion_date").desc(), F.col("source").asc(), F.col("title").asc(),
    ]
    return (
        top_n_per_group(recent, ["region"], order, per_region, "rank_in_region")
        .orderBy(F.col("region").asc_nulls_first(), F.col("rank_in_region"))
        .select("region", "rank_in_region", "title", "opportunity_score", "opportunity_signals", "funding_round",
                "mentioned_companies", "url", "published_date")
    )


def company_watchlist(leads: DataFrame, as_of: dt.date, days: int = 30, k: int = 50,
                      prefix: str = rules.CAREERS_SEARCH_PREFIX) -> DataFrame:
    recent = leads.filter(
        (F.col("total_signals") >= 2)
        & (leading_date(F.col("last_mentioned")) >= F.lit(days_before(as_of, days)).cast("date"))
    )
    order = [F.col("total_signals").desc(), F.col("latest_funding_amount").desc_nulls_last(),
             F.col("company").asc(), F.col("region").asc_nulls_first()]
    return top_k(recent, order, k).select(
        "rank", "company", "region", "total_signals", "latest_funding_round",
        _funding_millions("latest_funding_amount").alias("funding_millions"), "last_mentioned",
        text.careers_link(F.col("company"), prefix).alias("careers_search"),
    )


def high_score_opportunities(opps: DataFrame, min_score: int = 7, k: int = 20) -> DataFrame:
    ranked = top_k(opps.filter(F.col("opportunity_score") >= min_score), opportunity_order(), k)
    return ranked.select("rank", "title", "opportunity_score", "opportunity_signals", "region",
                         "mentioned_companies", "url")


def companies_to_research(leads: DataFrame, min_signals: int = 2, k: int = 30) -> DataFrame:
    order = [F.col("total_signals").desc(), F.col("company").asc(), F.col("region").asc_nulls_first()]
    return top_k(leads.filter(F.col("total_signals") >= min_signals), order, k).select(
        "rank", "company", "region", "total_signals", "funding_signals", "expansion_signals", "leadership_signals",
        "latest_funding_round",
    )


def europe_focus(opps: DataFrame, min_score: int = 5) -> DataFrame:
    rows = opps.filter((F.col("region") == "europe") & (F.col("opportunity_score") >= min_score))
    return sorted_rows(rows, [F.col("opportunity_score").desc()]).select(
        "title", "opportunity_score", "mentioned_companies", "url"
    )
