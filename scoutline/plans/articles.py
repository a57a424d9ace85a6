"""Silver articles and opportunity scoring.

``silver_articles`` adds the funding, topic, company and date fields to every bronze
row in one projection: each text is lower-cased once and every rule is a native
expression, so the whole step is a single code-generated stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules, text
from ..functions.numbers import as_date
from ..sources import storage
from ..sources.tables import RAW_NEWS_COLUMNS, read_table

#: The day of an empty table.
EPOCH = dt.date(1970, 1, 1)
SILVER_EXTRA = [
    "funding_round", "funding_amount_usd", "article_categories", "mentioned_companies", "has_funding",
    "has_acquisition", "is_layoff", "is_hiring", "published_timestamp", "days_since_published",
    "processing_timestamp",
]
SILVER_COLUMNS = RAW_NEWS_COLUMNS + SILVER_EXTRA


def use_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; parse and print them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def resolve_as_of(raw: DataFrame, as_of: str | dt.date | None) -> dt.date:
    """The given date, or the latest ingestion date of the bronze table (1970-01-01 if it is empty)."""
    if as_of is not None:
        return as_date(as_of)
    latest = raw.agg(F.max("ingestion_date")).first()[0]
    return as_date(latest) if latest else EPOCH


def resolve_run_time(as_of: dt.date, run_time: str | dt.datetime | None) -> dt.datetime:
    """The given run time (UTC if it names no zone), or midnight UTC after ``as_of``."""
    if run_time is None:
        return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    given = run_time if isinstance(run_time, dt.datetime) else dt.datetime.fromisoformat(str(run_time))
    return given if given.tzinfo else given.replace(tzinfo=dt.timezone.utc)


def once_per_row(df: DataFrame, keep: list[str], derived: list[Column]) -> DataFrame:
    """Columns ``keep`` plus ``derived``, each derived expression evaluated exactly once per row.

    The derived values come out of a one-element ``inline`` generator. Filters on them
    cannot be pushed below it, so an expensive rule is never copied into a pushed-down
    filter and evaluated again; filters on the kept input columns still reach the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))


def silver_articles(raw: DataFrame, as_of: str | dt.date, run_time: str | dt.datetime | None = None) -> DataFrame:
    """Enrich every bronze article; one output row per input row, repeats kept."""
    as_of_d = as_date(as_of)
    run_ts = resolve_run_time(as_of_d, run_time)
    lowered = raw.select(
        *RAW_NEWS_COLUMNS,
        text.article_text(F.col("title"), F.col("description"), F.col("content")).alias("_full"),
        text.joined_lower(F.col("title"), F.col("description")).alias("_title_description"),
        text.words_of(F.col("title")).alias("_words"),
    )
    enriched = once_per_row(
        lowered,
        RAW_NEWS_COLUMNS,
        [
            text.funding_round_of("_full").alias("funding_round"),
            text.funding_amount_of("_full").alias("funding_amount_usd"),
            text.topics_of("_title_description").alias("article_categories"),
            text.companies_of("_words").alias("mentioned_companies"),
            F.try_to_timestamp(F.col("published_date")).alias("published_timestamp"),
        ],
    )
    return enriched.select(
        *RAW_NEWS_COLUMNS,
        "funding_round",
        "funding_amount_usd",
        "article_categories",
        "mentioned_companies",
        F.col("funding_round").isNotNull().alias("has_funding"),
        F.array_contains("article_categories", "acquisition").alias("has_acquisition"),
        F.array_contains("article_categories", "layoffs").alias("is_layoff"),
        F.array_contains("article_categories", "hiring").alias("is_hiring"),
        "published_timestamp",
        F.datediff(F.lit(as_of_d), F.to_date("published_timestamp")).cast("int").alias("days_since_published"),
        F.lit(run_ts).cast("timestamp").alias("processing_timestamp"),
    )


def score_opportunities(silver: DataFrame) -> DataFrame:
    """Add hiring signals, their count, five signal flags and the weighted score."""
    columns = silver.columns
    lowered = silver.select(
        *columns, text.joined_lower(F.col("title"), F.col("description"), F.col("content")).alias("_text")
    )
    signals = once_per_row(lowered, columns, [text.signals_of("_text").alias("opportunity_signals")])
    flags = [F.array_contains("opportunity_signals", s).alias(c) for s, c in rules.SIGNAL_FLAGS]
    return signals.select(
        "*",
        F.size("opportunity_signals").cast("int").alias("signal_count"),
        *flags,
        text.opportunity_score(F.col("opportunity_signals")).alias("opportunity_score"),
    )


def written_scores(scored: DataFrame) -> DataFrame:
    """Scored articles written once to the shared folder, without their long texts."""
    return storage.written(scored.drop("description", "content"), "scored-articles")


def load_news(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "raw_news_articles")


def as_of_of(spark: SparkSession, base: str, as_of=None) -> dt.date:
    """The given date, or the latest ingestion date of the bronze articles under ``base``.

    The lookup reads the ingestion-date column of the plain scan, with no reshuffle.
    """
    if as_of is not None:
        return as_date(as_of)
    return resolve_as_of(read_table(spark, base, "raw_news_articles"), None)


def load_silver(spark: SparkSession, base: str, as_of=None, run_time=None) -> tuple[DataFrame, dt.date]:
    raw = load_news(spark, base)
    day = as_of_of(spark, base, as_of)
    return silver_articles(raw, day, run_time), day


def load_scored(spark: SparkSession, base: str, as_of=None, run_time=None) -> tuple[DataFrame, dt.date]:
    silver, day = load_silver(spark, base, as_of, run_time)
    return score_opportunities(silver), day


# Queries over the bronze text itself: one row per distinct input, so each rule can be checked alone.


def funding_round_query(spark: SparkSession, base: str) -> DataFrame:
    """Funding round of each distinct (title, description, content)."""
    raw = load_news(spark, base).select("title", "description", "content").distinct()
    full = text.article_text(F.col("title"), F.col("description"), F.col("content"))
    return raw.select("title", "description", "content", text.funding_round(full).alias("funding_round"))


def funding_amount_query(spark: SparkSession, base: str) -> DataFrame:
    """Funding amount in dollars of each distinct (title, description, content)."""
    raw = load_news(spark, base).select("title", "description", "content").distinct()
    full = text.article_text(F.col("title"), F.col("description"), F.col("content"))
    return raw.select("title", "description", "content", text.funding_amount(full).alias("funding_amount_usd"))


def article_categories_query(spark: SparkSession, base: str) -> DataFrame:
    """News topics of each distinct (title, description)."""
    raw = load_news(spark, base).select("title", "description").distinct()
    return raw.select(
        "title", "description",
        text.article_categories(F.col("title"), F.col("description")).alias("article_categories"),
    )


def mentioned_companies_query(spark: SparkSession, base: str) -> DataFrame:
    """Candidate company names of each distinct title."""
    raw = load_news(spark, base).select("title").distinct()
    return raw.select("title", text.mentioned_companies(F.col("title")).alias("mentioned_companies"))


def opportunity_signals_query(spark: SparkSession, base: str) -> DataFrame:
    """Hiring signals of each distinct (title, description, content)."""
    raw = load_news(spark, base).select("title", "description", "content").distinct()
    return raw.select(
        "title", "description", "content",
        text.opportunity_signals(F.col("title"), F.col("description"), F.col("content")).alias("opportunity_signals"),
    )


def silver_articles_query(spark: SparkSession, base: str, as_of=None, run_time=None) -> DataFrame:
    """The silver article rows (without writing them)."""
    return load_silver(spark, base, as_of, run_time)[0]


def opportunity_score_query(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Every silver row with its signals, flags and score."""
    scored, _ = load_scored(spark, base, as_of)
    return scored.select(
        "article_id", "ingestion_timestamp", "source", "title", "opportunity_signals", "signal_count",
        *[c for _, c in rules.SIGNAL_FLAGS], "opportunity_score",
    )
