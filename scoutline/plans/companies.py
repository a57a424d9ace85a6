"""What the news tells about companies: acquisitions, groups of sister companies, events and signals that came true.

A company that fills the news is combined per article and per day before its rows meet in one
task, so what remains of it there is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules, text
from ..functions.numbers import days_before
from ..sources.storage import written
from .articles import once_per_row
from .deals import company_key

#: Words next to each other that start with an upper-case letter, none split by punctuation.
NAME = r"\p{Lu}[^\s,.;:]*+(?:\s+\p{Lu}[^\s,.;:]*+)*+"
#: A headline's buyer and target, or target and buyer. The second name is matched ahead of the text
#: that follows, so that it can be the first of another deal.
ACTIVE = rf"(?U)(?<![^\s,.;:])({NAME})\s+(?:acquires|buys)\s+(?=({NAME}))"
PASSIVE = rf"(?U)(?<![^\s,.;:])({NAME})\s+is\s+acquired\s+by\s+(?=({NAME}))"


def _pairs(title: str, pattern: str, buyer: int, target: int) -> Column:
    """Structs of both names for every match in a headline, words joined by single spaces."""
    def names(group: int) -> Column:
        found = F.regexp_extract_all(title, F.lit(pattern), F.lit(group))
        return F.transform(found, lambda name: F.regexp_replace(name, r"(?U)\s+", " "))

    return F.zip_with(names(buyer), names(target), lambda a, b: F.struct(a.alias("acquirer"), b.alias("target")))


def acquisition_deals(raw: DataFrame) -> DataFrame:
    """One row per buyer and target that headlines name, however many feeds and days report them.

    Names are equal regardless of case. Articles without a title, and headlines that name only one
    company or the same one twice, announce no deal.
    """
    verbs = F.col("title").contains("acquire") | F.col("title").contains("buys")
    titled = raw.filter(verbs).select("title", "article_id", "published_date", "source", F.lower("title").alias("_title"))
    found = titled.select(
        "article_id", "published_date", "source", text.funding_amount_of("_title").alias("price"),
        F.explode(F.concat(_pairs("title", ACTIVE, 1, 2), _pairs("title", PASSIVE, 2, 1))).alias("deal"),
    ).select("*", F.struct(F.lower("deal.acquirer").alias("acquirer"), F.lower("deal.target").alias("target")).alias("key"))
    per_article = found.filter("key.acquirer != key.target").groupBy("key", "article_id").agg(
        F.max("deal.acquirer").alias("acquirer"), F.max("deal.target").alias("target"),
        F.min("published_date").alias("published"), F.max("price").alias("price"), F.collect_set("source").alias("sources"),
    )
    return per_article.groupBy("key").agg(
        F.max("acquirer").alias("acquirer"), F.max("target").alias("target"),
        F.substring(F.min("published"), 1, 10).alias("announced_date"), F.max("price").alias("price_usd"),
        F.count(F.lit(1)).alias("article_count"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
    ).drop("key")


def _towards_first(links: DataFrame) -> DataFrame:
    """One round of grouping: each company's neighbours, and then the company, link to the first name it can see."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    first = both.groupBy("a").agg(F.min("b").alias("first")).withColumn("first", F.least("a", "first"))
    later = both.filter("b > a").join(first, "a").select(F.col("b").alias("a"), F.col("first").alias("b")).distinct()
    first = later.groupBy("a").agg(F.min("b").alias("first"))
    return later.join(first, "a").select("b", "first").union(first).toDF("a", "b").filter("a != b").distinct()


def company_groups(deals: DataFrame) -> DataFrame:
    """Each company of ``acquisition_deals`` with the group that deals link it to, over any number of steps.

    A group bears the name of its first company. The links are written once a round and come to
    point at that name; a chain of n companies takes about log(n) rounds.
    """
    pairs = written(deals.select(F.lower("acquirer").alias("a"), F.lower("target").alias("b")), "company-links")
    links, before = pairs.distinct(), None
    while True:
        links = written(_towards_first(links), "company-links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.union(links.select("b", "b").distinct()).toDF("company", "group_name")
    sizes = members.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    counts = pairs.groupBy(F.col("a").alias("company")).agg(F.count(F.lit(1)).alias("n")).join(members, "company").groupBy(
        "group_name"
    ).agg(F.sum("n").alias("deal_count"))
    return members.join(sizes, "group_name").join(counts, "group_name").select("company", "group_name", "group_size", "deal_count")


def company_timeline(raw: DataFrame, gap: int = 3) -> DataFrame:
    """One row per company, topic and event: coverage on days at most ``gap`` days apart.

    An article belongs to the first company of its headline and to each of its topics. Its day is
    that of its publication, or of its ingestion where that is unknown. Headlines without a company
    and topics that say nothing ('general') are left out.
    """
    columns = ["title", "article_id", "source", "ingestion_timestamp", "ingestion_date"]
    lowered = raw.select(
        *columns, "published_date", text.joined_lower(F.col("title"), F.col("description")).alias("_text"), text.words_of(F.col("title")).alias("_words")
    )
    found = once_per_row(lowered, columns, [
        F.lower(F.get(F.filter(text.companies_of("_words"), lambda c: ~c.contains(":")), 0)).alias("company"),
        text.topics_of("_text").alias("topics"),
        F.coalesce(F.to_date(F.try_to_timestamp("published_date")), F.to_date("ingestion_date")).alias("day"),
    ]).filter("company IS NOT NULL")
    reports = found.select("*", F.explode("topics").alias("topic")).filter(F.col("topic") != rules.TOPIC_FALLBACK)
    per_day = written(reports.groupBy("company", "topic", "day", "article_id").agg(
        F.min(F.struct("ingestion_timestamp", "title")).alias("first"), F.collect_set("source").alias("sources")
    ), "company-events")
    # Only the distinct days of a company and topic are put in order.
    so_far = Window.partitionBy("company", "topic").orderBy("day")
    days = per_day.select("company", "topic", "day").distinct()
    begins = F.coalesce(F.datediff("day", F.lag("day").over(so_far)) > gap, F.lit(True))
    days = days.withColumn("begun", F.when(begins, F.col("day"))).withColumn("started", F.last("begun", True).over(so_far)).drop("begun")
    per_article = per_day.join(days, ["company", "topic", "day"]).groupBy("company", "topic", "started", "article_id").agg(
        F.max("day").alias("ended"), F.min(F.struct("day", "article_id", "first")).alias("first"), F.flatten(F.collect_set("sources")).alias("sources")
    )
    return per_article.groupBy("company", "topic", "started").agg(
        F.max("ended").alias("ended"), F.count(F.lit(1)).alias("article_count"), F.min("first").alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort(F.array_distinct("sources")))))).alias("sources"),
    ).select(
        "company", "topic", F.col("started").cast("string").alias("started_on"), F.col("ended").cast("string").alias("ended_on"),
        "article_count", "sources", F.col("first.first.title").alias("headline"),
    )


def signal_backtest(silver: DataFrame, postings: DataFrame, window: int = 30) -> DataFrame:
    """How often a company posts a new job within ``window`` days after each hiring signal in the news.

    ``silver`` has the articles with their signals. A case is a signal, an employer and a day;
    signal 'any' takes every article. Only days with a whole window of known postings count. A
    posting is new on the first day that its url appears.
    """
    span = postings.agg(F.min("ingestion_date"), F.max("ingestion_date")).first()
    last = days_before(dt.date.fromisoformat(span[1]), window) if span[1] else ""
    dated = postings.select("url", "ingestion_date", company_key(F.col("company")).alias("employer"))
    known = F.coalesce(F.col("url"), F.lit("")) != ""
    first_seen = dated.filter(known).groupBy("url").agg(
        F.to_date(F.min("ingestion_date")).alias("day"), F.collect_set("employer").alias("employers")
    )
    new = first_seen.select(F.explode("employers").alias("employer"), "day").groupBy("employer").agg(F.collect_set("day").alias("days"))
    employers = dated.filter("employer != ''").select("employer").distinct().join(new, "employer", "left")
    day = F.to_date("published_timestamp")
    cases = silver.filter(day.between(F.lit(span[0]).cast("date"), F.lit(last or None).cast("date"))).select(
        day.alias("day"), F.explode("mentioned_companies").alias("company"), "opportunity_signals"
    ).select(
        "day", company_key(F.col("company")).alias("employer"), F.explode(F.concat(F.array(F.lit("any")), "opportunity_signals")).alias("signal")
    ).distinct()
    hit = F.exists("days", lambda d: (d > F.col("day")) & (d <= F.date_add("day", window)))
    rates = cases.join(employers, "employer").groupBy("signal").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.coalesce(hit, F.lit(False))).alias("hits")
    ).withColumn("hit_rate", F.col("hits") / F.col("cases"))
    usual = F.max(F.when(F.col("signal") == "any", F.col("hit_rate"))).over(Window.partitionBy())  # one row per signal
    return rates.withColumn("lift", F.try_divide("hit_rate", usual))
