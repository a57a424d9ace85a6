"""Ingestion queries: landed payloads to bronze rows, rejects and run summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import as_date
from ..sources import feeds, job_pages
from ..sources.tables import read_table
from .articles import use_utc


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry")


def run_summary(rows: DataFrame, with_regions: bool) -> DataFrame:
    """One row: rows fetched and written, sorted sources (and regions) and counts per value."""
    per_source = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    parts = [per_source.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_fetched"),
        F.sort_array(F.collect_list("source")).alias("sources"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("source", "n")))).alias("per_source"),
    )]
    if with_regions:
        per_region = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter(F.col("region").isNotNull())
        parts.append(per_region.agg(
            F.sort_array(F.collect_list("region")).alias("regions"),
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("region", "n")))).alias("per_region"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    cols = ["rows_fetched", F.col("rows_fetched").alias("rows_written"), "sources"]
    cols += ["regions", "per_region"] if with_regions else []
    cols.insert(3, "per_source")
    empty_map = F.create_map().cast("map<string,bigint>")
    return out.select(*cols).select(
        "rows_fetched", "rows_written", "sources",
        *(["regions"] if with_regions else []),
        F.coalesce(F.col("per_source"), empty_map).alias("per_source"),
        *([F.coalesce(F.col("per_region"), empty_map).alias("per_region")] if with_regions else []),
    )


def active_feeds(spark, base):
    return feeds.active_feeds(read_table(spark, base, "feed_registry"))


def feed_entries(spark, base, limit: int | None = None):
    payloads, registry = _inputs(spark, base)
    return feeds.feed_entries(payloads, registry, limit)


def bronze_articles(spark, base, limit: int | None = None):
    payloads, registry = _inputs(spark, base)
    return feeds.to_bronze(feeds.bronze_articles(payloads, registry, limit))


def all_rejects(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarantined entries, cards and empty bodies of live feeds and the three job boards."""
    return feeds.feed_rejects(payloads, registry).unionByName(job_pages.job_rejects(payloads))


def ingest_rejects(spark, base):
    payloads, registry = _inputs(spark, base)
    return all_rejects(payloads, registry).select("payload_id", "entry_pos", "kind", "reason")


def ingest_reject_summary(spark, base):
    """Quarantined units per source, kind and reason, to watch feed health."""
    payloads, registry = _inputs(spark, base)
    return (
        all_rejects(payloads, registry)
        .groupBy("source", "kind", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"), F.countDistinct("payload_id").alias("payloads"))
        .orderBy(F.col("rejects").desc(), "source", "kind", "reason")
    )


def job_search_plan(spark, base, days: int = 7):
    return job_pages.job_search_plan(read_table(spark, base, "job_searches"), days)


def jobs_from_cards(spark, base):
    return job_pages.to_bronze_jobs(job_pages.jobs_from_cards(_inputs(spark, base)[0]))


def jobs_from_located_feed(spark, base):
    return job_pages.to_bronze_jobs(job_pages.jobs_from_located_feed(_inputs(spark, base)[0]))


def jobs_from_remote_feed(spark, base):
    return job_pages.to_bronze_jobs(job_pages.jobs_from_remote_feed(_inputs(spark, base)[0]))


def news_run_summary(spark, base):
    """Summary of a news run over all payloads; a run that loads no row fails."""
    summary = run_summary(bronze_articles(spark, base), with_regions=True)
    return summary.withColumn(
        "rows_fetched",
        F.when(F.col("rows_fetched") > 0, F.col("rows_fetched")).otherwise(
            F.raise_error(F.lit("news ingestion loaded no row")).cast("bigint")
        ),
    )


def job_run_summary(spark, base):
    payloads = _inputs(spark, base)[0]
    return run_summary(job_pages.to_bronze_jobs(job_pages.job_rows(payloads)), with_regions=False)


def lenient_feed_parse(spark, base):
    """Bronze articles of live feeds with malformed entries repaired instead of rejected."""
    payloads, registry = _inputs(spark, base)
    return feeds.lenient_articles(payloads, registry)


def silent_days(payloads: DataFrame, registry: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Unbroken runs of days on which a live feed delivered no article.

    A day without a fetch, with empty payloads and with malformed entries alone all count. The
    days run from the first fetch of any feed to ``as_of``, by default the day of the last one.
    """
    day = F.to_date("fetched_at")
    first, last = payloads.agg(F.min(day), F.max(day)).first()
    last = as_of or last
    payloads = payloads.filter(day <= F.lit(last).cast("date"))
    delivered = feeds.bronze_articles(payloads, registry).select("payload_id", F.lit(True).alias("delivered")).distinct()
    fetched = payloads.select("payload_id", F.col("feed_url").alias("url"), day.alias("day")).join(delivered, "payload_id", "left")
    per_day = fetched.groupBy("url", "day").agg(F.count(F.lit(1)).alias("fetches"), F.max("delivered").alias("delivered"))
    calendar = feeds.active_feeds(registry).select(
        "feed_pos", F.col("name").alias("source"), "url",
        F.explode(F.sequence(F.lit(first).cast("date"), F.greatest(F.lit(first), F.lit(last)).cast("date"))).alias("day"),
    ).filter(F.col("day") <= F.lit(last).cast("date"))
    silent = calendar.join(per_day, ["url", "day"], "left").filter("delivered IS NULL")
    # Days in a row lie as far from a fixed date as their places in the list do.
    place = F.row_number().over(Window.partitionBy("feed_pos").orderBy("day"))
    runs = silent.withColumn("run", F.date_sub("day", place)).groupBy("feed_pos", "source", "url", "run").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).cast("int").alias("days"),
        F.coalesce(F.sum("fetches"), F.lit(0)).alias("fetches"),
    )
    return runs.select(
        "feed_pos", "source", "url", F.col("first").cast("string").alias("first_day"), F.col("last").cast("string").alias("last_day"),
        "days", "fetches", (F.col("last") == F.lit(last).cast("date")).alias("is_ongoing"),
    )


def feed_outages(spark, base, as_of=None):
    return silent_days(*_inputs(spark, base), as_date(as_of) if as_of else None)
