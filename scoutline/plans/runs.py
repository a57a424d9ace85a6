"""Jobs that write tables: ingestion runs, layer refreshes, the digest and the daily chain.

All bronze appends are batches (see ``sources.batches``): articles and their rejects are
committed together with the payloads they came from. A run that stops before the commit
leaves nothing that readers see and its payloads unrecorded, so a restart loads them again
exactly once; a run that stops after it finds them recorded and skips them. Silver and gold tables are full snapshots, rebuilt in dependency
order, so repeating them is harmless.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.numbers import as_date
from ..operators.select import one_per_key
from ..sources import feeds, job_pages, storage
from ..sources.batches import Batches
from ..sources.tables import (
    RAW_JOBS_REQUIRED,
    RAW_JOBS_SCHEMA,
    RAW_NEWS_REQUIRED,
    RAW_NEWS_SCHEMA,
    REJECTS_SCHEMA,
    conform,
    overwrite_partitioned,
    overwrite_snapshot,
    read_table,
)
from . import companies, dashboards, deals, digest, incremental, jobs, leads, marts, reports
from .articles import EPOCH, resolve_as_of, resolve_run_time, score_opportunities, silver_articles, use_utc, written_scores
from .ingest import run_summary
from .queries import StoredTables

NEWS, JOBS, REJECTS = "raw_news_articles", "raw_job_postings", "ingest_rejects"
NEWS_PARTITIONS = ["source", "ingestion_date"]
JOB_PARTITIONS = ["source", "ingestion_date"]


# Ingestion runs.


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise RuntimeError(f"{what} loaded no row")


def ingest_news(spark: SparkSession, payloads: DataFrame, registry: DataFrame, warehouse: str,
                limit: int | None = None, again: Iterable[str] = (), require_rows: bool = False,
                choose: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, str | None]:
    """Append bronze articles of live-feed payloads not loaded before, with their rejects and summary.

    Each entry is parsed once into a staging table that records its outcome; the rows
    appended and the rejects quarantined both read that table and belong to one batch. With
    ``limit``, only the first entries of each payload are loaded, and a later run with a higher
    limit or none takes the rest. ``again`` names ingestion days whose stored rows and rejects
    this batch replaces, so their payloads are parsed even if they were loaded. ``choose``
    picks the rows to append. Returns them and the batch, or no batch when nothing was left to load.
    """
    log, again = Batches(spark, warehouse, NEWS), list(again)
    loaded = log.payloads()
    if not again:
        payloads = payloads.join(loaded.filter("entries IS NULL").select("payload_id"), "payload_id", "left_anti")
    entries = feeds.parsed_entries(payloads, registry, limit)
    if not again:
        begun = loaded.groupBy("payload_id").agg(F.max("entries").alias("begun"))
        entries = entries.join(begun, "payload_id", "left").filter("begun IS NULL OR entry_pos >= begun").drop("begun")
    stage = f"{warehouse}/_staging/news-{uuid.uuid4().hex[:8]}"
    entries.write.mode("overwrite").parquet(stage)
    parsed = spark.read.schema(entries.schema).parquet(stage)
    rows = feeds.loaded_rows(parsed)
    staged = conform(choose(rows) if choose else rows, RAW_NEWS_SCHEMA, RAW_NEWS_REQUIRED)
    if require_rows:
        _require_rows(staged, "news ingestion")
    left = F.when(F.max("entry_pos") >= limit, limit) if limit else F.lit(None)
    live = parsed.groupBy("payload_id").agg(left.alias("entries"))
    batch = None
    if again or live.limit(1).count():
        batch = log.new_id()
        log.write(batch, NEWS, staged, NEWS_PARTITIONS)
        log.write(batch, REJECTS, feeds.rejected_units(parsed))
        run_summary(log.read(NEWS, RAW_NEWS_SCHEMA, batch), with_regions=True).write.mode("overwrite").json(
            f"{warehouse}/_runs/news-{batch}"
        )
        log.commit(batch, live, again)
    storage.remove_own_folder(spark, stage)
    return log.read(NEWS, RAW_NEWS_SCHEMA, batch) if batch else spark.createDataFrame([], RAW_NEWS_SCHEMA), batch


def ingest_jobs(spark: SparkSession, payloads: DataFrame, warehouse: str) -> tuple[DataFrame, str | None]:
    """Append bronze job rows of all three boards' payloads not loaded before, with their rejects and summary.

    Cards and feed items are parsed once into a staging table with their outcome.
    """
    log = Batches(spark, warehouse, JOBS)
    boards = payloads.filter(F.col("source").isin("linkedin", "indeed", "remoteok"))
    units = job_pages.job_units(boards.join(log.payloads().select("payload_id"), "payload_id", "left_anti"))
    stage = f"{warehouse}/_staging/jobs-{uuid.uuid4().hex[:8]}"
    units.write.mode("overwrite").parquet(stage)
    units = spark.read.schema(units.schema).parquet(stage)
    loaded = units.select("payload_id", F.lit(None).alias("entries")).distinct()
    batch = None
    if loaded.limit(1).count():
        batch = log.new_id()
        staged = conform(units.filter(F.col("outcome") == "loaded"), RAW_JOBS_SCHEMA, RAW_JOBS_REQUIRED)
        log.write(batch, JOBS, staged, JOB_PARTITIONS)
        log.write(batch, REJECTS, job_pages.rejected_job_units(units))
        run_summary(log.read(JOBS, RAW_JOBS_SCHEMA, batch), with_regions=False).write.mode("overwrite").json(
            f"{warehouse}/_runs/jobs-{batch}"
        )
        log.commit(batch, loaded)
    storage.remove_own_folder(spark, stage)
    return log.read(JOBS, RAW_JOBS_SCHEMA, batch) if batch else spark.createDataFrame([], RAW_JOBS_SCHEMA), batch


def stored_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantined entries, cards and empty payloads of all committed news and job batches."""
    news, jobs_ = (Batches(spark, warehouse, ledger).read(REJECTS, REJECTS_SCHEMA) for ledger in (NEWS, JOBS))
    return news.unionByName(jobs_)


def news_ingest_run(spark: SparkSession, base: str, warehouse: str | None = None, limit: int | None = None):
    """Turn landed news payloads of live feeds into bronze articles appended to the warehouse."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "news-ingest")
    rows, _ = ingest_news(spark, read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry"), wh,
                          limit, require_rows=True)
    return rows


def job_ingest_run(spark: SparkSession, base: str, warehouse: str | None = None):
    """Turn landed job-board payloads into bronze job rows appended to the warehouse."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "job-ingest")
    rows, _ = ingest_jobs(spark, read_table(spark, base, "payloads"), wh)
    return rows


def incremental_news_ingest(spark: SparkSession, base: str, warehouse: str | None = None):
    """Append only articles whose id is not yet in the bronze table; one row per new id.

    The earliest fetch wins (then the smallest payload id, then the earliest entry). Known are
    the ids of the given table and of committed batches, so a rerun, or a run after a stop
    part-way, adds nothing twice and loses nothing.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "incremental-ingest")
    appended = Batches(spark, wh, NEWS).read(NEWS, RAW_NEWS_SCHEMA)
    known = read_table(spark, base, NEWS).select("article_id").unionByName(appended.select("article_id")).distinct()

    def first_of_new(rows: DataFrame) -> DataFrame:
        fresh = rows.join(known, "article_id", "left_anti")
        return one_per_key(fresh, ["article_id"], [F.col("fetched_at"), F.col("payload_id"), F.col("entry_pos")])

    rows, _ = ingest_news(spark, read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry"), wh,
                          choose=first_of_new)
    return rows


def reprocess_recent_news(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None, lookback: int = 7):
    """Parse the news payloads of the last days again and replace their stored articles and rejects.

    The days run from ``as_of`` minus ``lookback`` to ``as_of``, which defaults to the day of the
    latest fetch. The new rows and the end of the old ones are one commit, so a run that stops
    leaves the table as it was. A warehouse without articles first takes in all payloads.
    Returns the stored rows of those days.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "reprocess-news")
    payloads, registry = read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry")
    log = Batches(spark, wh, NEWS)
    if not log.committed():
        ingest_news(spark, payloads, registry, wh)
    last = as_date(as_of or payloads.agg(F.max("fetched_at").cast("date").cast("string")).first()[0] or EPOCH)
    days = [(last - dt.timedelta(days=n)).isoformat() for n in range(lookback, -1, -1)]
    end = F.lit((last + dt.timedelta(days=1)).isoformat()).cast("timestamp")
    recent = payloads.filter((F.col("fetched_at") >= F.lit(days[0]).cast("timestamp")) & (F.col("fetched_at") < end))
    ingest_news(spark, recent, registry, wh, again=days)
    return log.read(NEWS, RAW_NEWS_SCHEMA).filter(F.col("ingestion_date").isin(*days))


def export_articles_json(spark: SparkSession, base: str, folder: str | None = None):
    """Write bronze articles as UTF-8 JSON Lines and return the folder read back with the bronze schema."""
    out = folder or storage.new_folder(spark, "export-json")
    raw = read_table(spark, base, "raw_news_articles")
    raw.write.mode("overwrite").option("encoding", "UTF-8").json(out)
    return spark.read.schema(RAW_NEWS_SCHEMA).json(out)


# Layer refreshes.


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_silver_articles(silver: DataFrame, warehouse: str) -> dict[str, int]:
    """Replace silver_articles (partitioned by source and ingestion date) and return its quality counts."""
    path = f"{warehouse}/silver_articles"
    overwrite_partitioned(silver, path, NEWS_PARTITIONS)
    stored = silver.sparkSession.read.schema(silver.schema).parquet(path)
    summary = stored.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if("has_funding").alias("funding_rows"),
        F.count_if("has_acquisition").alias("acquisition_rows"),
        F.count_if("is_layoff").alias("layoff_rows"),
        F.count_if("is_hiring").alias("hiring_rows"),
    ).first()
    return summary.asDict()


def silver_articles_run(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None, run_time=None):
    """Rebuild silver_articles from the bronze articles and return the stored rows."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "silver-articles")
    raw = read_table(spark, base, "raw_news_articles")
    day = resolve_as_of(raw, as_of)
    silver = silver_articles(raw, day, resolve_run_time(day, run_time))
    counts = write_silver_articles(silver, wh)
    bronze_rows = raw.count()
    spark.createDataFrame([{"bronze_rows": bronze_rows, **counts}]).write.mode("overwrite").json(
        f"{wh}/_runs/silver-quality"
    )
    return _read_back(spark, f"{wh}/silver_articles", silver)


def silver_job_postings_run(spark: SparkSession, base: str, warehouse: str | None = None, run_time=None):
    """Rebuild silver_job_postings (partitioned by ingestion date and region) and return the stored rows."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "silver-jobs")
    raw = read_table(spark, base, "raw_job_postings")
    if run_time is None:
        run_time = resolve_run_time(resolve_as_of(raw, None), None)
    silver = jobs.silver_job_postings(raw, resolve_run_time(dt.date(1970, 1, 1), run_time))
    path = f"{wh}/silver_job_postings"
    overwrite_partitioned(silver, path, ["ingestion_date", "region"])
    stored = _read_back(spark, path, silver)
    reports.job_dedup_summary(raw, stored).write.mode("overwrite").json(f"{wh}/_runs/job-dedup")
    return stored


def write_marts(silver: DataFrame, warehouse: str, run_time: dt.datetime) -> DataFrame:
    """Replace the five news marts; one row per table with the rows it holds after the write.

    Where the warehouse also refreshes them incrementally, the days' partial tables follow.
    """
    spark = silver.sparkSession
    if storage.exists(spark, f"{warehouse}/_partials/activity"):
        incremental.store_days(silver, warehouse, run_time, whole=True)
    counts = []
    for name, build in marts.MART_BUILDERS.items():
        df = build(silver, run_time) if name == "gold_daily_activity" else build(silver)
        overwrite_snapshot(df, f"{warehouse}/{name}")
        counts.append((name, spark.read.parquet(f"{warehouse}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def news_marts_refresh(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None, run_time=None):
    """Rebuild the five news marts from silver articles and report each table's row count."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "news-marts")
    raw = read_table(spark, base, "raw_news_articles")
    day = resolve_as_of(raw, as_of)
    run_ts = resolve_run_time(day, run_time)
    silver = silver_articles(raw, day, run_ts)
    overwrite_partitioned(silver, f"{wh}/silver_articles", NEWS_PARTITIONS)
    stored = spark.read.schema(silver.schema).parquet(f"{wh}/silver_articles")
    return write_marts(stored, wh, run_ts)


def mart_checks(raw: DataFrame, warehouse: str) -> list[tuple[str, int, int, bool]]:
    """For silver articles and each news mart in ``warehouse``: its name, the expected and the actual count, and if they agree."""
    spark = raw.sparkSession
    stored = lambda name: spark.read.parquet(f"{warehouse}/{name}")
    total = lambda df, value: df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint")).first()[0]
    silver, articles = stored("silver_articles"), raw.count()
    named = silver.select(F.explode("mentioned_companies").alias("company"), "region").groupBy("company", "region").count()
    counts = [
        ("silver_articles", articles, silver.count()),
        ("gold_daily_activity", articles, total(stored("gold_daily_activity"), "total_articles")),
        ("gold_regional_trends", articles, total(stored("gold_regional_trends"), "total_articles")),
        ("gold_funding_tracker", silver.filter("has_funding").count(), stored("gold_funding_tracker").count()),
        ("gold_category_analysis", total(silver, F.size("article_categories")), total(stored("gold_category_analysis"), "article_count")),
        ("gold_company_mentions", named.filter("count >= 2").count(), stored("gold_company_mentions").count()),
    ]
    return [(name, expected, actual, expected == actual) for name, expected, actual in counts]


def verified_refresh(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None, run_time=None):
    """Rebuild silver articles and the five marts aside, and publish them only if their counts agree.

    Until every check has passed the stored tables are not touched; a failed check ends the run
    with an error that names it. A run that stops while publishing is simply done again.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "verified-marts")
    raw = read_table(spark, base, NEWS)
    day = resolve_as_of(raw, as_of)
    aside = storage.new_folder(spark, "unverified", f"{wh}/_staging")
    news_marts_refresh(spark, base, aside, day, run_time)
    checks = mart_checks(raw, aside)
    failed = [f"{name} (expected {expected}, found {actual})" for name, expected, actual, passed in checks if not passed]
    if failed:
        raise RuntimeError(f"the stored tables stay as they were; checks failed: {', '.join(failed)}")
    silver = StoredTables(spark, aside, day).silver
    overwrite_partitioned(silver, f"{wh}/silver_articles", NEWS_PARTITIONS)
    if storage.exists(spark, f"{wh}/_partials/activity"):
        incremental.store_days(silver, wh, resolve_run_time(day, run_time), whole=True)
    for name in marts.MART_BUILDERS:
        overwrite_snapshot(spark.read.parquet(f"{aside}/{name}"), f"{wh}/{name}")
    storage.remove_own_folder(spark, aside)
    return spark.createDataFrame(checks, "table_name string, expected_count bigint, actual_count bigint, passed boolean")


def write_detection(scored: DataFrame, warehouse: str) -> DataFrame:
    """Replace the opportunity and company-lead tables; return the one-row detection summary."""
    spark, scored = scored.sparkSession, written_scores(scored)
    overwrite_snapshot(leads.gold_cto_opportunities(scored), f"{warehouse}/gold_cto_opportunities")
    overwrite_snapshot(leads.gold_company_leads(scored), f"{warehouse}/gold_company_leads")
    labels = scored.select(F.explode("opportunity_signals").alias("label")).groupBy("label").count()
    labels.write.mode("overwrite").json(f"{warehouse}/_runs/signal-frequencies")
    opps = spark.read.parquet(f"{warehouse}/gold_cto_opportunities")
    company_leads = spark.read.parquet(f"{warehouse}/gold_company_leads")
    return reports.detection_summary(scored, opps, company_leads)


def opportunity_detection_run(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None):
    """Score all silver articles, write opportunities and company leads, and report counts."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "detection")
    raw = read_table(spark, base, "raw_news_articles")
    day = resolve_as_of(raw, as_of)
    silver = silver_articles(raw, day)
    overwrite_partitioned(silver, f"{wh}/silver_articles", NEWS_PARTITIONS)
    scored = score_opportunities(spark.read.schema(silver.schema).parquet(f"{wh}/silver_articles"))
    return write_detection(scored, wh)


def write_digest(opps: DataFrame, company_leads: DataFrame, as_of: dt.date, warehouse: str,
                 prefix: str = rules.CAREERS_SEARCH_PREFIX) -> DataFrame:
    """Select and render the digest; write cards and the send decision; return the cards."""
    spark = opps.sparkSession
    top_opps = digest.digest_opportunities(opps, as_of)
    top_companies = digest.digest_companies(company_leads, as_of)
    cards = digest.digest_cards(top_opps, top_companies, prefix)
    overwrite_snapshot(cards, f"{warehouse}/digest_cards")
    overwrite_snapshot(digest.digest_summary(top_opps, top_companies), f"{warehouse}/digest_summary")
    return _read_back(spark, f"{warehouse}/digest_cards", cards).orderBy(F.col("kind").desc(), "rank")


def daily_digest_run(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None,
                     prefix: str = rules.CAREERS_SEARCH_PREFIX):
    """The day's digest cards, with the summary and send decision written beside them."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "digest")
    raw = read_table(spark, base, "raw_news_articles")
    day = resolve_as_of(raw, as_of)
    scored = written_scores(score_opportunities(silver_articles(raw, day)))
    return write_digest(leads.gold_cto_opportunities(scored), leads.gold_company_leads(scored), day, wh, prefix)


def vc_pe_deals_run(spark: SparkSession, base: str, warehouse: str | None = None):
    """Replace the deals table: one row per funding round of a company."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "deals")
    found = deals.vc_pe_deals(read_table(spark, base, NEWS))
    overwrite_snapshot(found, f"{wh}/vc_pe_deals")
    return _read_back(spark, f"{wh}/vc_pe_deals", found)


def acquisition_deals_run(spark: SparkSession, base: str, warehouse: str | None = None):
    """Replace the acquisitions table: one row per buyer and target."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "acquisitions")
    found = companies.acquisition_deals(read_table(spark, base, NEWS))
    overwrite_snapshot(found, f"{wh}/acquisition_deals")
    return _read_back(spark, f"{wh}/acquisition_deals", found)


def gold_job_opportunities_run(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None):
    """Replace the gold job table: target roles in target regions with their company's latest deal."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "job-opportunities")
    raw = read_table(spark, base, NEWS)
    day = resolve_as_of(raw, as_of)
    silver = jobs.silver_job_postings(read_table(spark, base, JOBS), resolve_run_time(day, None))
    found = deals.gold_job_opportunities(silver, raw, day)
    overwrite_snapshot(found, f"{wh}/gold_job_opportunities")
    return _read_back(spark, f"{wh}/gold_job_opportunities", found)


#: Each dashboard's rows from the stored layers, the bronze articles and the day of the refresh.
DASHBOARDS: dict[str, Callable[[StoredTables, DataFrame], DataFrame]] = {
    "regional_overview": lambda t, raw: dashboards.regional_overview(t.trends),
    "recent_funding_rounds": lambda t, raw: dashboards.recent_funding_rounds(t.tracker, t.as_of),
    "daily_activity_trend": lambda t, raw: dashboards.daily_activity_trend(t.daily),
    "top_companies": lambda t, raw: dashboards.top_companies(t.mentions),
    "category_breakdown": lambda t, raw: dashboards.category_breakdown(t.categories),
    "funding_by_round": lambda t, raw: dashboards.funding_by_round(t.tracker),
    "source_performance": lambda t, raw: dashboards.source_performance(t.daily),
    "hiring_vs_layoffs": lambda t, raw: dashboards.hiring_vs_layoffs(t.daily),
    "high_value_deals": lambda t, raw: dashboards.high_value_deals(t.tracker),
    "weekly_summary": lambda t, raw: dashboards.weekly_summary(t.silver, t.as_of),
    "content_freshness": lambda t, raw: dashboards.content_freshness(raw, t.as_of),
    "top_headlines": lambda t, raw: dashboards.top_headlines(t.silver, t.as_of),
}


def dashboard_refresh(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None):
    """Replace the twelve dashboard tables from the stored silver and gold tables.

    The marts are built first only where the warehouse has none. No article is analysed again;
    ``content_freshness`` alone reads the bronze table. The stored tables become views of their
    names for the session's SQL. Returns the rows written per dashboard and region.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "dashboards")
    raw = read_table(spark, base, NEWS)
    day = resolve_as_of(raw, as_of)
    if not storage.committed(spark, f"{wh}/gold_category_analysis"):
        news_marts_refresh(spark, base, wh, day)
    stored = StoredTables(spark, wh, day)
    counts = []
    for name, build in DASHBOARDS.items():
        overwrite_snapshot(build(stored, raw), f"{wh}/{name}")
        counts.append(spark.read.parquet(f"{wh}/{name}").groupBy("region").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("query_name"), "region", "row_count"
        ))
    stored.register()
    raw.createOrReplaceTempView(NEWS)
    return reduce(DataFrame.unionByName, counts)


def compact_news_table(spark: SparkSession, warehouse: str, target: int = 128 << 20) -> DataFrame:
    """Merge the small files that frequent appends leave in the stored article table."""
    return Batches(spark, warehouse, NEWS).compact(NEWS, RAW_NEWS_SCHEMA, NEWS_PARTITIONS, target)


def daily_refresh(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None, run_time=None):
    """The whole daily chain: append new payloads, rebuild silver and gold, render the digest.

    The bronze history is the given raw tables plus the committed batches under the
    warehouse. Returns each table's row count after the run.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "daily-refresh")
    payloads = read_table(spark, base, "payloads")
    registry = read_table(spark, base, "feed_registry")
    ingest_news(spark, payloads, registry, wh)
    ingest_jobs(spark, payloads, wh)

    history_news = read_table(spark, base, "raw_news_articles")
    history_jobs = read_table(spark, base, "raw_job_postings")
    news = history_news.unionByName(
        Batches(spark, wh, NEWS).read(NEWS, RAW_NEWS_SCHEMA)
    )
    job_rows = history_jobs.unionByName(
        Batches(spark, wh, JOBS).read(JOBS, RAW_JOBS_SCHEMA)
    )
    day = resolve_as_of(news, as_of)
    run_ts = resolve_run_time(day, run_time)

    silver = silver_articles(news, day, run_ts)
    write_silver_articles(silver, wh)
    stored_silver = spark.read.schema(silver.schema).parquet(f"{wh}/silver_articles")
    silver_jobs = jobs.silver_job_postings(job_rows, run_ts)
    overwrite_partitioned(silver_jobs, f"{wh}/silver_job_postings", ["ingestion_date", "region"])
    mart_counts = write_marts(stored_silver, wh, run_ts)
    write_detection(score_opportunities(stored_silver), wh)
    write_digest(spark.read.parquet(f"{wh}/gold_cto_opportunities"), spark.read.parquet(f"{wh}/gold_company_leads"),
                 day, wh)

    counts = [
        ("raw_news_articles", news.count()),
        ("raw_job_postings", job_rows.count()),
        ("silver_articles", stored_silver.count()),
        ("silver_job_postings", spark.read.parquet(f"{wh}/silver_job_postings").count()),
        ("gold_cto_opportunities", spark.read.parquet(f"{wh}/gold_cto_opportunities").count()),
        ("gold_company_leads", spark.read.parquet(f"{wh}/gold_company_leads").count()),
    ]
    others = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return others.unionByName(mart_counts)
