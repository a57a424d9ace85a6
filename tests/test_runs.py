"""Write jobs: restarts add nothing twice, sinks read back equal, streams equal their batch forms."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from scoutline.operators.select import one_per_key
from scoutline.plans import queries, runs
from scoutline.sources import storage
from scoutline.sources.tables import RAW_NEWS_COLUMNS, read_table
from scoutline.streaming import jobs as streams

from .compare import assert_same_rows


def _warehouse(spark, name):
    return f"{storage.checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_daily_refresh_twice_appends_each_payload_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = _warehouse(spark, "refresh")
    first = _counts(runs.daily_refresh(spark, base, wh))
    second = _counts(runs.daily_refresh(spark, base, wh))
    assert first == second
    raw = read_table(spark, base, "raw_news_articles").count()
    appended = runs.feeds.bronze_articles(
        read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry")
    ).count()
    assert first["raw_news_articles"] == raw + appended
    assert first["silver_articles"] == first["raw_news_articles"]


def test_a_run_without_limit_loads_what_a_limited_run_left(spark, data_dir, tmp_path):
    base, limited, whole = f"{data_dir}/sf0.001", str(tmp_path / "limited"), str(tmp_path / "whole")
    first = runs.news_ingest_run(spark, base, limited, limit=1)
    rest = runs.news_ingest_run(spark, base, limited)
    ids = lambda df: sorted(str(r[0]) for r in df.select("article_id").collect())
    assert ids(first.unionByName(rest)) == ids(runs.news_ingest_run(spark, base, whole))


def test_refresh_after_a_stop_before_commit_matches_a_clean_run(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    clean = _counts(runs.daily_refresh(spark, base, _warehouse(spark, "clean")))
    wh = _warehouse(spark, "stopped")
    payloads = read_table(spark, base, "payloads")
    rows = runs.feeds.to_bronze(runs.feeds.bronze_articles(payloads, read_table(spark, base, "feed_registry")))
    runs.overwrite_partitioned(rows, f"{wh}/raw_news_articles/batch_id=orphan", runs.NEWS_PARTITIONS)
    assert _counts(runs.daily_refresh(spark, base, wh)) == clean


def test_incremental_ingest_adds_nothing_on_rerun(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = _warehouse(spark, "incremental")
    added = runs.incremental_news_ingest(spark, base, wh)
    ids = [r.article_id for r in added.select("article_id").collect()]
    assert len(ids) == len(set(ids))
    known = {r.article_id for r in read_table(spark, base, "raw_news_articles").select("article_id").collect()}
    assert not known & set(ids)
    assert runs.incremental_news_ingest(spark, base, wh).count() == 0


def _ingested(spark, base, wh):
    runs.ingest_news(spark, read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry"), wh)


def test_jobs_share_one_table_and_ledger(spark, data_dir):
    base, wh = f"{data_dir}/sf0.001", _warehouse(spark, "shared")
    stored = lambda: runs.Batches(spark, wh, runs.NEWS).read(runs.NEWS, runs.RAW_NEWS_SCHEMA)
    runs.news_ingest_run(spark, base, wh)
    rows, rejects = stored().collect(), runs.stored_rejects(spark, wh).collect()
    assert rejects and runs.incremental_news_ingest(spark, base, wh).count() == 0
    streams.stream_news_ingest(spark, base, wh)
    runs.daily_refresh(spark, base, wh)
    assert_same_rows(stored().collect(), rows)
    news = [r for r in runs.stored_rejects(spark, wh).collect() if r in rejects]
    assert_same_rows(news, rejects)


def test_incremental_ingest_after_a_stopped_run_adds_all_new_articles(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    clean = runs.incremental_news_ingest(spark, base, _warehouse(spark, "clean")).collect()
    wh = _warehouse(spark, "stopped")
    with monkeypatch.context() as m:
        m.setattr(runs.Batches, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _ingested(spark, base, wh)
    assert_same_rows(runs.incremental_news_ingest(spark, base, wh).collect(), clean)


def test_reprocessing_replaces_only_the_chosen_days(spark, data_dir, monkeypatch):
    base, wh = f"{data_dir}/sf0.001", _warehouse(spark, "again")
    right = runs.news_ingest_run(spark, base, _warehouse(spark, "right")).collect()
    # Made-up damage: every stored title is wrong, and articles of one feed are missing.
    log = runs.Batches(spark, wh, runs.NEWS)
    damaged = spark.createDataFrame(right, runs.RAW_NEWS_SCHEMA).filter("region <> 'sea'").withColumn("title", F.lit("wrong"))
    batch = log.new_id()
    log.write(batch, runs.NEWS, damaged, runs.NEWS_PARTITIONS)
    log.commit(batch)
    before = log.read(runs.NEWS, runs.RAW_NEWS_SCHEMA).collect()
    with monkeypatch.context() as m:
        m.setattr(runs.Batches, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.reprocess_recent_news(spark, base, wh)
    assert_same_rows(log.read(runs.NEWS, runs.RAW_NEWS_SCHEMA).collect(), before)
    last = max(r["ingestion_date"] for r in right)
    first = (dt.date.fromisoformat(last) - dt.timedelta(days=7)).isoformat()
    for _ in range(2):
        recent = runs.reprocess_recent_news(spark, base, wh, as_of=last).collect()
        assert_same_rows(recent, [r for r in right if r["ingestion_date"] >= first])
        older = [r for r in before if r["ingestion_date"] < first]
        assert older and recent
        assert_same_rows(log.read(runs.NEWS, runs.RAW_NEWS_SCHEMA).collect(), older + recent)
    keys = [(r["payload_id"], r["entry_pos"]) for r in runs.stored_rejects(spark, wh).collect()]
    assert len(keys) == len(set(keys))


def test_json_export_reads_back_equal(spark, data_dir):
    base = f"{data_dir}/odd"
    back = runs.export_articles_json(spark, base, _warehouse(spark, "json"))
    assert_same_rows(back.collect(), read_table(spark, base, "raw_news_articles").collect())


def test_silver_write_keeps_every_row(spark, data_dir):
    base = f"{data_dir}/odd"
    stored = runs.silver_articles_run(spark, base, _warehouse(spark, "silver"))
    assert stored.count() == read_table(spark, base, "raw_news_articles").count()


def test_streamed_first_seen_equals_batch_and_survives_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = _warehouse(spark, "first-seen")
    streamed = streams.stream_first_seen_articles(spark, base, wh).collect()
    raw = read_table(spark, base, "raw_news_articles")
    batch = one_per_key(raw, ["article_id"], [F.col("ingestion_timestamp"), F.col("source"), F.col("title")])
    assert_same_rows(streamed, batch.select(*RAW_NEWS_COLUMNS).collect())
    again = streams.stream_first_seen_articles(spark, base, wh).collect()
    assert_same_rows(again, streamed)


def test_streamed_daily_activity_equals_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    streamed = streams.stream_daily_activity(spark, base, _warehouse(spark, "daily")).collect()
    batch = queries.gold_daily_activity(spark, base).drop("processed_at").collect()
    assert_same_rows(streamed, batch)


def test_streamed_ingest_equals_batch_ingest(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    streamed = streams.stream_news_ingest(spark, base, _warehouse(spark, "stream-ingest")).collect()
    batch = runs.feeds.to_bronze(runs.feeds.bronze_articles(
        read_table(spark, base, "payloads"), read_table(spark, base, "feed_registry"))).collect()
    assert_same_rows(streamed, batch)


def test_dashboards_served_from_stored_gold_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = _warehouse(spark, "serve")
    runs.daily_refresh(spark, base, wh)
    stored = queries.StoredTables(spark, wh)
    from scoutline.plans import dashboards, leads

    appended = runs.Batches(spark, wh, runs.NEWS).read(runs.NEWS, runs.RAW_NEWS_SCHEMA)
    fresh_news = appended.unionByName(read_table(spark, base, "raw_news_articles"))
    rebuilt = queries.marts.gold_regional_trends(runs.silver_articles(fresh_news, stored.as_of))
    assert_same_rows(dashboards.regional_overview(stored.trends).collect(),
                     dashboards.regional_overview(rebuilt).collect())
    assert leads.top_opportunities(stored.opportunities).count() <= 25
