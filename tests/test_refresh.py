"""Incremental marts, dashboards over stored tables, alerts and merged files equal their plain forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoutline.plans import deals, incremental, queries, runs
from scoutline.plans.articles import silver_articles
from scoutline.sources.batches import Batches
from scoutline.sources.tables import RAW_NEWS_SCHEMA, read_table
from scoutline.streaming import jobs as streams

from .compare import assert_same_rows

MARTS = ["gold_daily_activity", "gold_funding_tracker", "gold_regional_trends", "gold_company_mentions", "gold_category_analysis"]


@pytest.fixture(scope="module")
def base(spark, data_dir, tmp_path_factory):
    """Articles of some days of the small table, among them exact repeats."""
    folder = tmp_path_factory.mktemp("news")
    rows = read_table(spark, f"{data_dir}/sf0.001", "raw_news_articles").filter("ingestion_date >= '2024-03-22'")
    rows.unionByName(rows.limit(3)).coalesce(2).write.parquet(f"{folder}/raw_news_articles")
    return str(folder)


@pytest.fixture(scope="module")
def full(spark, base, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("full"))
    runs.news_marts_refresh(spark, base, warehouse)
    return warehouse


def stored(spark, warehouse, name):
    rows = spark.read.parquet(f"{warehouse}/{name}")
    return rows.drop("processed_at", "processing_timestamp", "days_since_published").select(
        *sorted(c for c in rows.columns if c not in ("processed_at", "processing_timestamp", "days_since_published"))
    ).collect()


@pytest.mark.parametrize("new_from", [None, "2024-03-20", "2024-03-31"])
def test_incremental_marts_equal_a_full_rebuild(spark, base, full, tmp_path, monkeypatch, new_from):
    warehouse = str(tmp_path / "marts")
    if new_from is None:  # the first run stops before its record is written
        write = incremental._replace_days

        def stop(rows, path, keys):
            return 1 / 0 if path.endswith("activity") else write(rows, path, keys)

        with monkeypatch.context() as m:
            m.setattr(incremental, "_replace_days", stop)
            with pytest.raises(ZeroDivisionError):
                incremental.incremental_marts_refresh(spark, base, warehouse)
    incremental.incremental_marts_refresh(spark, base, warehouse, new_from)
    for name in ["silver_articles", *MARTS]:
        assert_same_rows(stored(spark, warehouse, name), stored(spark, full, name))
    raw = read_table(spark, base, "raw_news_articles")
    assert incremental.take_in_days(raw, warehouse, *_day(raw)) == []


def _day(raw):
    day = runs.resolve_as_of(raw, None)
    return day, runs.resolve_run_time(day, None)


def test_dashboards_read_stored_tables_and_sql_finds_them(spark, base, full, monkeypatch):
    fresh = {name: getattr(queries, name)(spark, base).collect() for name in ("regional_overview", "weekly_summary", "top_headlines")}
    monkeypatch.setattr(runs, "silver_articles", lambda *_: 1 / 0)  # no article is analysed again
    counts = runs.dashboard_refresh(spark, base, full).collect()
    for name, rows in fresh.items():
        assert_same_rows(spark.read.parquet(f"{full}/{name}").collect(), rows)
        assert sum(r["row_count"] for r in counts if r["query_name"] == name) == len(rows)
    total = spark.sql("SELECT sum(total_articles) FROM gold_regional_trends").first()[0]
    assert total == spark.table("raw_news_articles").count() == spark.table("silver_articles").count()


def test_preview_shows_each_table_in_its_order(spark, base):
    found = queries.table_preview(spark, base).orderBy("table_name", "rank").collect()
    leads = [r for r in found if r["table_name"] == "gold_company_leads"]
    assert [r["rank"] for r in leads] == list(range(1, 16)) and [r["value"] for r in leads] == sorted((r["value"] for r in leads), reverse=True)
    assert {r["name"] for r in found if r["table_name"] == "gold_regional_trends"} == {None}


def test_preview_analyses_each_article_once(spark, base):
    files = queries.table_preview(spark, base).inputFiles()
    assert files and not [f for f in files if "raw_news_articles" in f]  # all five tables read the written scores


def test_one_alert_per_article_across_restarts(spark, base, tmp_path):
    rows, landed, wh = read_table(spark, base, "raw_news_articles"), str(tmp_path / "landed"), str(tmp_path / "alerts")
    rows.write.parquet(f"{landed}/raw_news_articles")
    expected = deals.high_value_alerts(silver_articles(rows, "2024-03-31")).collect()
    first = streams.stream_deal_alerts(spark, landed, wh).collect()
    assert sorted(r["article_id"] for r in first) == sorted({r["article_id"] for r in expected}) and set(first) <= set(expected)
    # The same articles are fetched again, made up to look edited, with one that never qualified before.
    edited = rows.withColumn("title", F.concat("title", F.lit(" (updated)")))
    plain = rows.join(spark.createDataFrame(expected).select("article_id"), "article_id", "left_anti").limit(1)
    later = plain.withColumn("title", F.lit("Orbit raises $40 million Series B")).select(*rows.columns)
    edited.unionByName(later).write.mode("append").parquet(f"{landed}/raw_news_articles")
    again = streams.stream_deal_alerts(spark, landed, wh).collect()
    assert set(first) < set(again) and [r["article_id"] for r in again if r not in first] == [later.first()["article_id"]]


def test_merging_files_keeps_every_row(spark, base, tmp_path, monkeypatch):
    log, raw = Batches(spark, str(tmp_path), runs.NEWS), read_table(spark, base, "raw_news_articles").filter("ingestion_date >= '2024-03-29'")
    for _ in range(2):
        batch = log.new_id()
        log.write(batch, runs.NEWS, raw, runs.NEWS_PARTITIONS)
        log.commit(batch)
    rows = log.read(runs.NEWS, RAW_NEWS_SCHEMA).collect()
    with monkeypatch.context() as m:
        m.setattr(Batches, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.compact_news_table(spark, str(tmp_path))
    assert_same_rows(log.read(runs.NEWS, RAW_NEWS_SCHEMA).collect(), rows)
    merged = runs.compact_news_table(spark, str(tmp_path)).collect()
    assert max(r["files_before"] for r in merged) == 2 and {r["files_after"] for r in merged} == {1}
    assert sum(r["row_count"] for r in merged) == len(rows)
    assert_same_rows(log.read(runs.NEWS, RAW_NEWS_SCHEMA).collect(), rows)
    batches = log.committed()
    runs.compact_news_table(spark, str(tmp_path))
    assert log.committed() == batches
