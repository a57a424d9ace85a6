"""Properties that must hold on any data, and plan checks for pushdown and native execution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoutline.plans import ingest, jobs, queries
from scoutline.plans.articles import score_opportunities, silver_articles
from scoutline.sources.tables import RAW_JOBS_COLUMNS, read_table

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = read_table(spark, odd, "raw_news_articles")
    one = score_opportunities(silver_articles(raw.coalesce(1), "2024-03-31"))
    many = score_opportunities(silver_articles(raw.repartition(17, "article_id"), "2024-03-31"))
    leads_one = queries.leads.gold_company_leads(one).collect()
    leads_many = queries.leads.gold_company_leads(many).collect()
    assert_same_rows(leads_one, leads_many)


def test_latest_per_url_is_idempotent_and_unique(spark, odd):
    raw = read_table(spark, odd, "raw_job_postings")
    once = jobs.latest_per_url(raw)
    twice = jobs.latest_per_url(once)
    assert_same_rows(once.collect(), twice.collect())
    counts = once.groupBy("url").count().filter("count > 1").count()
    assert counts == 0
    distinct_urls = raw.select("url").distinct().count()
    assert once.count() == distinct_urls
    assert once.columns == RAW_JOBS_COLUMNS


def test_daily_totals_add_up_to_silver(spark, odd):
    t = queries.NewsTables(spark, odd)
    totals = t.daily.agg(F.sum("total_articles"), F.sum("funding_articles")).first()
    silver = t.silver.agg(F.count(F.lit(1)), F.count_if("has_funding")).first()
    assert tuple(totals) == tuple(silver)
    assert t.silver.count() == t.raw.count()


def test_scores_stay_in_range(spark, odd):
    t = queries.NewsTables(spark, odd)
    lo, hi = t.scored.agg(F.min("opportunity_score"), F.max("opportunity_score")).first()
    assert 0 <= lo and hi <= 19
    js = queries.JobTables(spark, odd).silver
    lo, hi = js.agg(F.min("relevance_score"), F.max("relevance_score")).first()
    assert 20 <= lo and hi <= 115
    bad = t.opportunities.filter((F.col("opportunity_score") < 5) | (F.size("opportunity_signals") < 2)).count()
    assert bad == 0


def test_filters_drop_rows_and_results_are_not_empty(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    t = queries.NewsTables(spark, base)
    assert 0 < t.opportunities.count() < t.scored.count()
    assert 0 < queries.leads.top_opportunities(t.opportunities).count() <= 25
    assert queries.weekly_summary(spark, base).count() > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingestion_date_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(queries.ingestion_monitor(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ingestion_date" in scan.split("DataFilters:")[1].split("]")[0]
    assert "content" not in scan.split("[")[1].split("]")[0]


@pytest.mark.parametrize("name", ["gold_company_leads", "top_opportunities", "bronze_articles", "top_jobs"])
def test_plans_run_without_python_workers(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    build = getattr(queries, name, None) or getattr(ingest, name)
    plan = _plan(build(spark, base))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_derived_filters_stay_above_the_rules(spark, data_dir):
    plan = _plan(queries.gold_cto_opportunities(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "Contains" not in scan
    assert plan.count("lower(concat_ws") == 3


def test_views_answer_sql(spark, data_dir):
    names = queries.register_views(spark, f"{data_dir}/sf0.01")
    assert len(names) == 11
    row = spark.sql("SELECT count(*) AS n FROM gold_regional_trends").first()
    assert row.n == queries.gold_regional_trends(spark, f"{data_dir}/sf0.01").count()


def test_ensure_table_creates_once(spark, data_dir):
    import uuid

    from scoutline.sources import storage
    from scoutline.sources.tables import RAW_JOBS_SCHEMA, ensure_table

    path = f"{storage.checkpoint_root(spark)}/ensure-{uuid.uuid4().hex[:8]}"
    name = f"jobs_{uuid.uuid4().hex[:8]}"
    ensure_table(spark, name, RAW_JOBS_SCHEMA, path, ["source", "ingestion_date"])
    ensure_table(spark, name, RAW_JOBS_SCHEMA, path, ["source", "ingestion_date"])
    assert spark.table(name).columns[-2:] == ["source", "ingestion_date"]


def test_newest_first_orders_times_descending(spark):
    from scoutline.operators.select import newest_first

    times = ["2024-01-02T00:00:00", "2024-01-02T00:00:00.5", "2024-01-01T23:59:59.999999", "2023-12-31T00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.t for r in df.orderBy(newest_first(F.col("t"))).collect()]
    assert got == sorted(times, reverse=True)


def test_row_operators(spark):
    from scoutline.operators.select import distinct_values, one_per_key, table_preview

    rows = [(None, "b", 2), (None, "a", 2), ("", "c", 1), ("", "c", 1), ("k", "z", 5), ("k", "y", 5)]
    df = spark.createDataFrame(rows, "key string, tie string, v int")
    picked = one_per_key(df, ["key"], [-F.col("v"), F.col("tie")]).collect()
    assert sorted((r.key, r.tie) for r in picked if r.key is not None) == [("", "c"), ("k", "y")]
    assert [r.tie for r in picked if r.key is None] == ["a"]
    assert [r.v for r in table_preview(df, [F.col("v").desc(), F.col("tie")], 3).collect()] == [5, 5, 2]
    assert distinct_values(df, ["key"]).count() == 3
