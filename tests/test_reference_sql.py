"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from scoutline.plans import ingest, queries, runs
from scoutline.plans.articles import (
    article_categories_query,
    funding_amount_query,
    funding_round_query,
    mentioned_companies_query,
    opportunity_score_query,
    opportunity_signals_query,
)
from scoutline.plans.reference_sql import BY_QUERY

from .compare import assert_same_rows

QUERIES = {
    "funding_round": funding_round_query,
    "funding_amount": funding_amount_query,
    "article_categories": article_categories_query,
    "mentioned_companies": mentioned_companies_query,
    "opportunity_signals": opportunity_signals_query,
    "latest_per_url": queries.latest_per_url,
    "opportunity_score": opportunity_score_query,
    "silver_job_postings": runs.silver_job_postings_run,
    "job_search_plan": ingest.job_search_plan,
    "active_feeds": ingest.active_feeds,
    **{name: getattr(queries, name) for name in BY_QUERY if hasattr(queries, name)},
}
SCALES = ["sf0.01"]

# Queries whose rule lets any of several tied rows win: compare only the columns the rule fixes.
TIED_COLUMNS = {
    "latest_per_url": ["url", "ingestion_timestamp", "source", "search_title", "search_location"],
    "silver_job_postings": ["url", "ingestion_timestamp", "source", "search_title", "search_location"],
}
TABLES = ["raw_news_articles", "raw_job_postings", "feed_registry", "job_searches"]


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for scale in SCALES + ["odd"]:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{t}.parquet')")
        connections[scale] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("scale", SCALES + ["odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_dir, duck, name, scale):
    df = QUERIES[name](spark, f"{data_dir}/{scale}")
    sql = BY_QUERY[name]
    if name in TIED_COLUMNS:
        cols = TIED_COLUMNS[name]
        df = df.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    expected = duck[scale].sql(sql).fetchall()
    actual = df.collect()
    assert_same_rows(actual, expected)


def test_every_reference_query_is_registered():
    assert set(BY_QUERY) <= set(QUERIES)
