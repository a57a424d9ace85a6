"""News marts, dashboards and leads on four made-up articles whose results are worked out by hand."""

from __future__ import annotations

import pytest

from scoutline.plans import queries

from .test_deals import news

ROUND = "Orbit raises $12 million series B"
#: A round fetched on two days, an opening exactly a week before the last day, and layoffs a day earlier without region or date.
ARTICLES = [
    {"article_id": "1", "source": "s1", "region": "europe", "title": ROUND, "published_date": "2024-03-31T09:00:00", "ingestion_date": "2024-03-31"},
    {"article_id": "1", "source": "s1", "region": "europe", "title": ROUND, "published_date": "2024-03-31T09:00:00", "ingestion_date": "2024-03-30"},
    {"article_id": "2", "source": "s2", "region": "europe", "title": "Orbit opens office in Oslo and is hiring", "published_date": "2024-03-24T00:00:00", "ingestion_date": "2024-03-24"},
    {"article_id": "3", "source": "s1", "region": None, "title": "Lumen layoffs follow downsizing", "published_date": None, "ingestion_date": "2024-03-23"},
]
OPENING = ("Orbit opens office in Oslo and is hiring", 6, ["regional_expansion", "aggressive_hiring"])

EXPECTED = {
    "regional_overview": [("europe", 3, 2, 0.02, 0, 0, 1, 66.7), (None, 1, 0, None, 0, 1, 0, 0.0)],
    "gold_company_mentions": [("Orbit", "europe", 3, 2, 0, ["s1", "s2"], "2024-03-31")],
    "hiring_vs_layoffs": [("2024-03-31", "europe", 0, 0, 0), ("2024-03-30", "europe", 0, 0, 0), ("2024-03-24", "europe", 1, 0, 1), ("2024-03-23", None, 0, 1, -1)],
    "weekly_summary": [("europe", 3, 2, 0, 24.0, 12.0)],
    "recent_funding_rounds": [(n, ROUND, "B", 12.0, "europe", ["Orbit"], "2024-03-31T09:00:00", "s1") for n in (1, 2)],
    "recent_opportunities": [(*OPENING, "europe", ["Orbit", "Oslo"], None, "2024-03-24T00:00:00", 7)],
    "gold_company_leads": [
        ("Orbit", "europe", 3, 2, 1, 0, "B", 12e6, "2024-03-31T09:00:00", ["aggressive_hiring", "fresh_funding", "fresh_funding", "regional_expansion"], 3),
        ("Oslo", "europe", 1, 0, 1, 0, None, None, "2024-03-24T00:00:00", ["aggressive_hiring", "regional_expansion"], 1),
    ],
    "detection_summary": [(4, 1, 2)],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("articles"))
    news(spark, ARTICLES).write.parquet(f"{folder}/raw_news_articles")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, base, name):
    found = [tuple(r) for r in getattr(queries, name)(spark, base).collect()]
    assert sorted(found, key=str) == sorted(EXPECTED[name], key=str)


def test_a_day_later_the_opening_is_no_longer_recent(spark, base):
    assert queries.recent_opportunities(spark, base, as_of="2024-04-01").collect() == []
    assert [r["total_articles"] for r in queries.weekly_summary(spark, base, as_of="2024-04-01").collect()] == [2]


def test_an_empty_table_is_no_error(spark, tmp_path):
    news(spark, []).write.parquet(f"{tmp_path}/raw_news_articles")
    for name in EXPECTED:
        rows = getattr(queries, name)(spark, str(tmp_path)).collect()
        assert [tuple(r) for r in rows] == ([(0, 0, 0)] if name == "detection_summary" else [])


def test_company_leads_are_hashed_and_spelled_after_the_ranking(spark, base):
    """No mention is sorted, and the ranking moves counters instead of lists of signals."""
    plan = queries.ranked_company_leads(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.index("all_signals") < plan.index("Sort [")
