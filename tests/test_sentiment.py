"""Tone and mood on made-up articles whose results are worked out by hand, and tone against a plain version."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from scoutline.plans import sentiment

from .test_deals import news

TITLES = {
    "Orbit raises $12 million": (1, 0, 1.0, "positive"),
    "Orbit is not profitable": (0, 1, -1.0, "negative"),
    "Lumen: no layoffs after record year": (2, 0, 1.0, "positive"),
    "Lumen wins award but warns of losses": (2, 2, 0.0, "neutral"),
    "Nova streicht Stellen": (0, 1, -1.0, "negative"),
    "Nova berhasil tumbuh": (2, 0, 1.0, "positive"),
    '<a href="https://x.example/growth">Nova</a> moves': (0, 0, 0.0, "neutral"),
    "Unwon reraised": (0, 0, 0.0, "neutral"),
    "": (0, 0, 0.0, "neutral"),
    None: (0, 0, 0.0, "neutral"),
}


def test_tone_of_single_titles(spark, tmp_path):
    news(spark, [{"title": t} for t in TITLES]).write.parquet(f"{tmp_path}/raw_news_articles")
    rows = sentiment.article_sentiment(spark, str(tmp_path)).collect()
    assert {r["title"]: (r["good_marks"], r["bad_marks"], r["score"], r["sentiment"]) for r in rows} == TITLES


def test_mood_counts_a_refetched_article_once(spark, tmp_path):
    row = lambda i, title, day, region="europe": {"article_id": i, "title": title, "ingestion_date": day, "region": region}
    news(spark, [
        row("1", "Orbit raises money", "2024-01-31"), row("1", "Orbit raises money", "2024-02-01"),
        row("2", "Orbit confirms layoffs", "2024-02-03"), row("3", "Orbit moves", "2024-02-04"), row("4", "Orbit wins", "2024-02-04", None),
    ]).write.parquet(f"{tmp_path}/raw_news_articles")
    found = {tuple(r)[1:] for r in sentiment.company_mood(spark, str(tmp_path)).withColumn("month", F.col("month").cast("string")).collect()}
    assert found == {("europe", "2024-01-01", 1, 1, 0, 100.0, None), ("europe", "2024-02-01", 2, 0, 1, -50.0, -150.0), (None, "2024-02-01", 1, 1, 0, 100.0, None)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tone_equals_a_plain_version(spark, data_dir, folder):
    raw = spark.read.parquet(f"{data_dir}/{folder}/raw_news_articles.parquet")
    for r in sentiment.label_tone(raw).select("title", "description", "content", "good_marks", "bad_marks").collect():
        words = re.sub("<[^>]*>", " ", " \n ".join(x for x in r[:3] if x is not None).lower())
        marks = []
        for sign, starts in ((1, sentiment.GOOD_NEWS), (-1, sentiment.BAD_NEWS)):
            for start in starts:
                longer = [w for w in starts if w != start and start.startswith(w)]
                for m in re.finditer(rf"\b{start}", words):
                    before = re.search(r"\b(\w+)\s+$", words[: m.start()])
                    if not longer:
                        marks.append(-sign if before and before[1] in sentiment.NEGATIONS else sign)
        assert (marks.count(1), marks.count(-1)) == (r["good_marks"], r["bad_marks"]), r["title"]
