"""The tone of news: a label per article, and the mood around each company and region over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import round_half_up
from ..functions.text import companies_of, words_of
from .articles import load_news

# Beginnings of words that report good business news, in English, German and Indonesian.
GOOD_NEWS = [
    "raises", "raised", "secures", "secured", "wins", "won", "award", "record", "growth", "grew", "surge", "soar",
    "profitable", "profit", "success", "expands", "expansion", "doubles", "doubled", "launch", "partnership", "hiring",
    "wächst", "gewinn", "erfolg", "expandiert", "übertrifft",
    "tumbuh", "untung", "berhasil", "memperluas",
]
# Beginnings of words that report bad business news, in the same languages.
BAD_NEWS = [
    "layoff", "laid off", "lays off", "job cuts", "downsizing", "restructuring", "bankrupt", "insolven", "lawsuit", "fraud",
    "breach", "decline in", "declines", "losses", "loss", "plunge", "slump", "shuts down", "shutdown", "fails", "failed", "warns",
    "entlass", "streicht", "stellenabbau", "pleite", "verlust",
    "phk", "rugi", "bangkrut", "gagal",
]
# Words that turn the next one into its opposite.
NEGATIONS = ["not", "no", "never", "without", "nicht", "kein", "keine", "ohne", "tidak", "tanpa"]

_GOOD, _BAD, _NOT = ("(?:" + "|".join(w) + ")" for w in (GOOD_NEWS, BAD_NEWS, NEGATIONS))
_HIT = rf"(?U)(?:\b{_NOT}\s+)?\b(?:{_GOOD}|{_BAD})"


def tone_marks(text: Column) -> Column:
    """One entry per telling word of ``text``: 1 for good news, -1 for bad, turned round after a negation."""
    plain = F.regexp_replace(F.lower(text), r"<[^>]*>", " ")
    return F.transform(
        F.regexp_extract_all(plain, F.lit(_HIT), F.lit(0)),
        lambda hit: F.when(hit.rlike(rf"(?U)^(?:{_NOT}\s+)?{_GOOD}$"), 1).otherwise(-1) * F.when(hit.rlike(rf"(?U)^{_NOT}\s"), -1).otherwise(1),
    )


def tone_of(score: Column) -> Column:
    """'positive' above 0, 'negative' below, else 'neutral'."""
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def label_tone(articles: DataFrame) -> DataFrame:
    """Every article with its good and bad marks, a score from -1 to 1 and the label.

    Reads title, description and content, without markup. The score is the difference of the marks
    over their sum; an article without marks, or without any text, scores 0 and is neutral.
    """
    text = F.concat_ws(" \n ", "title", "description", "content")
    marked = articles.select("*", F.inline(F.array(F.struct(tone_marks(text).alias("_marks")))))
    good, bad = (F.size(F.filter("_marks", test)).alias(name) for name, test in (
        ("good_marks", lambda m: m > 0), ("bad_marks", lambda m: m < 0)))
    score = F.coalesce(F.try_divide(F.col("good_marks") - F.col("bad_marks"), F.col("good_marks") + F.col("bad_marks")), F.lit(0.0))
    return marked.select(*articles.columns, good, bad).withColumn("score", score).withColumn("sentiment", tone_of(F.col("score")))


def company_mood_of(articles: DataFrame) -> DataFrame:
    """Per company, region and month: articles of each tone, their balance, and its change.

    ``articles`` need ``mentioned_companies`` and ``score``. An article fetched several times counts
    once, in the month of its first fetch, with its mean score. ``mood`` is the share of positive
    articles less that of negative ones, in percent; ``change`` compares the previous month with news.
    """
    once = articles.select(
        F.explode("mentioned_companies").alias("company"), "region", "article_id", "score",
        F.trunc(F.to_date("ingestion_date"), "month").alias("month"),
    ).groupBy("company", "region", "article_id").agg(F.min("month").alias("month"), F.avg("score").alias("score"))
    tones = once.groupBy("company", "region", "month").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(F.col("score") > 0).alias("positive"), F.count_if(F.col("score") < 0).alias("negative")
    )
    mood = round_half_up(F.lit(100.0) * (F.col("positive") - F.col("negative")) / F.col("articles"), 1)
    before = F.lag("mood").over(Window.partitionBy("company", "region").orderBy("month"))
    return tones.withColumn("mood", mood).withColumn("change", round_half_up(F.col("mood") - before, 1))


def article_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """The tone of every article row, repeats kept."""
    return label_tone(load_news(spark, base)).select(
        "article_id", "ingestion_timestamp", "source", "region", "title", "good_marks", "bad_marks", "score", "sentiment"
    )


def company_mood(spark: SparkSession, base: str) -> DataFrame:
    """The mood around each company and region, month by month."""
    named = label_tone(load_news(spark, base)).withColumn("_words", words_of(F.col("title")))
    return company_mood_of(named.withColumn("mentioned_companies", companies_of("_words")))
