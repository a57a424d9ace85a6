"""Ranking job postings by how well their text matches a candidate's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.select import newest_first, one_per_key, sorted_rows
from ..sources.storage import written

PROFILE = "CTO or VP Engineering for cloud platforms, distributed systems and machine learning"


def words_in(text: Column) -> Column:
    """Runs of letters and digits outside HTML tags, lower-cased."""
    plain = F.regexp_replace(text, "<[^>]*>", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def profile_matches(raw: DataFrame, profile: str = PROFILE) -> DataFrame:
    """Postings that share telling words with ``profile``, by the cosine of their TF-IDF weights.

    A posting is a url with its latest text. Each text is cut into words once; words of all
    postings are weighed, so a word that few postings have tells more.
    """
    order = [newest_first(F.col("ingestion_timestamp")), F.col("title"), F.col("description"), F.col("company")]
    latest = one_per_key(raw.filter("url != ''").select("url", "title", "description", "company", "ingestion_timestamp"), ["url"], order)
    both = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    postings = written(latest.select("url", "title", "company", words_in(both).alias("words")), "posting-words")
    counts = postings.select("url", F.explode("words").alias("word")).groupBy("url", "word").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.groupBy("word").agg(F.log(F.lit(float(postings.count() or 1)) / F.count(F.lit(1))).alias("weight"))
    sought = raw.sparkSession.range(1).select(F.explode(words_in(F.lit(profile))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("sought")
    )
    # The profile's words, few as they are, take their weights and a common length of 1.
    known = sought.join(weights, "word").withColumn("part", F.col("sought") * F.col("weight"))
    known = known.select("word", (F.col("part") / F.nullif(F.sqrt(F.sum(F.col("part") * F.col("part")).over(Window.partitionBy())), F.lit(0.0))).alias("part"))
    weighed = counts.join(weights, "word").join(known, "word", "left").withColumn("own", F.col("n") * F.col("weight"))
    scores = weighed.groupBy("url").agg(
        F.sum(F.col("own") * F.col("part")).alias("shared"), F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length")
    ).filter("shared > 0").select("url", F.least(F.lit(1.0), F.col("shared") / F.col("length")).alias("match_score"))
    found = postings.select("url", "title", "company").join(scores, "url")
    return sorted_rows(found, [F.col("match_score").desc(), F.col("url")])
