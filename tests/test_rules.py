"""Rule cases worked out by hand from the rule definitions, including the kept quirks.

All headlines, companies, job titles and amounts below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scoutline.functions import markup, text
from scoutline.functions.numbers import one_decimal_text


def _one(spark, expr_builder, values, schema):
    df = spark.createDataFrame([tuple(v) for v in values], schema)
    return [r[0] for r in df.select(expr_builder(df).alias("out")).collect()]


ROUNDS = [
    ("Acme raises Series B+", "B"),
    ("a pre-seed round", "SEED"),
    ("pre-seed backers", "PRE-SEED"),
    ("IPO after series c", "C"),
    ("the series finale", "F"),
    ("Acme acquires Orbit", None),
    ("Acme acquired Orbit after its acquisition talks", "ACQUIRED"),
    ("", None),
]


def test_funding_round(spark):
    got = _one(spark, lambda d: text.funding_round(F.lower("t")), [(t,) for t, _ in ROUNDS], "t string")
    assert got == [r for _, r in ROUNDS]


AMOUNTS = [
    ("raises $2.5M", 2500000.0),
    ("$50M at a $2 billion valuation", 2e9),
    ("€30m for 5 million users", 3e7),
    ("$1,500 million", 5e8),
    ("a $5B valuation", None),
    ("5 Millionen Euro", None),
    ("5 mäuse", None),
    ("5 million", 5e6),
]


def test_funding_amount(spark):
    got = _one(spark, lambda d: text.funding_amount(F.lower("t")), [(t,) for t, _ in AMOUNTS], "t string")
    assert got == [a for _, a in AMOUNTS]


def test_article_categories(spark):
    cases = [
        (("Layoffs end hiring", None), ["layoffs"]),
        (("A look around", ""), ["funding"]),
        (("Acme buys Orbit", "and expands"), ["acquisition", "expansion"]),
        ((None, None), ["general"]),
        (("Careers page", "hiring now"), ["hiring"]),
    ]
    got = _one(spark, lambda d: text.article_categories(F.col("t"), F.col("d")), [c for c, _ in cases],
               "t string, d string")
    assert got == [e for _, e in cases]


def test_mentioned_companies(spark):
    cases = [
        ("Orbit Labs buys Acme, again", ["Orbit Labs", "Labs", "Acme,"]),
        ("The week at The Guild", ["The Guild", "Guild"]),
        ("Aa Bb Cc Dd Ee Ff", ["Aa Bb", "Bb Cc", "Cc Dd", "Dd Ee", "Ee Ff"]),
        ("X hires Über", ["Über"]),
        (None, []),
        ("", []),
        ("Acme Labs  hires Acme Labs", ["Acme Labs", "Labs"]),
        ("  Orbit  ", ["Orbit"]),
    ]
    got = _one(spark, lambda d: text.mentioned_companies(F.col("t")), [(c,) for c, _ in cases], "t string")
    assert got == [e for _, e in cases]


def test_opportunity_signals_and_score(spark):
    cases = [
        (("Sector adds capacity", None, None), ["regional_expansion", "leadership_change"], 9),
        (("Acme appoints new CTO", "", ""), ["leadership_change"], 5),
        (("Acme raises $50M Series B, plans to triple team", "", ""), ["fresh_funding"], 3),
        (("Acme raised money", "", "now hiring"), ["fresh_funding", "aggressive_hiring"], 5),
        (("Acme raises money", "", ""), [], 0),
    ]
    df = spark.createDataFrame([c for c, _, _ in cases], "t string, d string, c string")
    sig = text.opportunity_signals(F.col("t"), F.col("d"), F.col("c"))
    rows = df.select(sig.alias("s"), text.opportunity_score(sig).alias("score")).collect()
    assert [(r.s, r.score) for r in rows] == [(s, w) for _, s, w in cases]


def test_job_rules(spark):
    families = [
        (("CTO", "machine learning"), ["executive_tech", "ai_ml"]),
        (("Analyst", "reports to the CTO"), ["other"]),
        (("VP of Engineering", None), ["other"]),
        (("", "presales"), []),
        ((None, "presales"), []),
    ]
    got = _one(spark, lambda d: text.job_categories(F.col("t"), F.col("d")), [c for c, _ in families],
               "t string, d string")
    assert got == [e for _, e in families]
    levels = [("Director of Engineering", "c_level"), ("Head of AI", "director"),
              ("Senior Staff Engineer", "principal"), ("Analyst", "mid_level"), (None, "unknown"), ("", "unknown"),
              (" ", "mid_level"), ("V.P. Sales", "vp")]
    got = _one(spark, lambda d: text.seniority_level(F.col("t")), [(t,) for t, _ in levels], "t string")
    assert got == [e for _, e in levels]
    places = [("Berlin (Remote)", "remote"), ("Lausanne", "us"), ("Zürich", "other"), ("", "unknown"),
              (None, "unknown"), ("Kuala Lumpur", "sea")]
    got = _one(spark, lambda d: text.job_region(F.col("t")), [(t,) for t, _ in places], "t string")
    assert got == [e for _, e in places]


def test_salary_range(spark):
    cases = [
        (("pay $120K - $150K a year", None), "$120K - $150K"),
        ((None, "80k-95k €"), "80k-95k €"),
        (("up to $150k", None), None),
        (("CHF 200,000 - 240,000", None), None),
        (("Package £90,000-£110,000.", None), "£90,000-£110,000"),
    ]
    got = _one(spark, lambda d: text.salary_range(F.col("d"), F.col("s")), [c for c, _ in cases],
               "d string, s string")
    assert got == [e for _, e in cases]


def test_relevance_score_range(spark):
    df = spark.createDataFrame(
        [("c_level", "europe", ["a", "b"]), ("unknown", "other", []), ("mid_level", "us", ["other"])],
        "l string, r string, c array<string>",
    )
    got = [r[0] for r in df.select(text.relevance_score(F.col("l"), F.col("r"), F.col("c"))).collect()]
    assert got == [115, 20, 20]


def test_one_decimal_text_matches_exact_binary_rounding(spark):
    rng = random.Random(7)
    values = [0.05, 0.15, 0.25, 0.35, 0.45, 2.55, 1.05, 120.0, 1234567.85, 3.75, 1e-7, 0.0]
    values += [round(rng.uniform(0, 5000), rng.choice([1, 2, 3])) for _ in range(300)]
    values += [rng.randint(1, 9999) / 100 for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    rows = df.select("m", one_decimal_text(F.col("m")).alias("t")).collect()
    assert [r.t for r in rows] == [f"{r.m:.1f}" for r in rows]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Mon, 26 Feb 2024 19:58:42 GMT", "2024-02-26T19:58:42"),
        ("Mon, 26 Feb 2024 09:50:02 EST", "2024-02-26T14:50:02"),
        ("Mon, 05 Feb 2024 12:15:10 +0800", "2024-02-05T04:15:10"),
        ("5 Feb 24 12:15:10 +0000", "2024-02-05T12:15:10"),
        ("2024-01-27T04:35:46+01:00", "2024-01-27T03:35:46"),
        ("2024-01-28T10:45:59Z", "2024-01-28T10:45:59"),
        ("Tue, 09 Jul 2024 10:00:00 PDT", "2024-07-09T17:00:00"),
        ("not a date", None),
        (None, None),
    ],
)
def test_feed_timestamp(spark, raw, expected):
    got = _one(spark, lambda d: markup.feed_timestamp(F.col("t")), [(raw,)], "t string")
    assert got == [expected]


def test_html_to_text(spark):
    html = "<p>A &amp; B<!-- note --><script>x()</script> &nbsp;caf&#233;</p>\n"
    got = _one(spark, lambda d: markup.html_to_text(F.col("h")), [(html,)], "h string")
    assert got == ["A & B  café"]


def test_url_helpers(spark):
    df = spark.createDataFrame([("https://a.example/x?y=1",), (None,)], "u string")
    rows = df.select(text.strip_query(F.col("u")).alias("s"), text.url_id(F.col("u")).alias("h")).collect()
    assert rows[0].s == "https://a.example/x"
    assert rows[1].h == "d41d8cd98f00b204e9800998ecf8427e"


def test_named_column_rules_match_column_rules(spark, data_dir):
    """The one-expression forms used by the silver jobs agree with the Column forms."""
    from scoutline.sources.tables import read_table

    news = read_table(spark, f"{data_dir}/odd", "raw_news_articles").select("title", "description", "content")
    lowered = news.select(
        "title",
        text.joined_lower(F.col("title"), F.col("description")).alias("td"),
        text.joined_lower(F.col("title"), F.col("description"), F.col("content")).alias("tdc"),
        text.article_text(F.col("title"), F.col("description"), F.col("content")).alias("full"),
        text.words_of(F.col("title")).alias("words"),
    )
    differ = lowered.filter(
        ~text.topics_of("td").eqNullSafe(text.topics_of(F.col("td")))
        | ~text.signals_of("tdc").eqNullSafe(text.signals_of(F.col("tdc")))
        | ~text.funding_round_of("full").eqNullSafe(text.funding_round(F.col("full")))
        | ~text.funding_amount_of("full").eqNullSafe(text.funding_amount(F.col("full")))
        | ~text.companies_of("words").eqNullSafe(text.mentioned_companies(F.col("title")))
    )
    assert differ.count() == 0
    job = read_table(spark, f"{data_dir}/odd", "raw_job_postings")
    named = job.select(*text.job_rules("title", "description", "location", "salary"))
    columns = job.select(
        text.job_categories(F.col("title"), F.col("description")).alias("job_categories"),
        text.seniority_level(F.col("title")).alias("seniority_level"),
        text.job_region(F.col("location")).alias("region"),
        text.salary_range(F.col("description"), F.col("salary")).alias("salary_range"),
    )
    assert named.exceptAll(columns).count() == 0 and columns.exceptAll(named).count() == 0


def test_salary_amounts(spark):
    from scoutline.plans.jobs import salary_amount

    tokens = ["120k", "150K", "90,000", "95", "1,5"]
    got = _one(spark, lambda d: salary_amount(F.col("t")), [(t,) for t in tokens], "t string")
    assert got == [120000, 150000, 90000, 95, 1]
