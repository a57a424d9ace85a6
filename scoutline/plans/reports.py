"""Counts, one-row summaries and data-quality reports.

Multi-dimension counts use grouping sets: one scan, one shuffle, with partial
aggregation per grouping, instead of one job per dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.select import newest_first, one_per_key
from ..sources.tables import RAW_NEWS_COLUMNS

ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _dimension_counts(df: DataFrame, dims: dict[str, F.Column]) -> DataFrame:
    """Row counts per value of each named dimension, one grouping set each, plus the total."""
    cols = list(dims)
    keyed = df.select(*[expr.alias(name) for name, expr in dims.items()])
    sets = [[]] + [[c] for c in cols]
    grouped = keyed.groupingSets(sets, *cols).agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid")
    )
    n = len(cols)
    dim = F.when(F.col("_gid") == (1 << n) - 1, F.lit("all"))
    value = F.when(F.col("_gid") == (1 << n) - 1, F.lit("all"))
    for i, c in enumerate(cols):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        dim = dim.when(F.col("_gid") == gid, F.lit(c))
        value = value.when(F.col("_gid") == gid, F.col(c))
    return grouped.select(dim.alias("dimension"), value.alias("value"), "row_count")


def news_counts_by(raw: DataFrame) -> DataFrame:
    """Bronze article counts: overall and by source, region, source/region and ingestion date."""
    dims = {
        "source": F.col("source"),
        "region": F.col("region"),
        "source_region": F.concat(F.col("source"), F.lit("/"), F.coalesce(F.col("region"), F.lit(""))),
        "ingestion_date": F.col("ingestion_date"),
    }
    return _dimension_counts(raw, dims)


def job_counts_by(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw job counts by board and searched title; silver counts by region and seniority; both totals."""
    raw_counts = _dimension_counts(raw, {"source": F.col("source"), "search_title": F.col("search_title")})
    silver_counts = _dimension_counts(silver, {"region": F.col("region"), "seniority_level": F.col("seniority_level")})
    return _rename_total(raw_counts, "all_raw").unionByName(_rename_total(silver_counts, "all_silver"))


def _rename_total(counts: DataFrame, total: str) -> DataFrame:
    return counts.withColumn(
        "dimension", F.when(F.col("dimension") == "all", F.lit(total)).otherwise(F.col("dimension"))
    )


def silver_quality_summary(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Input and output row counts of the silver build, with its flag counts."""
    bronze = raw.agg(F.count(F.lit(1)).alias("bronze_rows"))
    out = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if("has_funding").alias("funding_rows"),
        F.count_if("has_acquisition").alias("acquisition_rows"),
        F.count_if("is_layoff").alias("layoff_rows"),
        F.count_if("is_hiring").alias("hiring_rows"),
    )
    return bronze.crossJoin(out)


def job_date_range(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingestion_date").alias("earliest_date"),
        F.max("ingestion_date").alias("latest_date"),
    )


def job_dedup_summary(raw: DataFrame, silver: DataFrame) -> DataFrame:
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = silver.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.sort_array(F.collect_set("seniority_level")).alias("seniority_levels"),
    )
    return before.crossJoin(after).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "regions", "seniority_levels",
    )


def detection_summary(scored: DataFrame, opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    a = scored.agg(F.count(F.lit(1)).alias("articles_analyzed"))
    h = opportunities.agg(F.count(F.lit(1)).alias("high_priority"))
    c = leads.agg(F.count(F.lit(1)).alias("company_leads"))
    return a.crossJoin(h).crossJoin(c)


def label_frequencies(silver: DataFrame, scored: DataFrame, silver_jobs: DataFrame) -> DataFrame:
    """How often each article topic, opportunity signal and job role family occurs."""
    parts = [
        ("article_category", silver, "article_categories"),
        ("opportunity_signal", scored, "opportunity_signals"),
        ("job_category", silver_jobs, "job_categories"),
    ]
    out = None
    for kind, df, col in parts:
        counted = df.select(F.explode(col).alias("label")).groupBy("label").agg(
            F.count(F.lit(1)).alias("frequency")
        ).select(F.lit(kind).alias("kind"), "label", "frequency")
        out = counted if out is None else out.unionByName(counted)
    return out


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Duplicates, dates, urls and regions of the bronze article table, in one row."""
    published = F.col("published_date")
    pub_ok = published.rlike(ISO_SECONDS) & F.try_to_timestamp(published, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    pub_ts = F.try_to_timestamp(published, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    ing_ts = F.try_to_timestamp(F.col("ingestion_timestamp"))
    url = F.col("url")
    region_ok = F.col("region").isin("global", "europe", "sea")
    stats = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("article_id").alias("distinct_ids"),
        F.count_if(published.isNull()).alias("null_published"),
        F.count_if(published.isNotNull() & ~pub_ok).alias("bad_published"),
        F.count_if(pub_ok & ing_ts.isNotNull() & (pub_ts > ing_ts)).alias("future_published"),
        F.count_if(url.isNull() | ~(url.startswith("http://") | url.startswith("https://"))).alias("bad_url"),
        F.count_if(F.coalesce(~region_ok, F.lit(True))).alias("bad_region"),
    )
    distinct_rows = raw.select(row_digest(RAW_NEWS_COLUMNS).alias("_d")).distinct().agg(
        F.count(F.lit(1)).alias("_distinct_rows")
    )
    return stats.crossJoin(distinct_rows).select(
        "total_rows", "distinct_ids", (F.col("total_rows") - F.col("distinct_ids")).alias("repeated_id_rows"),
        (F.col("total_rows") - F.col("_distinct_rows")).alias("exact_repeat_rows"),
        "null_published", "bad_published", "future_published", "bad_url", "bad_region",
    )


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of a row's JSON form (NULL fields omitted, names kept), so distinct rows differ.

    Counting distinct digests shuffles 32 bytes per row instead of the whole row with
    its article text; two different rows share a digest with negligible probability.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def dedup_news(raw: DataFrame) -> DataFrame:
    """One bronze row per article id: the most recently ingested; ties to the smallest source, then title."""
    order = [newest_first(F.col("ingestion_timestamp")), F.col("source"), F.col("title")]
    return one_per_key(raw.select(*RAW_NEWS_COLUMNS), ["article_id"], order)


def approx_company_reach(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct companies per feed region and month (HyperLogLog++, ``rsd`` relative error)."""
    rows = silver.select(
        "region", F.substring("ingestion_date", 1, 7).alias("month"),
        F.explode_outer("mentioned_companies").alias("company"),
    )
    return rows.groupBy("region", "month").agg(F.approx_count_distinct("company", rsd).alias("approx_companies"))
