"""scoutline: startup-news and job-market intelligence on Spark.

The package turns landed feed and job-board payloads into bronze tables, enriches
them into silver tables with native Spark expressions, and builds the gold marts,
lead lists and daily digest behind the dashboards.

Layout:
    functions/  Column -> Column rules (funding, topics, companies, signals, jobs)
    operators/  reusable DataFrame operators (one row per key, top-k, label counts)
    sources/    table schemas, readers, writers and payload parsers
    plans/      the jobs and queries, DataFrame -> DataFrame
    streaming/  Structured Streaming forms of ingestion and enrichment
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
