"""Structured Streaming forms of ingestion, first-seen articles and daily activity.

Each job keeps its progress in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended. News ingestion appends to the batches that scheduled runs
append to, under the same ledger. Other sinks are ``foreachBatch`` writers that put each
micro-batch into its own ``batch_id=<n>`` folder with overwrite: a batch that runs
again after a failure replaces its own output instead of adding to it, which makes
the at-least-once batch execution exactly-once in the stored result.

No watermark drops anything: first-seen and daily-activity state keep every key, so
rows that arrive late or out of order still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.select import one_per_key
from ..plans.articles import EPOCH, as_of_of, silver_articles, use_utc
from ..plans.deals import high_value_alerts
from ..plans.runs import NEWS, ingest_news
from ..sources import storage
from ..sources.batches import Batches
from ..sources.tables import PAYLOADS_SCHEMA, RAW_NEWS_COLUMNS, RAW_NEWS_SCHEMA, read_table, table_path

DAILY_KEYS = ["ingestion_date", "region", "source"]


def _stream_path(spark: SparkSession, base: str, name: str) -> str:
    """The table's path as a glob that matches it alone, as a file stream wants a folder or a glob."""
    folder, _, last = table_path(spark, base, name).rpartition("/")
    return f"{folder}/[{last[0]}]{last[1:]}"


def _landed_files(spark: SparkSession, schema, most: int | None):
    """A file-stream reader that takes at most ``most`` files a micro-batch, or all that have landed."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", most) if most else reader


def _batch_writer(root: str, partition_by: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{root}/batch_id={batch_id}")

    return write


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_news_ingest(spark: SparkSession, base: str, warehouse: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest news payloads as they land; the final table equals the batch ingest's rows."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "stream-ingest")
    registry = read_table(spark, base, "feed_registry")
    payloads = (
        _landed_files(spark, PAYLOADS_SCHEMA, max_files_per_trigger).parquet(_stream_path(spark, base, "payloads"))
    )

    def write(batch: DataFrame, _: int) -> None:
        # The ledger knows the payloads of a micro-batch that runs again, so they are not appended twice.
        ingest_news(batch.sparkSession, batch, registry, wh)

    _run(payloads.writeStream.foreachBatch(write), f"{wh}/_checkpoints/news-ingest")
    return Batches(spark, wh, NEWS).read(NEWS, RAW_NEWS_SCHEMA)


def _latest_per_key(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the newest micro-batch that updated it."""
    return one_per_key(stored, keys, [-F.col("batch_id")]).drop("batch_id")


def stream_first_seen_articles(spark: SparkSession, base: str, warehouse: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each article once, as first seen: the smallest ingestion time, then source, then title."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "stream-first-seen")
    raw = _landed_files(spark, RAW_NEWS_SCHEMA, max_files_per_trigger).parquet(
        _stream_path(spark, base, "raw_news_articles")
    )
    packed = F.struct("ingestion_timestamp", "source", "title", F.struct(*RAW_NEWS_COLUMNS).alias("row"))
    first = raw.groupBy("article_id").agg(F.min(packed).alias("first")).select(
        *[F.col(f"first.row.{c}").alias(c) for c in RAW_NEWS_COLUMNS]
    )
    _run(first.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{wh}/first_seen")),
         f"{wh}/_checkpoints/first-seen")
    stored = spark.read.option("basePath", f"{wh}/first_seen").parquet(f"{wh}/first_seen")
    return _latest_per_key(stored, ["article_id"]).select(*RAW_NEWS_COLUMNS)


def stream_daily_activity(spark: SparkSession, base: str, warehouse: str | None = None, as_of=None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily activity counts per ingestion day, region and source, kept current as rows stream in."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "stream-daily")
    day: dt.date = as_of_of(spark, base, as_of)
    raw = _landed_files(spark, RAW_NEWS_SCHEMA, max_files_per_trigger).parquet(
        _stream_path(spark, base, "raw_news_articles")
    )
    silver = silver_articles(raw, day)
    daily = silver.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if("has_funding").alias("funding_articles"),
        F.count_if("has_acquisition").alias("acquisition_articles"),
        F.count_if("is_layoff").alias("layoff_articles"),
        F.count_if("is_hiring").alias("hiring_articles"),
        F.sum("funding_amount_usd").alias("total_funding_usd"),
        F.collect_set("funding_round").alias("funding_rounds_seen"),
    )
    _run(daily.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{wh}/daily")),
         f"{wh}/_checkpoints/daily")
    stored = spark.read.option("basePath", f"{wh}/daily").parquet(f"{wh}/daily")
    latest = _latest_per_key(stored, DAILY_KEYS)
    return latest.select(
        *DAILY_KEYS, "total_articles", "funding_articles", "acquisition_articles", "layoff_articles",
        "hiring_articles", "total_funding_usd", F.sort_array("funding_rounds_seen").alias("funding_rounds_seen"),
    )


def stream_deal_alerts(spark: SparkSession, base: str, warehouse: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise one alert for each article on funding of ten million dollars or more, as news arrives.

    The state keeps the ids that had their alert, without a time limit, so a refetch, an edit or
    a backfilled row raises no second one, and an article whose first version says less is
    alerted when a later one qualifies.
    """
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "stream-alerts")
    raw = _landed_files(spark, RAW_NEWS_SCHEMA, max_files_per_trigger).parquet(
        _stream_path(spark, base, "raw_news_articles")
    )
    alerts = high_value_alerts(silver_articles(raw, EPOCH)).dropDuplicates(["article_id"])
    _run(alerts.writeStream.outputMode("append").foreachBatch(_batch_writer(f"{wh}/deal_alerts")),
         f"{wh}/_checkpoints/deal-alerts")
    return storage.read_if_present(spark, f"{wh}/deal_alerts", alerts.schema).select(*alerts.columns)
