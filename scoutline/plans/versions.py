"""The history of article texts, kept as a stored table that takes in new and late rows.

The table has a row for every time that an article was seen, and its text only where that
changed. A row that arrives late can therefore split a version, and the history still equals
one built from all rows at once. A run writes the articles that it changes as one batch; of an
article's rows, those of its latest committed batch are in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources import storage
from ..sources.batches import Batches
from ..sources.tables import read_table
from .articles import use_utc

TABLE = "article_versions"
TEXT = ["title", "description", "content"]
SCHEMA = StructType([
    StructField("article_id", StringType()), StructField("ingestion_timestamp", StringType()),
    StructField("text", StructType([StructField(c, StringType()) for c in TEXT])),
])


def _in_time() -> WindowSpec:
    return Window.partitionBy("article_id").orderBy("ingestion_timestamp")


def texts_seen(raw: DataFrame) -> DataFrame:
    """Each article's text at each time of ingestion; articles without a url are left out."""
    return raw.filter("url != ''").select("article_id", "ingestion_timestamp", F.struct(*TEXT).alias("text"))


def changes(seen: DataFrame) -> DataFrame:
    """One row per article and time, with the text only where it differs from the one before.

    Of several texts at the same time, the smallest counts.
    """
    chosen = seen.groupBy("article_id", "ingestion_timestamp").agg(F.min("text").alias("text"))
    same = F.col("text").eqNullSafe(F.lag("text").over(_in_time()))
    return chosen.select("article_id", "ingestion_timestamp", F.when(~same, F.col("text")).alias("text"))


def stored_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored rows in use."""
    log = Batches(spark, warehouse, TABLE)
    root, ids = f"{log.warehouse}/{TABLE}", log.committed()
    if not ids:
        return spark.createDataFrame([], SCHEMA)
    schema = StructType([*SCHEMA.fields, StructField("batch_id", StringType())])
    rows = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/batch_id={b}" for b in ids])
    if len(ids) > 1:
        latest = rows.groupBy("article_id").agg(F.max("batch_id").alias("batch_id"))
        rows = rows.join(latest, ["article_id", "batch_id"])
    return rows.select(*SCHEMA.fieldNames())


def take_in(raw: DataFrame, warehouse: str) -> str | None:
    """Merge bronze rows into the stored history; return the batch, or None if they tell nothing new."""
    spark = raw.sparkSession
    log = Batches(spark, warehouse, TABLE)
    known = stored_changes(spark, warehouse).withColumn("text", F.last("text", True).over(_in_time()))
    seen, old = texts_seen(raw), known.toDF("_id", "_time", "_text")
    told = (F.col("article_id") == F.col("_id")) & (F.col("ingestion_timestamp") == F.col("_time")) & (F.col("_text") <= F.col("text"))
    new = storage.written(seen.join(old, told, "left_anti"), "new-texts", f"{log.warehouse}/_staging")
    if not new.limit(1).count():
        return None
    batch = log.new_id()
    log.write(batch, TABLE, changes(known.join(new.select("article_id").distinct(), "article_id", "left_semi").unionByName(new)))
    log.commit(batch)
    return batch


def versions(stored: DataFrame) -> DataFrame:
    """One row per version of each article's text, with the time from which and up to which it held."""
    until = F.lead("ingestion_timestamp").over(_in_time())
    return stored.filter("text IS NOT NULL").select(
        "article_id", F.row_number().over(_in_time()).cast("int").alias("version"), "text.*",
        F.col("ingestion_timestamp").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def article_versions(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Take the bronze articles into the stored history of texts and return all versions."""
    use_utc(spark)
    wh = warehouse or storage.new_folder(spark, "article-versions")
    take_in(read_table(spark, base, "raw_news_articles"), wh)
    return versions(stored_changes(spark, wh))
