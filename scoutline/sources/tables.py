"""Table schemas, readers and writers.

Bronze tables have fixed schemas; silver and gold schemas derive from their plans.
Tables are Parquet folders (or single Parquet files) under a base path; the base
path is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()

RAW_NEWS_SCHEMA = StructType(
    [
        StructField("article_id", _S),
        StructField("source", _S),
        StructField("title", _S),
        StructField("description", _S),
        StructField("content", _S),
        StructField("url", _S),
        StructField("author", _S),
        StructField("published_date", _S),
        StructField("categories", ArrayType(_S)),
        StructField("region", _S),
        StructField("country_codes", ArrayType(_S)),
        StructField("ingestion_timestamp", _S),
        StructField("ingestion_date", _S),
    ]
)
RAW_NEWS_COLUMNS = RAW_NEWS_SCHEMA.fieldNames()
RAW_NEWS_REQUIRED = ["article_id", "source", "ingestion_timestamp", "ingestion_date"]

RAW_JOBS_COLUMNS = [
    "job_id", "source", "title", "company", "location", "description", "url", "posted_date",
    "search_title", "search_location", "salary", "job_type", "ingestion_timestamp", "ingestion_date",
]
RAW_JOBS_SCHEMA = StructType([StructField(c, _S) for c in RAW_JOBS_COLUMNS])
RAW_JOBS_REQUIRED = ["job_id", "source", "ingestion_timestamp", "ingestion_date"]

REJECTS_SCHEMA = StructType([
    StructField("payload_id", LongType()), StructField("entry_pos", IntegerType()),
    *[StructField(c, _S) for c in ("kind", "reason", "source", "ingestion_date")],
])

FEED_SCHEMA = StructType(
    [
        StructField("url", _S),
        StructField("name", _S),
        StructField("category", _S),
        StructField("region", _S),
        StructField("countries", ArrayType(_S)),
        StructField("requires_user_agent", BooleanType()),
    ]
)
FEED_REGISTRY_SCHEMA = StructType(
    [
        StructField("group_pos", LongType()),
        StructField("group_name", _S),
        StructField("enabled", BooleanType()),
        StructField("feeds", ArrayType(FEED_SCHEMA)),
    ]
)
JOB_SEARCHES_SCHEMA = StructType(
    [
        StructField("search_pos", LongType()),
        StructField("title", _S),
        StructField("locations", ArrayType(_S)),
    ]
)
PAYLOADS_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("feed_url", _S),
        StructField("source", _S),
        StructField("search_title", _S),
        StructField("search_location", _S),
        StructField("fetched_at", TimestampType()),
        StructField("body", _S),
    ]
)

SCHEMAS = {
    "raw_news_articles": RAW_NEWS_SCHEMA,
    "raw_job_postings": RAW_JOBS_SCHEMA,
    "feed_registry": FEED_REGISTRY_SCHEMA,
    "job_searches": JOB_SEARCHES_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
}


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of a table under ``base``: ``name.parquet`` (file or folder) if present, else ``name``.

    Existence is checked through the Hadoop file system of the path, so local folders,
    HDFS and object stores resolve the same way.
    """
    root = base.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    for path in (candidate, f"{root}/{name}"):
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            return path
    return candidate


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table by name; bronze and input tables get their fixed schema, others their own."""
    path = table_path(spark, base, name)
    schema = SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def conform(df: DataFrame, schema: StructType, required: list[str]) -> DataFrame:
    """Apply a fixed schema: exact columns and types; rows missing a required field raise at write time."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.when(c.isNotNull(), c).otherwise(
                F.raise_error(F.lit(f"bronze column {field.name} must not be NULL"))
            )
        cols.append(c.alias(field.name))
    return df.select(*cols)


def for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition, letting adaptive execution size the tasks.

    The rebalance hint clusters rows of one partition value together, so each writes
    few files, while adaptive execution splits a value that holds a large share of the
    rows (a hot source on a busy day) over several tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_by)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows to a partitioned Parquet table."""
    for_partitioned_write(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace a whole partitioned table and its schema."""
    for_partitioned_write(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by the writers above; partition columns keep their written string form."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def ensure_table(spark: SparkSession, name: str, schema: StructType, path: str,
                 partition_by: list[str] | None = None) -> None:
    """Create a catalog table ``name`` over Parquet files at ``path`` unless it exists.

    ``name`` may carry a namespace (``news.raw_news_articles``); the namespace is created
    too. Existing tables are left as they are.
    """
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioned} LOCATION '{path}'"
    )
