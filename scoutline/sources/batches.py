"""Tables that grow by committed batches.

A batch may hold rows of several tables, each in a folder of its own
(``<table>/batch_id=<id>/...``), written with overwrite. It counts once its entry in the
ledger is written, so a run that stops earlier leaves nothing that readers see. An entry
names the payloads that the batch loaded, and the ingestion days that it replaces: rows of
those days in earlier batches go out of use in the same step. Ids begin with a rising number,
which is the order of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from . import storage
from .tables import overwrite_partitioned

#: ``entries`` is how many first entries of a payload are loaded, NULL if all are.
#: Rows with a ``day`` name a replaced ingestion day and no payload.
LEDGER_SCHEMA = StructType([
    StructField("payload_id", LongType()), StructField("entries", LongType()), StructField("day", StringType()),
])


FILE_FIELDS = [StructField("file_path", StringType()), StructField("file_size", LongType())]


class Batches:
    """The committed batches that one ledger lists."""

    def __init__(self, spark: SparkSession, warehouse: str, ledger: str):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.ledger = f"{self.warehouse}/_ledger/{ledger}"

    def committed(self) -> list[str]:
        """Ids of all committed batches, oldest first."""
        names = storage.list_children(self.spark, self.ledger)
        ids = [n.split("=", 1)[1] for n in names if n.startswith("batch_id=")]
        return [b for b in ids if storage.committed(self.spark, f"{self.ledger}/batch_id={b}")]

    def new_id(self) -> str:
        """An id that sorts after all committed ones."""
        ids = self.committed()
        return f"{int(ids[-1].split('-')[0]) + 1 if ids else 0:08d}-{uuid.uuid4().hex[:12]}"

    def write(self, batch: str, table: str, rows: DataFrame, partition_by: list[str] | None = None,
              arranged: bool = False) -> None:
        """Write a batch's rows of one table; they count once the batch is committed.

        Rows that are ``arranged`` already are written by the tasks that hold them.
        """
        path = f"{self.warehouse}/{table}/batch_id={batch}"
        if arranged:
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        elif partition_by:
            overwrite_partitioned(rows, path, partition_by)
        else:
            rows.write.mode("overwrite").parquet(path)

    def commit(self, batch: str, payloads: DataFrame | None = None, replaced: Iterable[str] = ()) -> None:
        """Put a batch into use, with the ``payload_id`` and ``entries`` it loaded and the days it replaces."""
        entry = self.spark.createDataFrame([(None, None, day) for day in replaced], LEDGER_SCHEMA)
        if payloads is not None:
            entry = entry.unionByName(payloads.select(
                F.col("payload_id").cast("long"), F.col("entries").cast("long"), F.lit(None).cast("string").alias("day")
            ))
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.ledger}/batch_id={batch}")

    def entries(self) -> DataFrame:
        """All ledger rows, with their ``batch_id``."""
        schema = StructType([*LEDGER_SCHEMA.fields, StructField("batch_id", StringType())])
        paths = [f"{self.ledger}/batch_id={b}" for b in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.ledger).parquet(*paths)

    def payloads(self) -> DataFrame:
        """Payloads loaded so far: ``payload_id`` and ``entries``."""
        return self.entries().filter("payload_id IS NOT NULL").select("payload_id", "entries")

    def read(self, table: str, schema: StructType, batch: str | None = None, files: bool = False) -> DataFrame:
        """Rows of a table in use, or those that one batch added; with ``files``, also each row's file and its size."""
        root = f"{self.warehouse}/{table}"
        ids = [batch] if batch else self.committed()
        paths = [p for b in ids if storage.exists(self.spark, p := f"{root}/batch_id={b}")]
        if not paths:
            return self.spark.createDataFrame([], StructType([*schema.fields, *(FILE_FIELDS if files else [])]))
        stored = StructType([*schema.fields, StructField("batch_id", StringType())])
        rows = self.spark.read.schema(stored).option("basePath", root).parquet(*paths)
        if not batch:
            last = self.entries().filter("day IS NOT NULL").groupBy("day").agg(F.max("batch_id").alias("batch_id"))
            days: dict[str, list[str]] = {}
            for day, by in last.collect():  # one row per replaced day
                days.setdefault(by, []).append(day)
            for by, replaced in days.items():
                rows = rows.filter(~(F.col("ingestion_date").isin(*replaced) & (F.col("batch_id") < by)))
        return rows.select(*schema.fieldNames(), *(["_metadata.file_path", "_metadata.file_size"] if files else []))

    def compact(self, table: str, schema: StructType, partition_by: list[str], target: int) -> DataFrame:
        """Merge the small files of a table partitioned by ``partition_by``, which names ``ingestion_date``.

        Days with a partition that has more files than its size calls for are written again as one
        batch that replaces them. It is committed only if every partition has as many rows as before.
        ``target`` is the size of a file in bytes. Returns ``row_count, files_before, files_after``
        per partition.
        """
        def by_partition(rows: DataFrame) -> DataFrame:
            per_file = rows.groupBy(*partition_by, "file_path", "file_size").agg(F.count(F.lit(1)).alias("n"))
            return per_file.groupBy(*partition_by).agg(
                F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("size")
            )

        before = storage.written(by_partition(self.read(table, schema, files=True)), "compaction", self.warehouse + "/_staging").withColumn(
            "wanted", F.least("files", F.greatest(F.lit(1), F.ceil(F.col("size") / target)))
        )
        days = [r[0] for r in before.filter("files > wanted").select("ingestion_date").distinct().collect()]
        if days:
            batch = self.new_id()
            rows = self.read(table, schema).filter(F.col("ingestion_date").isin(days)).join(before.select(*partition_by, "wanted"), partition_by)
            part = F.pmod(F.xxhash64(*schema.fieldNames()), "wanted")
            self.write(batch, table, rows.repartition(*partition_by, part).select(*schema.fieldNames()), partition_by, arranged=True)
            merged = by_partition(self.read(table, schema, batch, files=True)).select(*partition_by, F.col("row_count").alias("merged"))
            changed = before.filter(F.col("ingestion_date").isin(days)).join(merged, partition_by, "full").filter(
                ~F.col("row_count").eqNullSafe(F.col("merged"))
            )
            if changed.limit(1).count():
                raise RuntimeError(f"merging files changed the rows of {table}; the old files stay in use")
            self.commit(batch, replaced=days)
        after = by_partition(self.read(table, schema, files=True)).select(*partition_by, F.col("files").alias("files_after"))
        return before.join(after, partition_by).select(*partition_by, "row_count", F.col("files").alias("files_before"), "files_after")
