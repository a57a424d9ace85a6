"""Mix sources to target weights by Poisson replication.

Each document is repeated a number of times drawn from a Poisson distribution whose mean is
its source's target repetition rate. The draw inverts the distribution at a uniform number
hashed from the seed and the document, so every run and every retried task repeats the same
documents the same number of times. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import free_name, read

#: Exponent of the default target shares: 1 keeps the corpus's shares, 0 makes all sources equal.
TEMPERATURE = 0.5
#: Most sources whose rates are sent to every task; with more, rates are joined by shuffling.
MAX_BROADCAST_SOURCES = 100_000


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                 temperature: float = TEMPERATURE) -> DataFrame:
    """Mean repetitions of a document of each source: ``rate_source, rate``.

    ``weights`` gives the sources' target shares of documents, in any unit; sources that it
    leaves out get no document. Without it, shares follow document counts to the power
    ``temperature``. The expected size of the mix is the size of ``docs``. Documents without
    a source form a source of their own, named '' in ``weights``.
    """
    sizes = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("rate_source")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("n"), F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "rate_source string, weight double")
        sizes = sizes.join(given, "rate_source")
    total = sizes.agg(F.sum("weight").alias("w")).first()["w"] or 1.0
    n = docs.count()
    return sizes.select("rate_source", (F.col("weight") / total * n / F.col("n")).alias("rate"))


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) hashed from ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 0.5) / float(1 << 53)


def poisson(rate: Column, u: Column) -> Column:
    """The Poisson count with mean ``rate`` at the quantile ``u``.

    Adds up the distribution's terms until they pass ``u``. The sum covers twelve standard
    deviations above the mean, beyond which a double holds no probability. Means over 500
    are split into equal parts that each take their own quantile, as a sum of Poisson counts
    is again one.
    """
    parts = F.ceil(rate / 500).cast("int")
    part = rate / parts

    def draw(v: Column) -> Column:
        start = F.struct(F.exp(-part).alias("term"), F.exp(-part).alias("below"), F.lit(0).alias("n"))

        def step(acc, k):
            term = acc["term"] * part / k
            more = acc["below"] < v
            return F.struct(
                F.when(more, term).otherwise(acc["term"]).alias("term"),
                F.when(more, acc["below"] + term).otherwise(acc["below"]).alias("below"),
                (acc["n"] + F.when(more, 1).otherwise(0)).alias("n"),
            )

        last = F.ceil(part + 12 * F.sqrt(part) + 20).cast("int")
        return F.aggregate(F.sequence(F.lit(1), last), start, step)["n"]

    quantiles = F.transform(
        F.sequence(F.lit(1), F.greatest(parts, F.lit(1))), lambda i: F.when(i == 1, u).otherwise(uniform(u, i))
    )
    return F.when(rate > 0, F.aggregate(quantiles, F.lit(0), lambda n, v: n + draw(v))).otherwise(0)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", temperature: float = TEMPERATURE) -> DataFrame:
    """``docs`` repeated to the target shares of their sources, in global random order.

    Adds ``copy`` (1 to the number of repetitions) and keeps all columns; where ``docs`` has
    a column of that name, the new one is ``copy_``. Rows that repeat an id draw the same
    number. An empty table gives an empty mix.
    """
    rates = source_rates(docs, weights, source_col, temperature)
    src, rate, copy = free_name(docs, "rate_source"), free_name(docs, "rate"), free_name(docs, "copy")
    rates = rates.toDF(src, rate)
    if rates.count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    times = poisson(F.col(rate), uniform(F.lit(seed), key))
    order = free_name(docs, "order")
    mixed = (
        docs.join(rates, F.coalesce(docs[source_col].cast("string"), F.lit("")) == F.col(src))
        .withColumn(copy, F.explode(F.sequence(F.lit(0), times))).filter(F.col(copy) > 0)
        .withColumn(order, F.xxhash64(F.lit(seed + 1), key, F.col(copy)))
    )
    # A hash sends each copy to a random task, and sorting by it orders the task's copies at random.
    return mixed.repartition(F.col(order)).sortWithinPartitions(order).select(*docs.columns, copy)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Mix the sources of ``documents`` to tempered weights."""
    return mix_sources(read(spark, base, "documents"))
