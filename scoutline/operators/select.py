"""Row selection operators: one row per key, top-k with ranks, top-n per group.

One-row-per-key selection is an aggregation, not a window: ``min`` over a struct of
(order keys, row) combines rows map-side before the shuffle, so a key that holds a
third of all rows costs one row per map task instead of one giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(text: Column) -> Column:
    """Order key that sorts ISO time text newest first under ascending order.

    Each digit d becomes 9 - d, which reverses the order of texts whose separators sit
    in the same places, as ISO timestamps do. A closing '~' sorts after every digit and
    separator, so a time with fractional seconds still precedes the same time without.
    """
    return F.concat(F.translate(text, "0123456789", "9876543210"), F.lit("~"))


def one_per_key(df: DataFrame, keys: list[str], order: list[Column], also: dict[str, Column] | None = None) -> DataFrame:
    """Keep, for each key, the row that comes first under ascending ``order`` (NULLs first).

    ``order`` lists ascending sort keys; use ``newest_first`` for a descending time.
    Rows equal on every order key are interchangeable. ``also`` names further aggregates over
    all rows of the key, which become columns.
    """
    more = also or {}
    columns = df.columns
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    best = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.min(packed).alias("_best"), *[c.alias(name) for name, c in more.items()]
    )
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in columns], *more)


def sorted_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """All rows of ``df`` in a global order, without evaluating ``df`` twice.

    A global sort samples its input to choose range boundaries, and the sample re-runs
    the plan below it. Rebalancing the (already filtered) rows first puts a shuffle
    there, so the sample reads shuffled rows instead of re-running the text rules
    over the whole table; adaptive execution sizes the rebalanced partitions.
    """
    return df.hint("rebalance").orderBy(*order)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows under ``order`` with a 1-based ``rank``.

    The limit runs first (a per-partition top-k then a merge of k rows per partition),
    so only ``k`` rows reach the single-partition ranking window.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank: str) -> DataFrame:
    """First ``n`` rows of each group under ``order``, with a 1-based rank inside the group.

    Filtering a ``row_number`` directly lets Spark insert a group limit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)


def with_share(df: DataFrame, group: list[str], value: str, name: str, places: int = 1) -> DataFrame:
    """Add ``value`` as a percentage of its group's total, rounded half away from zero."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*[F.col(g) for g in group]))
    return df.withColumn(name, F.round(F.lit(100.0) * F.col(value) / total, places))


def table_preview(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The leading ``n`` rows of a table in its own order (a per-partition top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``; map-side combined before the shuffle."""
    return df.select(*columns).distinct()
