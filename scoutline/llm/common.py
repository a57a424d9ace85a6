"""Small helpers shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.sources.tables import table_path

#: Splits on runs of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(table_path(spark, base, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    Texts of ASCII characters alone take the fast ``lower``; the others are translated.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The non-empty pieces of ``text`` between ``separators``; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
