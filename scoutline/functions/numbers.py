"""Number and date helpers shared by the marts, lead lists and digest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (Spark's ``round``)."""
    return F.round(c, places)


def millions(c: Column, places: int | None = None) -> Column:
    """Dollars to millions, optionally rounded half away from zero."""
    m = c / F.lit(1e6)
    return m if places is None else round_half_up(m, places)


def one_decimal_text(m: Column) -> Column:
    """``m`` written with exactly one decimal, rounded half to even on its exact binary value.

    A value whose shortest decimal form ends in 5 at the second decimal (such as 0.15)
    lies just above or below that tie as a double. The exact sign of the difference
    comes from an error-free product (Dekker's split), so the result matches printf-style
    formatting of the exact double without leaving the JVM.
    """
    d = m.try_cast("decimal(38,18)")
    scaled = d * F.lit(100)
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(10)) == 5) & (m >= 0)
    p = m * F.lit(100.0)
    split = m * F.lit(134217729.0)
    hi = split - (split - m)
    lo = m - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    side = (p - scaled.cast("double")) + err
    lower = F.floor(d * F.lit(10))
    tie_tenths = (
        F.when(side > 0, lower + 1)
        .when(side < 0, lower)
        .when(F.pmod(lower, F.lit(2)) == 0, lower)
        .otherwise(lower + 1)
    )
    tenths = F.when(is_tie, tie_tenths).otherwise(F.round(d * F.lit(10), 0))
    exact = (tenths.cast("decimal(38,0)") / F.lit(10)).cast("decimal(38,1)").cast("string")
    return F.when(m.isNull(), F.lit(None).cast("string")).when(d.isNull(), F.format_string("%.1f", m)).otherwise(exact)


def as_date(value: str | dt.date) -> dt.date:
    """A date parameter given as a date or as ISO text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def days_before(as_of: str | dt.date, days: int) -> str:
    """ISO text of ``as_of`` minus ``days``; compares directly with yyyy-MM-dd columns."""
    return (as_date(as_of) - dt.timedelta(days=days)).isoformat()


def since(text: Column, day: str | dt.date) -> Column:
    """True for ISO date-time text on or after ``day``.

    The text is compared as it is too, which lets a scan skip older rows.
    """
    first = as_date(day).isoformat()
    return (text >= first) & (leading_date(text) >= F.lit(first).cast("date"))


def leading_date(text: Column) -> Column:
    """Date of the first 10 characters of ISO date-time text; NULL when absent or invalid."""
    return F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def time_number(text: Column) -> Column:
    """The digits of a ``yyyy-MM-ddTHH:mm:ss`` text as one number, which orders as the text does.

    Spark aggregates numbers by hashing, but sorts all rows first for the maximum of a text.
    """
    return F.translate(text, "-T:", "").try_cast("bigint")


def time_text(number: Column) -> Column:
    """The text that ``time_number`` read."""
    return F.regexp_replace(number.cast("string"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6")
