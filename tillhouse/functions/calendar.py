"""Calendar and exact-rounding helpers used by the dimensions and KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_name(d: Column) -> Column:
    """Three-letter English weekday name: Sun, Mon, ... Sat."""
    return F.date_format(d, "EEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday as 1, Saturday as 7)."""
    return F.dayofweek(d).isin(1, 7)


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), negative if end is earlier."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_boundaries_between(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def round_half_away(c: Column, scale: int = 2, type_name: str = "decimal(20,2)") -> Column:
    """Round an exact decimal half away from zero and cast to the output type.

    Spark's ``round`` on decimals is HALF_UP, i.e. half away from zero; the
    input should be an exact decimal (use sum/count rather than ``avg``, whose
    result keeps only six decimals).
    """
    return F.round(c, scale).cast(type_name)


def local_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal built from its text, independent of any time zone.

    A Python ``datetime`` literal passes through the Python and session time
    zones on its way to a local timestamp; going through ISO text does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
