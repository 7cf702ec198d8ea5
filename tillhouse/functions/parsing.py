"""Strict, non-failing parsers for raw text fields.

Raw feeds carry every value as text.  A plain ``try_cast`` is too lenient for
them (it accepts ``2023`` as a date, ``1e5`` as a number and ignores tabs), so
each parser first checks the exact accepted form with an anchored regular
expression and only then converts.  All parsers return NULL instead of
raising, which keeps them safe under ANSI mode and inside whole-stage codegen.
Only spaces are trimmed; tabs and other white space make a value unparsable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms: ISO, US month/day/year and day-month-abbreviation-year.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"
DAY_MONTH_NAME_DATE = r"^\d{2}-[A-Za-z]{3}-\d{4}\z"

# A date, optionally followed by a space or T and HH:mm or HH:mm:ss[.ffffff].
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?\z"

# Optional sign, digits, optionally a point and more digits.
PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``dd-MMM-yyyy`` to a date.

    The text is trimmed of spaces first.  Leading zeros are required, the
    month abbreviation is English and case-insensitive, and impossible dates
    such as 2023-02-30 give NULL.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(DAY_MONTH_NAME_DATE), F.try_to_date(t, "dd-MMM-yyyy"))
    )


def parse_timestamp(c: Column | str) -> Column:
    """Parse a local timestamp without time zone, or NULL.

    Accepts a real ``yyyy-MM-dd`` date alone (midnight) or followed by one
    space or ``T`` and ``HH:mm`` or ``HH:mm:ss`` with an optional fraction of
    one to six digits, kept to the microsecond.  The anchored pattern admits
    exactly these forms; the cast then rejects impossible dates and times
    (hour 24, minute 61, 30 February).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_FORM), t.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Parse a plain decimal number to ``decimal(10,2)``.

    Rounds half away from zero to two places; NULL when the form differs or
    the rounded value needs more than eight digits before the point.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(10,2)"))


def parse_quantity(c: Column | str) -> Column:
    """Parse a plain decimal number to a whole ``bigint``.

    Rounds half away from zero, so 2.5 gives 3 and 0.4 gives 0; NULL when the
    form differs or the value does not fit a signed 64-bit integer.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(38,0)").try_cast("bigint"))
