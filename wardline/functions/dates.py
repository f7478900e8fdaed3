"""Date arithmetic of the hospital model as native Column expressions.

All of these stay inside whole-stage code generation; none is a Python UDF.
The clock (``as_of``) is always an explicit argument so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import HOURS_PER_YEAR

# The clock value reports are measured at.
REPORT_CLOCK = dt.datetime(2022, 1, 1, 0, 0, 0)

# Text forms accepted for dates typed as text.
DATE_PATTERNS = ("yyyy-MM-dd", "yyyy/MM/dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone, built from its text so no session or local time zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def clock(as_of: dt.datetime | None = None) -> Column:
    """The clock as a timestamp without time zone; defaults to the current time, read once."""
    value = as_of if as_of is not None else dt.datetime.now().replace(microsecond=0)
    return ntz_literal(value)


def parse_date_text(text: Column | str) -> Column:
    """Text trimmed and read as ``yyyy-MM-dd`` or ``yyyy/MM/dd``; anything else is NULL."""
    trimmed = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(trimmed, p) for p in DATE_PATTERNS])


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (whole days times 24 plus the hour change)."""
    s, e = _col(start), _col(end)
    return day_boundaries(s, e).cast("long") * 24 + _hour_of(e) - _hour_of(s)


def _hour_of(c: Column) -> Column:
    return F.coalesce(F.hour(c.cast("timestamp_ntz")), F.lit(0))


def int_divide(a: Column, b: int) -> Column:
    """Integer division truncating toward zero, as integer division in SQL does (``-7 / 2`` is ``-3``)."""
    a = a.cast("long")
    return ((a - a % F.lit(b)) / F.lit(b)).cast("long")


def age_years(birth_date: Column | str, as_of: dt.datetime = REPORT_CLOCK) -> Column:
    """Age as whole years of 8766 hours from birth-date midnight to ``as_of``, truncated toward zero.

    A NULL birth date gives NULL; a future birth date gives 0 or a negative age.
    """
    birth = _col(birth_date).cast("timestamp_ntz")
    hours = F.when(birth.isNull(), None).otherwise(hour_boundaries(birth, clock(as_of)))
    return int_divide(hours, HOURS_PER_YEAR).cast("int")


def age_from_text(birth_text: Column | str, as_of: dt.datetime = REPORT_CLOCK) -> Column:
    return age_years(parse_date_text(birth_text), as_of)


def length_of_stay(admitted: Column | str, discharged: Column | str, as_of: dt.datetime = REPORT_CLOCK) -> Column:
    """Days from admission to discharge, or to ``as_of`` while open; 0 when the admission date is NULL."""
    end = F.coalesce(_col(discharged), clock(as_of))
    return F.coalesce(day_boundaries(admitted, end), F.lit(0)).cast("int")
