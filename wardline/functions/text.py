"""Text comparisons of the hospital model as native Column expressions.

Stored text is never trimmed or recased; these helpers only change how values
are compared or measured.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c: Column | str) -> Column:
    """Characters of the text with trailing spaces not counted; leading spaces count."""
    return F.length(F.rtrim(_col(c).cast("string")))


def comparable(c: Column | str) -> Column:
    """The form used to compare listed values: case folded, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def matches_any(c: Column | str, values: Iterable[str]) -> Column:
    """True when the value equals one of ``values`` ignoring case and trailing spaces; NULL for NULL."""
    return comparable(c).isin([v.lower().rstrip(" ") for v in values])


def outside_list(c: Column | str, values: Iterable[str]) -> Column:
    """A fixed-list rule failure: the value is not NULL and matches none of ``values``."""
    col = _col(c)
    return col.isNotNull() & ~F.coalesce(matches_any(col, values), F.lit(False))


def canonical(c: Column | str, values: Iterable[str]) -> Column:
    """The listed spelling the value matches, ignoring case and trailing spaces, else NULL."""
    col = comparable(c)
    out = F.lit(None).cast("string")
    for v in values:
        out = F.when(col == F.lit(v.lower().rstrip(" ")), F.lit(v)).otherwise(out)
    return out


def too_long(c: Column | str, width: int) -> Column:
    """A width rule failure: the text, trailing spaces not counted, is longer than ``width``."""
    return F.coalesce(text_length(c) > F.lit(width), F.lit(False))
