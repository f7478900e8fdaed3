"""Identity keys: new rows get increasing keys without gaps, continuing from a start value.

Keys follow a total order of the new rows and are assigned by the range-sliced
``global_index``, so numbering a large batch never runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import global_index


def assign_identity(rows: DataFrame, key: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """``rows`` with ``key`` set to ``start, start + 1, ...`` in the order of ``order_by``."""
    base = rows.drop(key) if key in rows.columns else rows
    return global_index(base, list(order_by), key, start=start)


def next_identity(table: DataFrame, key: str) -> int:
    """The value identity continues from: one above the largest stored key (deleting rows does not reset it)."""
    top = table.agg(F.max(key)).first()[0]
    return (top or 0) + 1
