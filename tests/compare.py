"""Order-insensitive comparison of query results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else (int(v) if v.is_integer() else round(v, 6))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns=None) -> list[tuple]:
    if columns is not None:
        df = df[list(columns)]
    out = [tuple(cell(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(got.columns) == sorted(expected.columns)
    a, b = rows(got), rows(expected, got.columns)
    assert len(a) == len(b)
    assert a == b
