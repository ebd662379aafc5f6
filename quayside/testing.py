"""Order-insensitive comparison of query results, for tests against reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import pandas as pd


def _norm(value, digits: int = 6):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() and abs(value) < 2**53 else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v, digits) for v in items)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame, digits: int = 6) -> Counter:
    frame = frame.astype(object)
    return Counter(tuple(_norm(v, digits) for v in row) for row in frame.itertuples(index=False, name=None))


def frames_match(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> tuple[bool, str]:
    """Same column names (in order) and the same multiset of rows, floats rounded."""
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a == b:
        return True, ""
    only_got = list((a - b).elements())[:3]
    only_want = list((b - a).elements())[:3]
    return False, f"only in result {only_got}; only expected {only_want}"
