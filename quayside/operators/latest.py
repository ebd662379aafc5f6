"""Keep the greatest version of every key.

Implemented as one grouped ``max`` over a struct whose leading fields are the ordering
columns (version first, then the tie-break columns, then the rest of the row). Spark
orders structs field by field with NULL lowest, which is exactly the tie rule, and the
aggregate is combined map-side, so redelivered copies and superseded revisions collapse
before the shuffle instead of after it (a window with ``row_number`` ships every row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "_latest"


def order_struct(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, remaining columns breaking ties.

    The result does not depend on row order or repeats, and applying it twice changes nothing.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = order + rest
    return (
        df.groupBy(*key)
        .agg(F.max(order_struct(packed)).alias(_PACKED))
        .select(*key, *[F.col(f"{_PACKED}.{c}").alias(c) for c in packed])
        .select(*df.columns)
    )
