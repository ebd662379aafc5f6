"""Distinct counts estimated from one sketch per group, in one pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_BITS = 14


def estimated_distinct(value: Column) -> Column:
    """Aggregate: distinct non-NULL values within about one percent, exact for small groups.

    The prefix makes empty text count, which the sketch would otherwise skip.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("x"), value.cast("string")), SKETCH_BITS)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
