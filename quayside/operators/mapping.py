"""Map raw feed rows onto a warehouse schema and separate the rows that cannot be loaded.

``annotate`` is the single pass the rest builds on: it keeps the raw columns, adds the
typed warehouse row as one struct column and the list of rejection reasons. Because the
outcome of a row depends on that row alone, this is a narrow transformation: no shuffle,
and it runs inside one whole-stage-codegen span per scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.specs import FeedMapping

ROW = "_row"
REASONS = "reasons"


_T = "__t_"


def _typed_values(mapping: FeedMapping) -> list[Column]:
    """Each target value computed once, as its own column (step 1 of annotate/conform)."""
    return [t.value().alias(_T + t.name) for t in mapping.targets]


def _typed(name: str) -> Column:
    return F.col(_T + name)


def _row_columns(mapping: FeedMapping, source_id: str) -> list[Column]:
    """Warehouse columns (without load_id) from the step-1 typed columns."""
    values = {t.name: _typed(t.name) for t in mapping.targets}
    derived = dict(mapping.derived)
    cols: list[Column] = []
    for name in mapping.row_columns:
        if name in values:
            cols.append(values[name].alias(name))
        elif name == "source_id":
            cols.append(F.lit(source_id).alias(name))
        elif name in derived:
            cols.append(derived[name](values).alias(name))
        else:
            raise ValueError(f"mapping for {mapping.table_name} gives no value for {name}")
    return cols


def _missing(t) -> Column:
    missing = F.col(t.source).isNull()
    if t.blank_is_missing:
        missing = missing | F.coalesce(F.length(_typed(t.name)) == 0, F.lit(True))
    return missing


def _did_not_convert(t) -> Column:
    return F.col(t.source).isNotNull() & _typed(t.name).isNull()


def _failed(mapping: FeedMapping) -> Column:
    """Target columns whose present source value failed to convert, in target order."""
    flags = [F.when(_did_not_convert(t), F.lit(t.name)) for t in mapping.targets if t.convertible]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def _reasons(mapping: FeedMapping) -> Column:
    """'<column>:missing' / '<column>:invalid' for every problem of the row, in target order."""
    parts: list[Column] = [F.when(found(), F.lit(reason)) for reason, found in mapping.checks]
    for t in mapping.targets:
        if t.required and t.source:
            missing = _missing(t)
            if mapping.deletes and t.name not in (*mapping.key, *mapping.version):
                missing = missing & ~F.coalesce(mapping.deletes(), F.lit(False))
            parts.append(F.when(missing, F.lit(f"{t.name}:missing")))
        if t.convertible:
            parts.append(F.when(_did_not_convert(t), F.lit(f"{t.name}:invalid")))
    return F.array_compact(F.array(*parts))


def annotate(raw: DataFrame, mapping: FeedMapping, source_id: str = "partner", carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw columns + ``_row`` (typed warehouse row without load_id) + ``reasons``, and ``carry`` as it is.

    Columns are matched by name, so reordered deliveries and extra columns are handled;
    a missing required source column fails here with a clear message. The typed values
    are computed in one projection and only referenced by the next, so every parse runs
    once per row.
    """
    raw = _select_feed_columns(raw, mapping, carry)
    typed = raw.select(*mapping.feed_columns, *carry, *_typed_values(mapping))
    return typed.select(
        *mapping.feed_columns,
        *carry,
        F.struct(*_row_columns(mapping, source_id)).alias(ROW),
        _reasons(mapping).alias(REASONS),
    )


def _select_feed_columns(raw: DataFrame, mapping: FeedMapping, carry: tuple[str, ...] = ()) -> DataFrame:
    present = set(raw.columns)
    required = {t.source for t in mapping.targets if t.source and t.required}
    absent_required = sorted(required - present)
    if absent_required:
        raise ValueError(f"feed for {mapping.table_name} lacks required columns {absent_required}")
    cols = []
    for f in mapping.feed_schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols, *carry)


def conform(raw: DataFrame, mapping: FeedMapping, source_id: str = "partner") -> DataFrame:
    """One warehouse-shaped row per feed row plus ``failed``: columns whose value did not convert."""
    raw = _select_feed_columns(raw, mapping)
    typed = raw.select(*mapping.feed_columns, *_typed_values(mapping))
    return typed.select(*_row_columns(mapping, source_id), _failed(mapping).alias("failed"))


def split_rejects(raw: DataFrame, mapping: FeedMapping) -> DataFrame:
    """Every raw row with ``valid`` and its ``reasons``; valid rows have an empty list."""
    ann = annotate(raw, mapping)
    return ann.select(
        *mapping.feed_columns,
        (F.size(REASONS) == 0).alias("valid"),
        F.col(REASONS),
    )


def valid_rows(annotated: DataFrame) -> DataFrame:
    """Typed warehouse rows of the rows without reasons."""
    return annotated.where(F.size(REASONS) == 0).select(f"{ROW}.*")


def rejected_rows(annotated: DataFrame, mapping: FeedMapping) -> DataFrame:
    """Raw columns and reasons of the rows that cannot be loaded."""
    return annotated.where(F.size(REASONS) > 0).select(*mapping.feed_columns, REASONS)
