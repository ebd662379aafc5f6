"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph digest is added to one
cell of each of three subtables, a cell keeping a count and the exclusive or of its digests.
Subtracting two fingerprints cancels the common paragraphs; cells that hold a single digest
then give it away, and taking it out of its other cells uncovers more ("peeling"). If
peeling stops early, the tables were too small and larger ones are built.

Everything is an expression over columns, evaluated inside Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells per subtable of a stored fingerprint: enough for about a dozen differing paragraphs.
STORED_WIDTH = 8
#: A paragraph is a line; in longer lines, one ends with the first sentence after so many characters.
PARAGRAPH_CHARS = 120
ROUNDS = 40
#: Digests of both texts per group when larger tables are built.
GROUP_DIGESTS = 10

_PARAGRAPH = rf"[^\n]{{1,{PARAGRAPH_CHARS}}}(?:[^\n.!?]*[.!?]*)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _with_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """`withColumns` whose values are computed once per row, however often later columns use them."""
    return rows.select(*(c for c in rows.columns if c not in columns), F.inline(F.array(F.struct(*(v.alias(k) for k, v in columns.items())))))


def _check(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest, F.lit(7)), 32)


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a NULL or empty text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _place(digest: Column, table: int, width: Column) -> Column:
    """The cell of a digest in one of the three subtables."""
    return F.pmod(F.shiftrightunsigned(F.xxhash64(digest), 20 * table), width)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def sketch(digests: Column, width: Column) -> Column:
    """Three subtables of `width` cells (n, digest, check) in one array."""

    def subtable(table: int) -> Column:
        placed = F.transform(digests, lambda d: F.struct(d.alias("d"), _place(d, table, width).alias("at")))
        return _let(
            placed,
            lambda all_: F.transform(
                F.sequence(F.lit(0).cast("long"), width - 1),
                lambda at: _let(
                    F.transform(F.filter(all_, lambda x: x["at"] == at), lambda x: x["d"]),
                    lambda own: F.struct(F.size(own).alias("n"), _xor(own).alias("digest"), _xor(F.transform(own, _check)).alias("check")),
                ),
            ),
        )

    return F.concat(*(subtable(t) for t in range(3)))


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint as text, cell by cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["n"].cast("string"), F.hex(c["digest"]), F.hex(c["check"]))), " ")


def differing(left: Column, right: Column, width: Column) -> Column:
    """Digests that only one of two fingerprints of the same width has; NULL if peeling stops early."""
    cells = F.zip_with(
        left,
        right,
        lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"), a["check"].bitwiseXOR(b["check"]).alias("check")),
    )
    no_digests = F.array().cast("array<struct<n:int,digest:bigint,check:bigint>>")

    def take_out(state: Column, single: Column) -> Column:
        placed = F.transform(single, lambda s: F.struct(s.alias("cell"), *(_place(s["digest"], t, width).alias(f"at{t}") for t in range(3))))

        def without(cell: Column, own: Column) -> Column:
            return F.when(F.size(own) == 0, cell).otherwise(
                F.struct(
                    (cell["n"] - F.aggregate(own, F.lit(0), lambda a, x: a + x["cell"]["n"])).alias("n"),
                    cell["digest"].bitwiseXOR(_xor(F.transform(own, lambda x: x["cell"]["digest"]))).alias("digest"),
                    cell["check"].bitwiseXOR(_xor(F.transform(own, lambda x: x["cell"]["check"]))).alias("check"),
                )
            )

        def here(x: Column, i: Column) -> Column:
            table = F.floor(i / width)
            return F.when(table == 0, x["at0"]).when(table == 1, x["at1"]).otherwise(x["at2"]) == i - table * width

        left_over = _let(placed, lambda p: F.transform(state["cells"], lambda cell, i: _let(F.filter(p, lambda x: here(x, i)), lambda own: without(cell, own))))
        return F.struct(left_over.alias("cells"), F.concat(state["found"], single).alias("found"), F.lit(False).alias("stuck"))

    def peel(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"])))
        stuck = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("stuck"))
        return F.when(state["stuck"], state).otherwise(_let(single, lambda s: F.when(F.size(s) == 0, stuck).otherwise(take_out(state, s))))

    peeled = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(cells.alias("cells"), no_digests.alias("found"), F.lit(False).alias("stuck")), peel)
    return _let(
        peeled,
        lambda p: F.when(~F.exists(p["cells"], lambda c: (c["n"] != 0) | (c["digest"] != 0)), F.transform(p["found"], lambda c: c["digest"])),
    )


def add_likeness(rows: DataFrame, name: str, left: str, right: str, left_cells: str, right_cells: str) -> DataFrame:
    """Adds `name`: common paragraphs as a share of all paragraphs of two texts, from their fingerprints.

    `left` and `right` name the paragraph digests, from which larger tables are built if the
    stored fingerprints differ in too many paragraphs. Digests are then dealt into groups with
    tables of their own, by way of larger groups, so that no group searches the whole text. Should even the second,
    larger attempt fail, the digests are compared directly. Two texts without paragraphs are alike.
    """
    total = F.size(left) + F.size(right)
    rows = rows.withColumn("_outer", F.greatest(F.ceil(F.sqrt(F.ceil(total / GROUP_DIGESTS))), F.lit(1)).cast("long"))
    rows = rows.withColumn("_of", F.col("_outer") * F.greatest(F.ceil(F.ceil(total / GROUP_DIGESTS) / F.col("_outer")), F.lit(1)).cast("long"))
    rows = _with_once(rows, {"_apart": F.size(differing(F.col(left_cells), F.col(right_cells), F.lit(STORED_WIDTH).cast("long")))})
    for factor in (2, 5):
        rows = rows.withColumn("_width", (F.ceil(total * factor / F.col("_of") / 3) + 5).cast("long"))

        def apart_in(part: Column, group: Column) -> Column:
            own = [F.filter(part[side], lambda d: F.pmod(d, F.col("_of")) == group) for side in ("left", "right")]
            width = F.col("_width")
            return F.size(differing(sketch(own[0], width), sketch(own[1], width), width))

        def apart_in_outer(outer: Column) -> Column:
            own = [F.filter(side, lambda d: F.pmod(d, F.col("_outer")) == outer).alias(name) for side, name in ((left, "left"), (right, "right"))]
            return _let(F.struct(*own), lambda part: F.transform(F.sequence(outer, F.col("_of") - 1, F.col("_outer")), lambda group: apart_in(part, group)))

        groups = F.when(F.col("_apart").isNull(), F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("_outer") - 1), apart_in_outer)))
        rows = _with_once(rows, {"_apart": F.coalesce("_apart", F.aggregate(groups, F.lit(0), lambda a, n: a + n))})
    apart = F.coalesce("_apart", F.size(F.array_except(left, right)) + F.size(F.array_except(right, left)))
    likeness = F.when(total == 0, 1.0).otherwise((total - apart) / (total + apart))
    return rows.withColumn(name, likeness).drop("_outer", "_of", "_apart", "_width")


def with_next(docs: DataFrame, order: str, text: str, rows_per_group: int = 2000, most_groups: int = 10_000) -> DataFrame:
    """Adds `next_text`, the text of the row that follows in descending `order`; the first follows the last.

    Rows are dealt into groups of neighbouring keys, and the top row of each group also goes to
    the group above it, so no task sorts the whole table. NULL keys come last; rows with equal
    keys are ordered by text. A single row follows itself.
    """
    key = F.col(order)
    rows = docs.agg(F.count(F.lit(1))).first()[0]
    groups = max(1, min(most_groups, rows // rows_per_group))
    cuts = docs.agg(F.percentile_approx(key, [i / groups for i in range(1, groups)], 10 * groups + 1000)).first()[0] if groups > 1 else None
    cuts = sorted({int(c) for c in cuts or []})
    step = max(1, round(len(cuts) ** 0.5))

    def longs(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<bigint>")

    coarse = F.size(F.filter(longs(cuts[step - 1 :: step]), lambda c: c < key))
    group = F.when(key.isNull(), -1).otherwise(coarse * step + F.size(F.filter(F.slice(longs(cuts), coarse * step + 1, F.lit(step)), lambda c: c < key)))
    keyed = docs.withColumn("_group", group.cast("int"))
    tops = keyed.groupBy("_group").agg(F.max(key).alias("top")).orderBy("_group").collect()
    above = {tops[i]["_group"]: tops[(i + 1) % len(tops)]["_group"] for i in range(len(tops))}
    guest_of = F.create_map(*[F.lit(x) for pair in above.items() for x in pair]) if above else F.create_map().cast("map<int,int>")
    top_of = F.create_map(*[F.lit(x) for row in tops for x in (row["_group"], row["top"])]) if above else F.create_map().cast("map<int,bigint>")
    copies = F.when(key.eqNullSafe(top_of[F.col("_group")]), F.array(F.struct(F.col("_group").alias("g"), F.lit(0).alias("guest")), F.struct(guest_of[F.col("_group")].alias("g"), F.lit(1).alias("guest"))))
    dealt = keyed.withColumn("_at", F.explode(F.coalesce(copies, F.array(F.struct(F.col("_group").alias("g"), F.lit(0).alias("guest"))))))
    ordered = Window.partitionBy("_at.g").orderBy("_at.guest", key.desc_nulls_last(), F.col(text).asc_nulls_first())
    return dealt.withColumn("next_text", F.lead(F.coalesce(F.col(text), F.lit(""))).over(ordered)).where("_at.guest = 0").drop("_group", "_at")


def compare_fingerprints(versions: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Adds `fingerprint` of a text column and, for each other text column, its fingerprint and likeness.

    `others` maps a prefix to a column: `<prefix>_fingerprint` and `near_<prefix>` are added.
    """
    width = F.lit(STORED_WIDTH).cast("long")
    prefixes = {"": text, **{f"{p}_": c for p, c in others.items()}}
    rows = _with_once(versions, {f"_{p}digests": paragraph_digests(F.col(c)) for p, c in prefixes.items()})
    rows = _with_once(rows, {f"_{p}cells": sketch(F.col(f"_{p}digests"), width) for p in prefixes})
    for p in others:
        rows = add_likeness(rows, f"near_{p}", "_digests", f"_{p}_digests", "_cells", f"_{p}_cells")
    rows = rows.withColumns({f"{p}fingerprint": fingerprint_text(F.col(f"_{p}cells")) for p in prefixes})
    return rows.drop(*(f"_{p}{part}" for p in prefixes for part in ("digests", "cells")))
