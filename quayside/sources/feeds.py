"""Read a landing feed under its declared schema, failing instead of guessing.

Parquet, CSV (with a header) and JSON lines are supported. No schema is ever inferred:
CSV and JSON use ``mode=FAILFAST`` so a malformed line fails the run, and Parquet files
are checked against the declared column names and types before the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Timestamp text accepted in CSV (space separator) and JSON (ISO 'T' separator) deliveries.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
ISO_TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


# Quoted empty text in CSV is read as this marker first, so it is not taken for NULL.
_EMPTY = "\u0000"


def _unmark(name: str):
    return F.when(F.col(name) == _EMPTY, F.lit("")).otherwise(F.col(name)).alias(name)


def _sent_text(name: str):
    """A text column of a JSON line, failing if the value sent was not text."""
    sent = F.schema_of_variant(F.variant_get("sent", f"$.{name}", "variant"))
    wrong = F.raise_error(F.concat(F.lit(f"{name}: expected text, found "), sent))
    return F.when(F.coalesce(sent, F.lit("VOID")).isin("STRING", "VOID"), F.col(f"row.{name}")).otherwise(wrong).alias(name)


class SchemaMismatch(ValueError):
    """A delivery whose columns or types differ from the declared schema."""


def _check(actual: StructType, declared: StructType, path: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(n for n in set(want) & set(got) if got[n] != want[n])
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{path}: missing {missing}, unexpected {extra}, "
            f"wrong types {[(n, got[n].simpleString(), want[n].simpleString()) for n in wrong]}"
        )


# Values that Spark puts into a column which a file lacks, by type: the lowest ones, so that the statistics of
# files that have the column rule them out without a look at its rows.
_ABSENT = {
    StringType: "'\u0000absent'",
    IntegerType: "-2147483648",
    LongType: "-9223372036854775808L",
    DoubleType: "-1.7976931348623157E308D",
    DateType: "DATE'0001-01-01'",
    TimestampNTZType: "TIMESTAMP_NTZ'0001-01-01 00:00:00.000001'",
}
# Parquet filters on these types are not pushed down, so they get a scan of their own columns.
_UNFILTERED = (TimestampNTZType,)


def _check_every_file(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail if a single file lacks a declared column that others have; merged footers would hide it."""

    def marker(f: StructField) -> str | None:
        if isinstance(f.dataType, DecimalType):
            return f"CAST('-{'9' * (f.dataType.precision - f.dataType.scale)}' AS {f.dataType.simpleString()})"
        return _ABSENT.get(type(f.dataType))

    marked = {f.name: marker(f) for f in schema.fields if marker(f)}
    fields = [StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marked[f.name]}) if f.name in marked else f for f in schema.fields]
    rows = spark.read.schema(StructType(fields)).parquet(path)
    for slow in (False, True):
        lacking = {f.name: F.col(f.name) == F.expr(marked[f.name]) for f in schema.fields if f.name in marked and isinstance(f.dataType, _UNFILTERED) == slow}
        if not lacking:
            continue
        found = rows.where(reduce(or_, lacking.values())).select("_metadata.file_path", *[c.alias(n) for n, c in lacking.items()]).limit(1).collect()
        if found:
            absent = sorted(name for name in lacking if found[0][name])
            raise SchemaMismatch(f"{found[0]['file_path']}: missing {absent}")


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    strict: bool = True,
) -> DataFrame:
    """Read ``path`` in ``fmt`` with ``schema``; the result has exactly the declared columns.

    With ``strict`` the columns of every Parquet file must match the schema exactly;
    without it, extra columns are allowed (they are ignored) but a declared column must
    still be present. In JSON lines a text column must hold text: numbers, booleans, lists
    and objects there fail the run.
    """
    fmt = fmt.lower()
    if fmt == "parquet":
        files = spark.read.option("mergeSchema", str(strict)).parquet(path)
        footer = files.schema
        if strict:
            _check(footer, schema, path)
        else:
            _check(StructType([f for f in footer.fields if f.name in schema.fieldNames()]), schema, path)
        if len(files.inputFiles()) > 1:
            _check_every_file(spark, path, schema)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt == "csv":
        # Quoted empty text stays empty; an unquoted empty field is NULL.
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", _EMPTY)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
            .option("recursiveFileLookup", "true")
            .csv(path)
            .select(*[_unmark(f.name) if f.dataType == StringType() else F.col(f.name) for f in schema.fields])
        )
    if fmt == "json":
        lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.btrim("value") != "")
        options = {"mode": "FAILFAST", "timestampNTZFormat": ISO_TIMESTAMP_TEXT}
        parsed = lines.select(F.from_json("value", schema, options).alias("row"), F.parse_json("value").alias("sent"))
        return parsed.select(*[_sent_text(f.name) if f.dataType == StringType() else F.col(f"row.{f.name}") for f in schema.fields])
    raise ValueError(f"unsupported feed format {fmt!r}")
