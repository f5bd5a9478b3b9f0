"""Readers of the raw sources with declared schemas.

Each source is read by its declared columns only, so Parquet column pruning applies and extra
document fields never load. A declared column that is missing, or whose stored type cannot be
widened safely to the declared one, fails the read instead of silently becoming NULL.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import time_of_millis
from ledgerloom.sources import schemas


class SchemaMismatch(ValueError):
    pass


_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.TimestampNTZType, T.TimestampNTZType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            declared.scale >= stored.scale
            and declared.precision - declared.scale >= stored.precision - stored.scale
        )
    return (type(stored), type(declared)) in _WIDENINGS


def conform_to_declared(df: DataFrame, declared: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns, in declared order, checking presence and type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name} is missing")
            continue
        if not _compatible(stored[f.name], f.dataType):
            problems.append(
                f"{f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{f.name}`")
        cols.append(c if stored[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet", name: str = ""
) -> DataFrame:
    return conform_to_declared(spark.read.format(fmt).load(path), declared, name or path)


def read_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User documents (``_id``, ``firstName``, ``createdAt`` as exported text)."""
    return read_declared(spark, table_path(source_dir, "app_users"), schemas.USER_DOCUMENTS, name="users")


def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger export: 25 columns, amounts as text."""
    return read_declared(
        spark, table_path(source_dir, "core_transactions"), schemas.TRANSACTIONS, name="transactions"
    )


def read_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remittance operations: 58 columns."""
    return read_declared(
        spark, table_path(source_dir, "remittances"), schemas.REMITTANCES, name="remittances"
    )


def user_documents(lines: DataFrame, text: str = "document") -> DataFrame:
    """``lines`` with the fields of the Extended JSON document in column ``text`` in its place.

    ``{"$oid": ...}`` ids and ``{"$date": ...}`` times are unwrapped, the latter given as text or as
    milliseconds since 1970; plain strings pass through. A text that is not one whole JSON object
    has NULL in all three fields. It is parsed as an array's first element: the second, appended
    here, is only found where the document ends, so neither a cut nor a trailing text goes unseen.
    """
    end = "$end"
    fields = T.StructType([*schemas.USER_DOCUMENTS.fields, T.StructField(end, T.BooleanType())])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    framed = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{end}":true}}]'))
    parsed = lines.withColumn("__parsed", F.from_json(framed, T.ArrayType(fields), strict))
    whole = (F.size("__parsed") == 2) & F.get("__parsed", F.lit(1)).getField(end)
    document = F.when(whole, F.get("__parsed", F.lit(0)))

    def unwrap(value: Column, tag: str) -> Column:
        # An object in a field declared as text arrives as its JSON text.
        return F.when(value.startswith("{"), F.get_json_object(value, f"$.{tag}")).otherwise(value)

    date = unwrap(document.getField("createdAt"), "$date")
    time = time_of_millis(unwrap(date, "$numberLong").try_cast("long"))
    return parsed.select(
        *[c for c in lines.columns if c != text],
        unwrap(document.getField("_id"), "$oid").alias("_id"),
        document.getField("firstName").alias("firstName"),
        F.coalesce(time.cast("string"), date).alias("createdAt"),
    )


def read_user_documents_json(spark: SparkSession, path: str) -> DataFrame:
    """User documents from text files of an Extended JSON export, one document per line."""
    return user_documents(spark.read.text(path).where(F.trim("value") != ""), "value")


def read_user_document_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """User documents from the export kept as a table, with the number of their line."""
    path = table_path(source_dir, "user_documents")
    return user_documents(read_declared(spark, path, schemas.DOCUMENT_LINES, name="user_documents"))


#: Text of a database dump: one record a line, fields between tabs, this for NULL, and the escapes of the
#: characters that would break the form. A backslash is written twice.
DUMP_NULL, DUMP_ESCAPES = "\\N", {"\\t": "\t", "\\n": "\n", "\\r": "\r"}
#: Marks a record whose number of fields is wrong among the fields that fail.
WHOLE_RECORD = "record"


def read_text_dump(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of a text dump as text columns, with ``whole``: whether a line has as many fields.

    NULL and empty text stay apart, and text comes back unchanged, whatever characters it holds."""

    def plain(field: Column) -> Column:
        def unescape(part: Column) -> Column:
            for escaped, character in DUMP_ESCAPES.items():
                part = F.replace(part, F.lit(escaped), F.lit(character))
            return part

        # Between doubled backslashes, a single one always begins an escape.
        return F.when(field != DUMP_NULL, F.array_join(F.transform(F.split(field, r"\\\\"), unescape), "\\"))

    fields = F.split("value", "\t")
    lines = spark.read.option("lineSep", "\n").text(path).select(fields.alias("fields"))
    texts = [plain(F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(columns)]
    whole = F.size("fields") == len(columns)
    # As one generated row: a filter on plain columns would split the line again for each field it checks.
    return lines.select(F.stack(F.lit(1), *texts, whole).alias(*columns, "whole"))


DECLARED = {"users": schemas.USER_DOCUMENTS, "transactions": schemas.TRANSACTIONS, "remittances": schemas.REMITTANCES}


def read_source(spark: SparkSession, name: str, fmt: str, location: str, **options) -> DataFrame:
    """The source ``name`` (users, transactions or remittances) from the place and in the format that
    a run chooses: ``extended_json`` for text files of user documents, ``jdbc`` with the URL as
    location and the arguments of ``read_jdbc`` as options, or a format of Spark's own reader."""
    if fmt == "extended_json":
        return read_user_documents_json(spark, location)
    if fmt == "jdbc":
        return conform_to_declared(read_jdbc(spark, location, **options), DECLARED[name], name)
    return conform_to_declared(spark.read.format(fmt).options(**options).load(location), DECLARED[name], name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A relational table (PostgreSQL, MySQL, SQL Server, ...) through Spark's JDBC source.

    With a numeric ``partition_column`` and bounds the table is read in ``num_partitions``
    parallel ranges; the bounds only split the range, they never filter rows. Times load as
    zone-less timestamps so dates do not move with the session time zone.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
