"""Record contracts as table-level data-quality operators.

A ``Contract`` declares, per field, its warehouse type, whether it must be present and non-NULL,
and the values it may take. From it we derive one boolean rule per field, computed from the raw
values (so a malformed optional value is caught before a cast hides it as NULL), an ``errors``
array per row, the valid/rejected split, the conformed projection and the output-schema check.
Every rule is true or false, never NULL, so each row lands in exactly one side of a split.
"""

from __future__ import annotations

import re

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import (
    coerce_boolean,
    parse_timestamp_text,
    to_decimal,
)

ERRORS = "errors"

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def spark_type(dtype: str) -> T.DataType:
    """Spark type of a declared type name (``decimal(p,s)`` or one of the simple names)."""
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[dtype]


@dataclass(frozen=True)
class Field:
    """One declared field.

    ``required``: the field must exist and be non-NULL. ``nullable=False`` without ``required``
    means: may be absent from the input, but never NULL when present. ``allowed`` limits values.
    """

    name: str
    dtype: str
    required: bool = False
    nullable: bool = True
    allowed: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]
    partial: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, spark_type(f.dtype), True) for f in self.fields]
        )


def convert(c: Column, source_type: T.DataType, dtype: str) -> Column:
    """Convert a column to a declared type; malformed values become NULL."""
    target = spark_type(dtype)
    if source_type == target:
        return c
    if isinstance(source_type, T.StringType):
        if isinstance(target, T.DecimalType):
            return to_decimal(c).cast(dtype)
        if isinstance(target, T.TimestampNTZType):
            return parse_timestamp_text(c)
        if isinstance(target, T.BooleanType):
            return coerce_boolean(c)
    if isinstance(target, T.BooleanType) and isinstance(source_type, T.NumericType):
        return F.when(c == 1, True).when(c == 0, False)
    return c.try_cast(dtype)


def field_ok(df: DataFrame, f: Field, partial: Iterable[str] = ()) -> Column:
    """Boolean rule of one field over ``df``; never NULL."""
    if f.name not in df.columns:
        ok = not f.required or f.name in set(partial)
        return F.lit(ok)
    c = F.col(f.name)
    source_type = df.schema[f.name].dataType
    rule = c.isNull() | convert(c, source_type, f.dtype).isNotNull()
    if f.allowed is not None:
        rule = rule & (c.isNull() | c.isin(*f.allowed))
    if f.required or not f.nullable:
        rule = rule & c.isNotNull()
    return F.coalesce(rule, F.lit(False))


def error_fields(df: DataFrame, contract: Contract) -> Column:
    """Sorted array of the names of the fields that fail, empty for a valid row."""
    flags = [F.when(~field_ok(df, f, contract.partial), F.lit(f.name)) for f in contract.fields]
    return F.array_sort(F.array_compact(F.array(*flags)))


def is_valid(df: DataFrame, contract: Contract) -> Column:
    rule = F.lit(True)
    for f in contract.fields:
        rule = rule & field_ok(df, f, contract.partial)
    return rule


def with_errors(df: DataFrame, contract: Contract, name: str = ERRORS) -> DataFrame:
    return df.withColumn(name, error_fields(df, contract))


def split_valid(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with an ``errors`` column). Valid plus rejected is the input."""
    valid = df.where(is_valid(df, contract))
    rejected = with_errors(df, contract).where(F.size(F.col(ERRORS)) > 0)
    return valid, rejected


def error_rows(
    df: DataFrame, contract: Contract, keys: Sequence[str], with_value: bool = False
) -> DataFrame:
    """One row per (input row, failing field): the row's keys, ``field`` and optionally the raw
    text of the failing column as ``value``."""
    out = with_errors(df, contract).where(F.size(F.col(ERRORS)) > 0)
    out = out.select(*keys, *[c for c in df.columns if c not in keys], F.explode(ERRORS).alias("field"))
    cols = [F.col(k) for k in keys] + [F.col("field")]
    if with_value:
        present = [f.name for f in contract.fields if f.name in df.columns]
        value = F.lit(None).cast("string")
        for name in present:
            value = F.when(F.col("field") == name, F.col(name).cast("string")).otherwise(value)
        cols.append(value.alias("value"))
    return out.select(*cols)


def conform(df: DataFrame, contract: Contract, keep: Sequence[str] = ()) -> DataFrame:
    """Declared fields only, in declared order, each converted to its type; absent fields NULL.
    Columns in ``keep`` follow unchanged."""
    cols = []
    for f in contract.fields:
        if f.name in df.columns:
            c = convert(F.col(f.name), df.schema[f.name].dataType, f.dtype)
        else:
            c = F.lit(None).cast(f.dtype)
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)


def enforce(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose types and NOT NULL on an output; a violation fails the job instead of writing.

    Integers are range-checked before narrowing, so an overflow raises rather than wraps.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        checked = c
        if isinstance(f.dataType, T.IntegerType):
            checked = F.when(
                (c > F.lit(2147483647)) | (c < F.lit(-2147483648)),
                F.raise_error(F.lit(f"{f.name} does not fit a 32-bit integer")),
            ).otherwise(c)
        if not f.nullable:
            checked = F.coalesce(checked, F.raise_error(F.lit(f"{f.name} is NULL")))
        cols.append(checked.cast(f.dataType).alias(f.name))
    return df.select(*cols)
