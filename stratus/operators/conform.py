"""Binding an arbitrary table to export fields by column alias.

Columns bind by name, case-insensitively; an alias list picks the first column that exists
(it is not a per-row fallback). Unknown columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import parse_rfc3339_ns

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def find_column(df: DataFrame, aliases: list[str]) -> str | None:
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    for a in aliases:
        if a.lower() in by_lower:
            return by_lower[a.lower()]
    return None


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def text(df: DataFrame, aliases: list[str]) -> Column:
    """A bound text field; NULL and '' are alike, other types are rendered as text."""
    name = find_column(df, aliases)
    if name is None:
        return F.lit(None).cast("string")
    col = F.col(f"`{name}`")
    if not isinstance(column_type(df, name), T.StringType):
        col = col.cast("string")
    return F.nullif(col, F.lit(""))


def integer(df: DataFrame, aliases: list[str]) -> Column:
    name = find_column(df, aliases)
    if name is None:
        return F.lit(None).cast("long")
    return F.col(f"`{name}`").try_cast("long")


def boolean(df: DataFrame, aliases: list[str]) -> Column:
    name = find_column(df, aliases)
    if name is None:
        return F.lit(None).cast("boolean")
    return F.col(f"`{name}`").try_cast("boolean")


def double(df: DataFrame, aliases: list[str]) -> Column:
    name = find_column(df, aliases)
    if name is None:
        return F.lit(None).cast("double")
    return F.col(f"`{name}`").try_cast("double")


def time_ns(df: DataFrame, aliases: list[str]) -> Column:
    """A bound time in epoch nanoseconds: integers are nanoseconds when the column name ends
    in ``_unix_nano`` and milliseconds otherwise (overflow is absent); text is RFC 3339;
    timestamps are converted exactly."""
    name = find_column(df, aliases)
    if name is None:
        return F.lit(None).cast("long")
    col = F.col(f"`{name}`")
    dtype = column_type(df, name)
    if isinstance(dtype, INTEGRAL):
        if name.lower().endswith("_unix_nano"):
            return col.cast("long")
        return F.try_multiply(col.cast("long"), F.lit(1_000_000))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.try_multiply(F.unix_micros(col.cast("timestamp")), F.lit(1000))
    if isinstance(dtype, T.StringType):
        return parse_rfc3339_ns(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        scaled = col if name.lower().endswith("_unix_nano") else col * F.lit(1_000_000)
        return scaled.try_cast("long")
    return F.lit(None).cast("long")


def json_object_text(text_col: Column) -> Column:
    """True when the text is one JSON object (repeated keys allowed), False otherwise, NULL
    for NULL text. Trailing commas, single quotes, arrays and scalars are not objects."""
    return F.when(text_col.isNotNull(), J.parse_object(text_col).isNotNull())
