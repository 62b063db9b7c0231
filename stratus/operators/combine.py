"""Log tables of any origin in one schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.logs import LOG_COLUMNS, LOG_SCHEMA

c = F.col

REPEAT_KEY = ["log_name", "time_unix_nano", "insert_id"]


def as_log_rows(df: DataFrame, known: dict[str, Column] | None = None) -> DataFrame:
    """A table in the log schema: columns are matched by name, in any case, unless ``known`` gives them.
    Columns that the table lacks are NULL, and so is empty text. Other columns are left out."""
    names = {name.lower(): name for name in df.columns}
    columns = []
    for field in LOG_SCHEMA.fields:
        value = (known or {}).get(field.name)
        if value is None:
            value = c(f"`{names[field.name]}`") if field.name in names else F.lit(None)
        value = value.cast(field.dataType)
        columns.append((F.nullif(value, F.lit("")) if field.dataType.typeName() == "string" else value).alias(field.name))
    return df.select(*columns)


def without_repeats(rows: DataFrame, order: list[str], present: DataFrame) -> DataFrame:
    """The ``rows`` whose log name, time and insert id are not those of a row of ``present``. Of rows
    that are equal in these, the first by ``order`` stays. Rows that lack one of them all stay."""
    keyed = reduce(Column.__and__, [c(k).isNotNull() for k in REPEAT_KEY])
    first = (rows.where(keyed).groupBy(*REPEAT_KEY).agg(F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("kept"))
             .join(present.where(keyed).select(*REPEAT_KEY), REPEAT_KEY, "left_anti").select("kept.*"))
    return first.unionByName(rows.where(~keyed))


def stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of all ``tables``, which are in the log schema, with the name of their ``source``."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), *LOG_COLUMNS) for name, df in tables.items()])
