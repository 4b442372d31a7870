"""Conform text or loosely typed rows to a typed target table.

Each target column is cast with ANSI semantics, whatever the session's SQL mode, so
a value that does not fit fails the job instead of turning into NULL. Dates given as text use an
explicit pattern. Text columns declared ``VARCHAR(n)`` or ``CHAR(n)`` fail the
job on a value longer than ``n`` characters, since rows written by path do
not pass through the catalog's own length check. A target column the rows
lack is filled from the column's declared ``DEFAULT``, read from the table
definition itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.records import converted

DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"  # where Spark keeps a column's DEFAULT expression
WIDTH_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"  # where Spark keeps a declared CHAR/VARCHAR width


def column_default(field: T.StructField) -> Column:
    """The column's declared default as an expression, or NULL when it has none."""
    sql = field.metadata.get(DEFAULT_METADATA_KEY) if field.metadata else None
    return F.expr(sql).cast(field.dataType) if sql else F.lit(None).cast(field.dataType)


def declared_width(field: T.StructField) -> int | None:
    """The ``n`` of a column declared ``VARCHAR(n)`` or ``CHAR(n)``, else None."""
    declared = field.metadata.get(WIDTH_METADATA_KEY) if field.metadata else None
    match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared or "", flags=re.IGNORECASE)
    return int(match.group(1)) if match else None


def within_width(c: Column, name: str, width: int) -> Column:
    """``c`` unchanged, failing the task when a value has more than ``width`` characters."""
    fits = c.isNull() | (F.char_length(c) <= width)
    return F.when(F.assert_true(fits, F.lit(f"{name} is longer than {width} characters")).isNull(), c)


def conform(
    rows: DataFrame,
    target: T.StructType,
    date_format: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows with exactly ``target``'s columns and types, preceded by the ``keep`` columns.

    Text dates are parsed with ``date_format`` when given; every other value
    is cast. Missing columns come from their defaults.
    """
    present = set(rows.columns)
    out = [F.col(c) for c in keep]
    for field in target.fields:
        if field.name not in present:
            out.append(column_default(field).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType) and date_format and isinstance(rows.schema[field.name].dataType, T.StringType):
            typed = converted(c, F.try_to_date(c, date_format), field.name)
        elif rows.schema[field.name].dataType == field.dataType:
            typed = c
        else:
            typed = converted(c, c.try_cast(field.dataType), field.name)
        width = declared_width(field)
        if width is not None:
            typed = within_width(typed, field.name, width)
        out.append(typed.alias(field.name))
    return rows.select(*out)
