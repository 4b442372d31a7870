"""Comma-joined text records and their typed fields.

Forecast days travel between stages as ``date,temp,min_temp,max_temp`` text,
the date as 'yyyy/MM/dd'. Joining uses ``to_csv``, so a NULL field becomes an
empty field and never shifts the fields after it; splitting checks the field
count and fails the job on a record that does not have exactly four fields
or does not cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharf.functions.dates import RECORD_DATE_FORMAT

RECORD_FIELDS = ("date", "temp", "min_temp", "max_temp")  # field order of a forecast record


def number_text(c: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same double."""
    return c.cast("string")


def converted(source: Column, value: Column, what: str) -> Column:
    """``value``, failing the task where it is NULL though its ``source`` is not."""
    fits = source.isNull() | value.isNotNull()
    return F.when(F.assert_true(fits, F.concat(F.lit(f"not a valid {what}: "), source.cast("string"))).isNull(), value)


def join_record(date: Column, temp: Column, min_temp: Column, max_temp: Column) -> Column:
    """``yyyy/MM/dd,temp,min,max`` text for one forecast day."""
    fields = F.struct(
        F.date_format(date, RECORD_DATE_FORMAT).alias("date"),
        number_text(temp).alias("temp"),
        number_text(min_temp).alias("min_temp"),
        number_text(max_temp).alias("max_temp"),
    )
    return F.to_csv(fields)


def split_record(record: str | Column = "record") -> list[Column]:
    """Typed ``date, temp, min_temp, max_temp`` from a record.

    ``assert_true`` fails the task on a record with other than four fields;
    text that is not a number or a date fails it too, in any SQL mode.
    """
    r = F.col(record) if isinstance(record, str) else record
    parts = F.split(r, ",")
    checked = F.when(
        F.assert_true(F.size(parts) == len(RECORD_FIELDS), F.lit("forecast record needs exactly four fields")).isNull(),
        parts,
    )
    field = [F.nullif(checked[i], F.lit("")) for i in range(len(RECORD_FIELDS))]  # empty field: NULL
    return [
        converted(field[0], F.try_to_date(field[0], RECORD_DATE_FORMAT), "date").alias("date"),
        *[converted(text, text.try_cast("double"), name).alias(name)
          for name, text in zip(RECORD_FIELDS[1:], field[1:], strict=True)],
    ]
