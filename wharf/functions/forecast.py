"""Forecast payload schema and validity rules.

A payload body is the JSON text a daily-forecast API returned. Only the
fields the loads use are declared, so the JSON reader skips everything else
(hourly arrays, sunrise, humidity, ...) without building it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_body"

# One forecast day: epoch seconds plus the three temperatures the loads keep.
# ``dt`` is read as a double so any JSON number counts as numeric.
DAY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DoubleType()),
        T.StructField(
            "temp",
            T.StructType(
                [
                    T.StructField("day", T.DoubleType()),
                    T.StructField("min", T.DoubleType()),
                    T.StructField("max", T.DoubleType()),
                ]
            ),
        ),
    ]
)

BODY_SCHEMA = T.StructType(
    [
        T.StructField("daily", T.ArrayType(DAY_SCHEMA)),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

# Payload statuses, in the order they are tested.
MALFORMED = "malformed"  # not a JSON object
ERROR = "error"  # an object without a daily array, e.g. an API error body
EMPTY = "empty"  # a daily array with no elements
INCOMPLETE = "incomplete"  # an element without numeric dt, temp.day, temp.min or temp.max
OK = "ok"
STATUSES = (MALFORMED, ERROR, EMPTY, INCOMPLETE, OK)


def parse_body(body: str | Column = "body") -> Column:
    """Parse a body with the declared schema; bad input marks the corrupt field."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, BODY_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    })


def _element_complete(e: Column) -> Column:
    return (
        e.isNotNull()
        & e["dt"].isNotNull()
        & e["temp"]["day"].isNotNull()
        & e["temp"]["min"].isNotNull()
        & e["temp"]["max"].isNotNull()
    )


def daily_length(body: Column) -> Column:
    """Number of elements of a body's ``daily`` array, whatever they are; NULL if it isn't an array."""
    return F.json_array_length(F.get_json_object(body, "$.daily"))


def payload_status(parsed: Column, body: str | Column = "body") -> Column:
    """Status of one payload from its parsed struct and raw body.

    A type mismatch inside an otherwise readable object also sets the
    corrupt field, so only in that rare case is the body parsed again, to tell
    text that is not an object from an object whose ``daily`` is not an array,
    or is one of other things than days. Text after an object makes the body malformed.
    """
    b = F.col(body) if isinstance(body, str) else body
    daily = parsed["daily"]
    corrupt = parsed[CORRUPT_FIELD]
    # from_json stops after the first value; as the elements of an array, all of the text is read.
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1, b.isNull())
    return (
        F.when(~one_value, F.lit(MALFORMED))
        .when(
            daily.isNull(),
            F.when(corrupt.isNull(), F.lit(ERROR))
            .when(~F.coalesce(F.schema_of_variant(F.try_parse_json(b)).startswith("OBJECT"), F.lit(False)), F.lit(MALFORMED))
            .when(daily_length(b) > 0, F.lit(INCOMPLETE))
            .otherwise(F.lit(ERROR)),
        )
        .when(F.size(daily) == 0, F.lit(EMPTY))
        .when(~F.forall(daily, _element_complete), F.lit(INCOMPLETE))
        .otherwise(F.lit(OK))
    )
