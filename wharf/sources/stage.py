"""CSV stage folders between a source extract and a warehouse load.

A stage is a folder of CSV part files without a header, read back by
position into the target's schema. The round trip is exact:
NULL is written as ``\\N`` so it never turns into empty text, text that starts
with a backslash gets a second one so it never turns into NULL, timestamps
keep their microseconds, spaces are kept, and quoted multi-line values
survive. Every export goes to a new folder, so a stage never holds rows of
an earlier export and an export that fails leaves no partial stage behind
for a reader to pick up. ``replace_stage`` also removes the earlier exports
of the same run, once the new one is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.storage import made_in, new_folder, remove_folder

FILE_ROWS = 1_000_000

# CSV options used on both sides of a stage; together they round-trip values exactly.
STAGE_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _with_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to the text columns' values that begin with a backslash."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`").startswith("\\"), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_stage(df: DataFrame, stage_root: str) -> str:
    """Export ``df`` as CSV into a fresh folder under ``stage_root``; return the folder.

    A multi-line CSV file is read by one task, so no part file gets more than ``FILE_ROWS`` rows.
    """
    folder = new_folder(stage_root, "stage")
    escaped = _with_text(df, lambda text: F.concat(F.lit("\\"), text))
    escaped.write.options(**STAGE_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).csv(folder)
    return folder


def replace_stage(df: DataFrame, stage_root: str) -> str:
    """Export ``df`` like ``write_stage``, then clear the stage of this run's earlier exports.

    An export that fails leaves the one before it in place. Exports of other runs are not
    touched; a reader never meets them, since it is given the new folder.
    """
    earlier = made_in(stage_root)
    folder = write_stage(df, stage_root)
    for old in earlier:
        remove_folder(df.sparkSession, old)
    return folder


def read_stage(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read a stage folder by position into ``schema``; a field that does not parse fails the read."""
    staged = spark.read.options(**STAGE_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(folder)
    return _with_text(staged, lambda text: F.substr(text, F.lit(2)))
