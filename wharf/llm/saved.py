"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wharf.storage import new_run_dir, remove_folder

_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


@contextmanager
def only_last_kept(spark: SparkSession) -> Iterator[None]:
    """Remove the tables saved inside the block at its end, but for the last one, which is its result.

    Inside another such block, that one counts as a table of the outer block.
    """
    folders: list[str] = []
    outer = _folders.get()
    token = _folders.set(folders)
    try:
        yield
        last = folders.pop()
        if outer is not None:
            outer.append(last)
    finally:
        _folders.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside the block, remove what a query has shuffled as soon as it ends, not when memory is next cleaned up."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the session's shared folder, and read back.

    This cuts the lineage: if executors are lost later, their work restarts from the files.
    The folder is left in place, since the returned DataFrame reads it, unless ``only_last_kept`` ends.
    """
    path = new_run_dir(df.sparkSession, label)
    if (folders := _folders.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
