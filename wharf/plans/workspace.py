"""A warehouse workspace for one run of a job: a database, table roots and folders.

Jobs that load tables need somewhere to keep them. A workspace is a fresh
folder under the session's shared root holding a catalog database, one root
folder per table (its version folders go inside), CSV stages, quarantines
and stream checkpoints. Callers that already own a warehouse pass their own
``Workspace``; otherwise jobs make a new one, so runs never collide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wharf.storage import new_database, new_run_dir


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str
    database: str

    def table(self, name: str) -> str:
        """Qualified catalog name of a table in this workspace."""
        return f"{self.database}.{name}"

    def table_root(self, name: str) -> str:
        """Root folder under which the table's version folders are written."""
        return f"{self.root}/tables/{name}"

    def folder(self, name: str) -> str:
        """A named folder for stages, quarantines, landings or checkpoints."""
        return f"{self.root}/{name}"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    root = new_run_dir(spark, label)
    return Workspace(spark, root, new_database(spark, f"{root}/catalog", label))


def workspace_for(spark: SparkSession, label: str, workspace: Workspace | None) -> Workspace:
    return workspace if workspace is not None else new_workspace(spark, label)
