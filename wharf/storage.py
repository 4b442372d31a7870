"""Where jobs keep what they write: run folders, table versions, checkpoints.

Every write goes to a folder that did not exist before, so a failed or
repeated run never damages data written earlier. The shared root is the
folder the cluster names in ``spark.checkpoint.dir`` (or, in a local session
without it, the warehouse folder); it is read from the session and
never invented here.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

#: Folders that this process named for its own output; only these may be removed again.
_made: set[str] = set()


class StorageNotConfigured(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses the directory set with ``SparkContext.setCheckpointDir``, the
    ``spark.checkpoint.dir`` setting. Only a local session may do without: it uses
    its warehouse folder (``spark.sql.warehouse.dir``), which on a cluster could
    lie on one machine's disk.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext only carry the setting
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.conf.get("spark.master", "local").startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise StorageNotConfigured(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def unique_name(label: str) -> str:
    """A folder or object name that no earlier run can have used."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label).strip("_") or "run"
    return f"{safe}-{stamp}-{uuid.uuid4().hex[:10]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return new_folder(f"{shared_root(spark)}/wharf-runs", label)


def new_folder(parent: str, label: str) -> str:
    """A fresh folder in ``parent`` that ``remove_folder`` may remove later in the same run."""
    folder = f"{parent.rstrip('/')}/{unique_name(label)}"
    _made.add(folder)
    return folder


def made_in(parent: str) -> list[str]:
    """The folders in ``parent`` that this run made and has not removed, oldest first."""
    return sorted(folder for folder in _made if folder.rsplit("/", 1)[0] == parent.rstrip("/"))


def remove_folder(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this run made itself; leave any other in place. True if removed."""
    if folder not in _made:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    _made.discard(folder)
    return True


def new_version_dir(table_root: str) -> str:
    """A fresh version folder under a table's root folder."""
    return new_folder(table_root, "v")


def new_database(spark: SparkSession, location: str, label: str = "wharf") -> str:
    """Create a database whose tables live under ``location``; return its name."""
    name = unique_name(label).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
