"""Store intermediate results on storage shared by all executors and manage their cleanup."""

from __future__ import annotations

import itertools
import uuid
from contextlib import ExitStack
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from dealertally.sources.storage import Storage

_ACTIVE_LIFETIME: ContextVar[Lifetime | None] = ContextVar("lifetime", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a directory in its SQL warehouse.

    Spark's default warehouse is on the driver's disk, so a local fallback is rejected on a cluster.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if urlsplit(warehouse_dir).scheme in ("", "file") and not is_local_mode:
        raise ValueError(
            f"executors may not reach {warehouse_dir}; set spark.checkpoint.dir to a shared folder"
        )
    return f"{warehouse_dir}/checkpoints"


class _ManagedFolder(Storage):
    """A directory with a generated unique name. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str | None, prefix: str):
        self.folder = f"{parent or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.folder)

    def remove(self) -> None:
        self._files.delete(self._path(self.folder), True)


class Lifetime(ExitStack):
    """Context manager that cleans up the temporary directories and catalog tables created in its scope.

    They are removed on exit, so write or collect results first. Warehouses and other caller-supplied
    directories are never removed. Scopes can be nested, and resources belong to the innermost one. Resources
    created outside any scope are retained, since there is no way to know when they are no longer in use.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark

    def __enter__(self) -> Lifetime:
        self.callback(_ACTIVE_LIFETIME.reset, _ACTIVE_LIFETIME.set(self))
        return self


def new_temp_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, to be cleaned up by the active ``Lifetime``, if any."""
    temp_dir = _ManagedFolder(spark, None, "dealertally")
    if lifetime := _ACTIVE_LIFETIME.get():
        lifetime.callback(temp_dir.remove)
    return temp_dir.folder


def register_table_for_cleanup(name: str) -> None:
    """Register an external table to be dropped when the active ``Lifetime`` exits. Its files are retained."""
    if lifetime := _ACTIVE_LIFETIME.get():
        lifetime.callback(lifetime.spark.sql, f"DROP TABLE IF EXISTS {name}")


def new_table_name(prefix: str) -> str:
    """Generate a unique table name and register it for cleanup."""
    register_table_for_cleanup(name := f"{prefix}_{uuid.uuid4().hex}")
    return name


def truncate_lineage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so the result survives executor loss."""
    path = path or new_temp_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolder(_ManagedFolder):
    """Context manager that creates a temporary directory on entry and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(spark, parent, "_scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchFolder:
        self.make_folder(self.folder)
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with ``truncate_lineage``. The result is valid only until the context exits."""
        return truncate_lineage(df, f"{self.folder}/{next(self._numbers)}")
