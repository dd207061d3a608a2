"""Control tables with safe updates on plain Parquet: copy-on-write for small ones, append-only for growing ones.

Both use optimistic concurrency control. A change is staged and then committed, in a single rename, as the version
after the one it read. If another writer commits that version first, the change is recomputed from the latest rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.operators.merge import anti_join
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table, Warehouse

MAX_ATTEMPTS = 20

# Maps a table's current rows to their replacement or to the rows to append. May be called again on retry.
Transform = Callable[[DataFrame], DataFrame]


class ConcurrentUpdateError(RuntimeError):
    """Raised when every attempt conflicted with another writer. Nothing was committed."""


class Ledger:
    """A versioned table that writes a full snapshot on every update.

    The latest version is the current state, so an interrupted update loses no data. Older versions
    serve as an audit trail.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._table = table
        self._path = warehouse.path(table)

    def version(self) -> int:
        """Return the latest version number, or 0 if the ledger has never been written."""
        return max(map(int, self._warehouse.storage.names(self._path)), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later updates don't affect the returned DataFrame."""
        spark = self._warehouse.spark
        version = self.version() if version is None else version
        if not version:
            return self._table.empty(spark)
        return spark.read.schema(self._table.schema).parquet(f"{self._path}/{version}")

    def update(self, change: Transform) -> DataFrame:
        """Apply ``change`` to the current rows, commit the result as a new version and read it back."""
        for _ in range(MAX_ATTEMPTS):
            version = self.version()
            with ScratchFolder(self._warehouse.spark, self._path) as scratch:
                staging_dir = f"{scratch.folder}/draft"
                self._table.conform(change(self.read(version))).hint(
                    "rebalance"
                ).write.parquet(staging_dir)
                if self._warehouse.storage.claim(
                    staging_dir, f"{self._path}/{version + 1}"
                ):
                    return self.read(version + 1)
        raise ConcurrentUpdateError(self._table.name)

    def commit(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version. Use ``update`` if the new rows depend on the current ones."""
        return self.update(lambda current_df: df)


class Journal:
    """An append-only table in which each batch is an immutable, numbered partition."""

    def __init__(self, warehouse: Warehouse, table: Table, keys: Sequence[str]):
        self._warehouse = warehouse
        self._table = table
        self._keys = keys

    def read(self) -> DataFrame:
        return self._warehouse.read(self._table)

    def last_batch(self) -> int:
        return max(map(int, self._warehouse.built_partitions(self._table)), default=0)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the journal, using null-safe equality."""
        return anti_join(df, self.read(), self._keys)

    def add(self, get_new_rows: Transform) -> None:
        """Call ``get_new_rows`` with the current rows and append the result, if non-empty, as the next batch."""
        for _ in range(MAX_ATTEMPTS):
            batch_id = self.last_batch() + 1
            new_df = get_new_rows(self.read()).withColumn(
                self._table.partition_by, F.lit(batch_id)
            )
            if self._warehouse.add_partitions(self._table, new_df, rebalance=False):
                return
        raise ConcurrentUpdateError(self._table.name)

    def add_unknown(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the journal, without deduplicating them."""
        self.add(lambda current_df: anti_join(df, current_df, self._keys))
