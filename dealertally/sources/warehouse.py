"""Parquet tables under one warehouse root, overwritten in full or by partition."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dealertally.session import run_concurrently
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.storage import Storage

# Spark writes nulls and empty strings to the same partition directory, so empty strings get their own sentinel.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FOLDER = "__EMPTY__"
_WHOLE_COLUMN = "table_copy"
_WHOLE_FOLDER = "current"
# Markers and attached tables stored inside a partition directory. Table reads ignore both.
_MARK, _ATTACHED = "_mark-", "_attached"

# Up to this many partitions, each task writes its own file per partition. Above it, shuffle to limit the file count.
MAX_UNSHUFFLED_PARTITIONS = 12

Partition = str | None


@dataclass(frozen=True)
class Table:
    """A table definition: path relative to the warehouse root, DDL schema and partition column."""

    name: str
    ddl: str
    partition_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, partition_by: str | None = None) -> Table:
        return cls(
            name,
            ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes),
            partition_by,
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns by name and cast them to their declared types."""
        casts = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        nulls_df = spark.sql(f"VALUES ({', '.join(['NULL'] * len(self.schema))})")
        return self.conform(nulls_df.toDF(*self.schema.names)).limit(0)

    def to_folders(self, df: DataFrame) -> DataFrame:
        """Encode empty strings in the partition column as the sentinel used in directory names."""
        return self._respelled(df, "", _EMPTY_FOLDER)

    def from_folders(self, df: DataFrame) -> DataFrame:
        return self._respelled(df, _EMPTY_FOLDER, "")

    def _respelled(self, df: DataFrame, old: str, new: str) -> DataFrame:
        if (
            not self.partition_by
            or self.schema[self.partition_by].dataType != StringType()
        ):
            return df
        return df.replace(old, new, subset=[self.partition_by])


class Warehouse:
    """Reads and writes the tables under ``root``. Only ``add_partitions`` is safe for concurrent writers.

    All writes are idempotent. Each partition is staged and then renamed into place, so an existing
    partition is always complete and a failed write leaves the previous data intact. Unpartitioned tables
    are stored as a single partition to get the same guarantee. Only tables created by this library are
    ever overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark, self.root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def rows_path(self, table: Table) -> str:
        """Return the directory to load when reading the full table."""
        return (
            self.path(table)
            if table.partition_by
            else f"{self.path(table)}/{_WHOLE_COLUMN}={_WHOLE_FOLDER}"
        )

    def partitions(self, table: Table) -> list[Partition]:
        """Return the values of non-empty partitions as strings, without opening any files."""
        return [
            value for value, files in self._files(self._folders(table)).items() if files
        ]

    def built_partitions(self, table: Table) -> list[Partition]:
        """Like ``partitions``, but include empty partitions that were cleared or marked."""
        return list(self._folders(table))

    def marks(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return the markers set by ``mark`` on partitions that have not been overwritten since."""
        folders = self._folders(table, partitions)
        names = self.storage.names_in(folders.values(), f"{_MARK}*")
        return {
            value: unquote(name.removeprefix(_MARK))
            for value, folder in folders.items()
            for name in names[folder]
        }

    def mark(self, table: Table, markers: Mapping[Partition, str]) -> None:
        """Set a short text marker on each given partition, including empty ones.

        The marker is the name of an empty subdirectory, so it is removed with the partition and needs no file read.
        """
        escape = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        )
        existing = self.marks(table, markers)

        def set_marker(value: Partition, text: str) -> None:
            name = escape({None: _NULL_FOLDER, "": _EMPTY_FOLDER}.get(value, value))
            prefix = f"{self.path(table)}/{table.partition_by}={name}/{_MARK}"
            if value not in existing:
                self.storage.make_folder(prefix + quote(text, safe=""))
            elif existing[value] != text:
                self.storage.move(
                    prefix + quote(existing[value], safe=""),
                    prefix + quote(text, safe=""),
                )

        run_concurrently(
            self.spark,
            [partial(set_marker, *item) for item in markers.items()],
            with_jobs=False,
        )

    def partition_rows(self, table: Table) -> DataFrame:
        """Return ``partitions`` as a single-column DataFrame."""
        values = F.lit(self.partitions(table)).cast("array<string>")
        return self.spark.range(1, numPartitions=1).select(
            F.explode(values).alias(table.partition_by)
        )

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the full table or the given partitions. A table that was never written reads as empty."""
        path = self.rows_path(table)
        if partitions is not None:
            folders = list(self._folders(table, partitions).values())
        else:
            folders = [path] if self.storage.exists(path) else []
        if not folders:
            return table.empty(self.spark)
        df = (
            self.spark.read.schema(table.schema)
            .option("basePath", path)
            .parquet(*folders)
        )
        return table.from_folders(df).to(table.schema)

    def read_attached(
        self, table: Table, attachment: Table, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the rows that ``add_partitions`` attached to the given partitions."""
        paths = [
            f"{folder}/{_ATTACHED}/{attachment.name}"
            for folder in self._folders(table, partitions).values()
        ]
        if paths := list(filter(self.storage.exists, paths)):
            return self.spark.read.schema(attachment.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return attachment.empty(self.spark)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the full table with ``df`` and read it back."""
        if table.partition_by:
            self.replace_partitions(table, df, None)
        else:
            target = Table(
                table.name, f"{table.ddl}, {_WHOLE_COLUMN} string", _WHOLE_COLUMN
            )
            self.replace_partitions(
                target,
                df.withColumn(_WHOLE_COLUMN, F.lit(_WHOLE_FOLDER)),
                [_WHOLE_FOLDER],
            )
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[Partition] | None
    ) -> None:
        """Overwrite the partitions present in ``df``, then clear any of ``partitions`` that received no rows.

        ``None`` means all existing partitions.
        """
        folders = self._folders(table, partitions)
        files_before = self._files(folders)
        self._write(
            table,
            df,
            rebalance=partitions is None or len(partitions) > MAX_UNSHUFFLED_PARTITIONS,
        )
        stale = [
            value
            for value, files in self._files(folders).items()
            if files and files == files_before[value]
        ]
        self.clear_partitions(table, stale)

    def append_partitions(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> None:
        """Write the partitions of ``df`` that are missing from the table, leaving existing data unchanged."""
        existing = [
            _NULL_FOLDER if value is None else value for value in self.partitions(table)
        ]
        partition_value = F.coalesce(
            F.col(table.partition_by).cast("string"), F.lit(_NULL_FOLDER)
        )
        self._write(table, df.where(~partition_value.isin(existing)), rebalance)

    def add_partitions(
        self,
        table: Table,
        df: DataFrame,
        attached: Mapping[Table, DataFrame] | None = None,
        rebalance: bool = True,
    ) -> bool:
        """Add write-once partitions and return whether all were new. On a conflict, the first writer wins.

        ``attached`` DataFrames must include the partition column. They are written without a shuffle and
        committed in the same rename as their partition.
        """
        self.claim(table)
        column, attached = table.partition_by, attached or {}
        attachments = {
            Table(t.name, f"{t.ddl}, {column} string", column): data
            for t, data in attached.items()
        }
        with ScratchFolder(self.spark, self.path(table)) as scratch:

            def stage(target: Table, target_df: DataFrame) -> None:
                prepared_df = _prepare_for_write(
                    target, target_df, rebalance and target == table
                )
                prepared_df.write.parquet(
                    f"{scratch.folder}/{target.name}", partitionBy=column
                )

            def commit(name: str) -> bool:
                folder = f"{scratch.folder}/{table.name}/{name}"
                for attachment in attachments:
                    if scratch.exists(
                        source := f"{scratch.folder}/{attachment.name}/{name}"
                    ):
                        scratch.make_folder(f"{folder}/{_ATTACHED}")
                        scratch.move(source, f"{folder}/{_ATTACHED}/{attachment.name}")
                return self.storage.claim(folder, f"{self.path(table)}/{name}")

            run_concurrently(
                self.spark,
                [partial(stage, *item) for item in {table: df, **attachments}.items()],
            )
            commits = [
                partial(commit, name)
                for name in scratch.names(f"{scratch.folder}/{table.name}")
            ]
            return all(run_concurrently(self.spark, commits, with_jobs=False))

    def clear_partitions(self, table: Table, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions with an empty overwrite, which leaves no data files in them."""

        def truncate(folder: str) -> None:
            empty_df = self.spark.range(0).withColumn("part", F.lit(0))
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder, mode="overwrite", partitionBy="part")

        self.claim(table)
        folders = self._folders(table, partitions).values()
        run_concurrently(self.spark, [partial(truncate, folder) for folder in folders])

    def claim(self, table: Table) -> None:
        """Register a new table's directory as managed by this library. Raise if it contains unmanaged files."""
        marker = f"{self.root}/_tables/{table.name}"
        if self.storage.exists(marker):
            return
        if self.storage.names(self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} holds files that dealertally did not write"
            )
        self.storage.make_folder(marker)

    def _write(self, table: Table, df: DataFrame, rebalance: bool = False) -> None:
        self.claim(table)
        writer = _prepare_for_write(table, df, rebalance).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path(table), mode="overwrite", partitionBy=table.partition_by
        )

    def _files(self, folders: Mapping[Partition, str]) -> dict[Partition, list[str]]:
        return dict(
            zip(folders, self.storage.names_in(folders.values()).values(), strict=True)
        )

    def _folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        if partitions is not None and not partitions:
            return {}
        folders = {}
        for name in self.storage.names(self.path(table)):
            raw_value = unquote(name.removeprefix(f"{table.partition_by}="))
            value = {_NULL_FOLDER: None, _EMPTY_FOLDER: ""}.get(raw_value, raw_value)
            if partitions is None or value in partitions:
                folders[value] = f"{self.path(table)}/{name}"
        return folders


def _prepare_for_write(table: Table, df: DataFrame, rebalance: bool) -> DataFrame:
    """Conform ``df`` for writing. Rebalancing gives small partitions one file and splits large ones across tasks."""
    df = table.to_folders(table.conform(df))
    return df.hint("rebalance", table.partition_by) if rebalance else df
