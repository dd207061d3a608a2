"""Timestamped full snapshots of a source table and the pointer that publishes the latest one.

A load writes each row once, in the layout the reports read. Fact tables are partitioned by period. Credits and
sales can also be bucketed and sorted by the transaction key, so they join without a shuffle. Statistics the
reports need are computed during the load and stored in a metadata file alongside the data.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.functions.money import MONEY, TOTAL
from dealertally.operators.joins import MAX_ROWS_PER_KEY
from dealertally.session import run_concurrently
from dealertally.sources.exports import Exports, filter_periods, with_business_names
from dealertally.sources.profile import (
    Period,
    SliceProfile,
    feed_column,
    fingerprints,
    largest_transactions,
    profile_slices,
)
from dealertally.sources.schemas import (
    BUSINESS_NAMES,
    CONTROL_INPUTS,
    FACT_AMOUNTS,
    TRANSACTION_KEY,
)
from dealertally.sources.scratch import Lifetime, ScratchFolder, new_table_name
from dealertally.sources.warehouse import Table, Warehouse

TRANSACTION_TABLES = ("sales_activity", "credits")

# Minimum row count and share of the table for a period to justify its own file in every task that reads it.
LARGE_PERIOD_ROWS = 20_000
LARGE_PERIOD_SHARE = 0.01

_LOAD_ID_FORMAT = "%Y%m%dT%H%M%S.%f"
_METADATA_FILE = "_load.json"
_AUDIT_COLUMNS = ("insert_ts", "update_ts")
# Spark cannot bucket by a partition column, so the period is duplicated in the data files under this name.
_KEY_PERIOD = "key_period"


def _load_id(load_time: datetime) -> str:
    return load_time.astimezone(UTC).strftime(_LOAD_ID_FORMAT)


def _read_load_metadata(warehouse: Warehouse, name: str, load_id: str) -> dict:
    return warehouse.storage.read_note(
        f"{warehouse.root}/staging/{name}/load_id={load_id}/{_METADATA_FILE}"
    )


def _read_latest_pointer(warehouse: Warehouse, name: str) -> tuple[str, dict]:
    """Return the last published load ID and its pointer, which holds the schema and each feed's current load ID."""
    pointer_dir = f"{warehouse.root}/current/{name}"
    latest = max(warehouse.storage.names(pointer_dir), default="")
    return latest.removesuffix(".json"), (
        warehouse.storage.read_note(f"{pointer_dir}/{latest}") if latest else {}
    )


def _snapshot_table(source: Table, load_id: str) -> Table:
    ddl = f"{source.ddl}, insert_ts timestamp, update_ts timestamp"
    return Table(
        f"staging/{source.name}/load_id={load_id}",
        ddl,
        "period" if source.name in FACT_AMOUNTS else None,
    )


def _bucket_key(name: str) -> list[str]:
    """Return the transaction key using the table's physical column names."""
    physical_names = {"period": _KEY_PERIOD} | {
        business: raw for raw, business in BUSINESS_NAMES[name].items()
    }
    return [physical_names.get(column, column) for column in TRANSACTION_KEY]


def _repartition_small_periods(
    df: DataFrame, slices: Collection[SliceProfile]
) -> DataFrame:
    """Rebalance each small period into one output file without shuffling the large periods."""
    row_counts = {period: count for period, (count, _) in fingerprints(slices).items()}
    threshold = max(LARGE_PERIOD_ROWS, LARGE_PERIOD_SHARE * sum(row_counts.values()))
    if not (
        large_periods := [
            period
            for period, count in row_counts.items()
            if period and count >= threshold
        ]
    ):
        return df.hint("rebalance", "period")
    is_large = F.col("period").isin(large_periods)
    return df.where(is_large).union(
        df.where(~is_large | F.col("period").isNull()).hint("rebalance", "period")
    )


class StagedTable:
    """The staging history of one source table. Each feed of a fact table is published independently."""

    def __init__(self, warehouse: Warehouse, source: Table):
        self.name = source.name
        self._warehouse = warehouse
        self._source = source
        self._history = Table(f"staging/{self.name}", "load_id string", "load_id")

    def stage(
        self, df: DataFrame, load_time: datetime, num_buckets: int | None = None
    ) -> None:
        """Atomically append a full snapshot. Retries with the same ``load_time`` are idempotent."""
        warehouse = self._warehouse
        snapshot = self._copy(_load_id(load_time))
        if warehouse.storage.exists(warehouse.path(snapshot)):
            return
        warehouse.claim(self._history)
        snapshot_df = snapshot.conform(
            df.withColumns(dict.fromkeys(_AUDIT_COLUMNS, F.lit(load_time)))
        )
        with ScratchFolder(warehouse.spark, warehouse.path(self._history)) as scratch:
            temp_warehouse = Warehouse(warehouse.spark, scratch.folder)

            def profile_and_write() -> list[SliceProfile]:
                slices = profile_slices(df)
                self._write(
                    snapshot,
                    snapshot_df,
                    temp_warehouse.rows_path(snapshot),
                    num_buckets,
                    slices,
                )
                return slices

            slices, max_sizes = run_concurrently(
                warehouse.spark,
                [profile_and_write, partial(self._largest_transactions, df)],
            )
            metadata = {
                "slices": slices,
                "largest_transactions": list(max_sizes.items()),
                "buckets": num_buckets,
            }
            scratch.write_note(
                f"{temp_warehouse.path(snapshot)}/{_METADATA_FILE}", metadata
            )
            warehouse.storage.claim(
                temp_warehouse.path(snapshot), warehouse.path(snapshot)
            )

    def publish(self) -> None:
        """Point each feed to the latest snapshot that has rows for it. No data is moved."""
        storage = self._warehouse.storage
        pointer_dir = f"{self._warehouse.root}/current/{self.name}"
        published_id, pointer = _read_latest_pointer(self._warehouse, self.name)
        if pending := self._feeds_by_load(after=published_id):
            loads = dict(pointer.get("loads", ())) | {
                feed: load_id for load_id, feeds in pending.items() for feed in feeds
            }
            storage.write_note(
                f"{pointer_dir}/_draft",
                {"ddl": self._source.ddl, "loads": list(loads.items())},
            )
            storage.move(f"{pointer_dir}/_draft", f"{pointer_dir}/{max(pending)}.json")

    def current(self) -> DataFrame:
        """Return the published rows, including audit columns."""
        return CurrentTable(self._warehouse, self.name).rows()

    def history(self) -> DataFrame:
        snapshots = (
            self._warehouse.read(self._copy(load_id))
            for load_id in self._warehouse.built_partitions(self._history)
        )
        return reduce(
            DataFrame.union, snapshots, self._copy("").empty(self._warehouse.spark)
        )

    def load_times(self) -> list[datetime]:
        """Return the load times of non-empty snapshots, oldest first."""
        load_ids = (
            load_id for load_id, feeds in self._feeds_by_load().items() if feeds
        )
        return sorted(
            datetime.strptime(load_id, _LOAD_ID_FORMAT).replace(tzinfo=UTC)
            for load_id in load_ids
        )

    def copy(self, load_time: datetime) -> DataFrame:
        """Return the snapshot for ``load_time`` without audit columns."""
        return self._warehouse.read(self._copy(_load_id(load_time))).drop(
            *_AUDIT_COLUMNS
        )

    def control_totals(self) -> DataFrame:
        """Return the row count and total amount per snapshot and feed, for reconciliation with the source system."""
        history = self.history()
        amount_columns = [
            name for name in FACT_AMOUNTS.values() if name in history.columns
        ]
        amount = F.col(amount_columns[0]) if amount_columns else F.lit(None).cast(MONEY)
        return history.groupBy(
            F.lit(self.name).alias("table_name"),
            feed_column(history).alias("feed"),
            *_AUDIT_COLUMNS,
        ).agg(
            F.count("*").alias("row_count"), F.sum(amount).cast(TOTAL).alias("amount")
        )

    def _feeds_by_load(self, after: str = "") -> dict[str, set[str]]:
        load_ids = sorted(
            load_id
            for load_id in self._warehouse.built_partitions(self._history)
            if load_id > after
        )
        metadata_by_load = {
            load_id: _read_load_metadata(self._warehouse, self.name, load_id)
            for load_id in load_ids
        }
        return {
            load_id: {SliceProfile(*raw).feed for raw in meta["slices"]}
            for load_id, meta in metadata_by_load.items()
        }

    def _copy(self, load_id: str) -> Table:
        return _snapshot_table(self._source, load_id)

    def _largest_transactions(self, df: DataFrame) -> dict[Period, int]:
        return (
            largest_transactions(with_business_names(self.name, df))
            if self.name in TRANSACTION_TABLES
            else {}
        )

    def _write(
        self,
        snapshot: Table,
        df: DataFrame,
        path: str,
        num_buckets: int | None,
        slices: list[SliceProfile],
    ) -> None:
        if num_buckets and self.name in TRANSACTION_TABLES:
            key = _bucket_key(self.name)
            df = snapshot.to_folders(df.withColumn(_KEY_PERIOD, F.col("period")))
            # One file per period and bucket, unless adaptive execution splits a skewed partition.
            df = df.withColumn("bucket", F.pmod(F.hash(*key), F.lit(num_buckets))).hint(
                "rebalance", "period", "bucket"
            )
            writer = (
                df.drop("bucket")
                .write.partitionBy("period")
                .bucketBy(num_buckets, *key)
                .sortBy(*key)
            )
            location = self._warehouse.storage.absolute(path)
            with Lifetime(df.sparkSession):
                writer.saveAsTable(
                    new_table_name(f"staging_{self.name}"), "parquet", path=location
                )
        elif snapshot.partition_by:
            _repartition_small_periods(snapshot.to_folders(df), slices).write.parquet(
                path, partitionBy="period"
            )
        else:
            df.write.parquet(path)


class CurrentTable:
    """The published version of a table, pinned at construction time and unaffected by later loads."""

    def __init__(self, warehouse: Warehouse, name: str):
        _, pointer = _read_latest_pointer(warehouse, name)
        if not pointer:
            raise FileNotFoundError(
                f"{name} has never been published in {warehouse.root}"
            )
        self._warehouse = warehouse
        self._source = Table(name, pointer["ddl"])
        self._loads = dict(pointer["loads"])
        self._notes = {
            load_id: _read_load_metadata(warehouse, name, load_id)
            for load_id in set(self._loads.values())
        }

    def slices(self) -> list[SliceProfile]:
        profiles = (
            (load_id, SliceProfile(*raw))
            for load_id, meta in self._notes.items()
            for raw in meta["slices"]
        )
        return [
            profile
            for load_id, profile in profiles
            if self._loads[profile.feed] == load_id
        ]

    def largest_transaction(self, periods: Collection[Period] | None) -> int:
        def get_max_size(metadata: dict) -> int:
            sizes = (
                size
                for period, size in metadata["largest_transactions"]
                if periods is None or period in periods
            )
            return max(sizes, default=0)

        return sum(map(get_max_size, self._notes.values()))

    def rows(self) -> DataFrame:
        return self._stacked(
            {
                load_id: self._warehouse.read(_snapshot_table(self._source, load_id))
                for load_id in self._notes
            }
        )

    def has_buckets(self) -> bool:
        return all(metadata["buckets"] for metadata in self._notes.values())

    def bucketed(self) -> DataFrame:
        """Return the published rows via external tables, since Spark reads bucketing metadata only from the catalog."""
        spark = self._warehouse.spark
        key = ", ".join(_bucket_key(self._source.name))
        snapshots = {}
        for load_id, metadata in self._notes.items():
            snapshot = _snapshot_table(self._source, load_id)
            name = new_table_name(f"current_{self._source.name}")
            spark.sql(
                f"""CREATE TABLE {name} ({snapshot.ddl}, {_KEY_PERIOD} string) USING parquet PARTITIONED BY (period)
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata["buckets"]} BUCKETS LOCATION {{location}}""",
                location=self._warehouse.storage.absolute(
                    self._warehouse.path(snapshot)
                ),
            )
            spark.catalog.recoverPartitions(name)
            snapshots[load_id] = snapshot.from_folders(spark.table(name))
        return (
            self._stacked(snapshots)
            if snapshots
            else self.rows().withColumn(_KEY_PERIOD, F.col("period"))
        )

    def _stacked(self, snapshots: dict[str, DataFrame]) -> DataFrame:
        """Union the snapshots, excluding from each the feeds superseded by a newer load."""
        dfs = []
        for load_id, df in snapshots.items():
            superseded_feeds = [
                feed
                for feed, current_load_id in self._loads.items()
                if current_load_id > load_id
            ]
            dfs.append(
                df.where(~feed_column(df).isin(superseded_feeds))
                if superseded_feeds
                else df
            )
        return reduce(
            DataFrame.unionByName,
            dfs or [_snapshot_table(self._source, "").empty(self._warehouse.spark)],
        )


class PublishedExports(Exports):
    """The published tables of a warehouse. Statistics are read from load metadata without running Spark jobs.

    The control inputs are never staged and come from ``unstaged``.
    """

    def __init__(self, warehouse: Warehouse, unstaged: Exports):
        self._current = cache(partial(CurrentTable, warehouse))
        self._bucketed = cache(lambda name: self._current(name).bucketed())
        super().__init__(
            lambda name: (
                unstaged.raw(name)
                if name in CONTROL_INPUTS
                else self._current(name).rows().drop(*_AUDIT_COLUMNS)
            )
        )

    def fingerprints(
        self, name: str, periods: Collection[Period] | None = None
    ) -> dict[Period, tuple[int, int]]:
        return fingerprints(
            profile
            for profile in self._current(name).slices()
            if periods is None or profile.period in periods
        )

    def largest_transaction(
        self, name: str, periods: Collection[Period] | None = None
    ) -> int:
        return self._current(name).largest_transaction(periods)

    def by_transaction(
        self, name: str, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Read a table for joining on the transaction key, using bucketing where available.

        Each bucket is read by one task. If either table has a skewed key, both are read without bucketing so
        Spark can split the skewed partition.
        """
        is_skewed = any(
            self.largest_transaction(table, periods) > MAX_ROWS_PER_KEY
            for table in TRANSACTION_TABLES
        )
        if is_skewed or not self._current(name).has_buckets():
            return super().by_transaction(name, periods)
        df = filter_periods(self._bucketed(name), periods).drop(
            "period", *_AUDIT_COLUMNS
        )
        return with_business_names(name, df.withColumnRenamed(_KEY_PERIOD, "period"))
