"""Tables maintained incrementally by streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealertally.operators.versions import first_per_key
from dealertally.run import Run
from dealertally.session import set_conf_defaults
from dealertally.sources.exports import Exports, read_file_stream
from dealertally.sources.schemas import SCHEMAS
from dealertally.sources.warehouse import Table, Warehouse

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # There is one state store per partition and operator, and each would preallocate disk space it may never use.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stream_exports(spark: SparkSession, folder: str) -> Exports:
    """Expose each table as a Parquet file stream over ``<folder>/<name>.parquet/``."""
    return Exports(
        lambda name: read_file_stream(spark, f"{folder}/{name}.parquet", SCHEMAS[name])
    )


def follow(
    run: Run,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch and checkpoints in the warehouse under ``name``."""
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{run.warehouse.root}/live/_progress/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(write_batch)
        .start()
    )


class StreamingSink(ABC):
    """Base class for persisted datasets maintained by a streaming query."""

    @abstractmethod
    def start(
        self, run: Run, arrivals: Exports, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if no interval is given."""

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows."""

    def catch_up(self, run: Run, arrivals: Exports | None) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the current rows."""
        self.start(run, arrivals).awaitTermination()
        return self.read(run.warehouse)


@dataclass(frozen=True)
class LiveTable(StreamingSink):
    """A merge-on-read table maintained by a stream, with its checkpoint and state stored alongside it.

    Each micro-batch writes only its changed rows to its own partition, and reads select the latest row
    per key. Write cost therefore scales with the changes rather than the table size, and a batch replayed
    after a restart simply overwrites its partition. Partitions are reused round-robin, so their number
    stays bounded.

    Attributes:
        keys: The upsert key columns. A newer row replaces an older one with the same key.
        query: Builds the stream of changed rows from the run and the source streams.
        compact_every: How often, in batches, to compact the completed batches into one partition.
    """

    name: str
    ddl: str
    keys: Sequence[str]
    query: Callable[[Run, Exports], DataFrame]
    compact_every: int = 50

    @cached_property
    def _changes(self) -> Table:
        return Table(
            f"live/{self.name}", f"{self.ddl}, batch bigint, slot string", "slot"
        )

    def start(
        self, run: Run, arrivals: Exports, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session configures another provider."""
        set_conf_defaults(run.spark, _ROCKSDB_STATE_CONF)
        return follow(
            run,
            self.name,
            self.query(run, arrivals),
            partial(self._store_batch, run.warehouse),
            interval,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._per_key(warehouse.read(self._changes)).drop("batch", "slot")

    def _per_key(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self.keys, [F.desc("batch")])

    def _store_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        slot = str(batch_id % (self.compact_every + 1))
        changes_df = batch_df.withColumns(
            {"batch": F.lit(batch_id), "slot": F.lit(slot)}
        )
        warehouse.replace_partitions(self._changes, changes_df, [slot])
        if batch_id and batch_id % self.compact_every == 0:
            self._compact(
                warehouse,
                f"folded{batch_id // self.compact_every % 2}",
                unfinished=slot,
            )

    def _compact(self, warehouse: Warehouse, slot: str, unfinished: str) -> None:
        """Compact all earlier partitions into ``slot``, clearing them only after the write completes."""
        source_slots = set(warehouse.partitions(self._changes)) - {slot, unfinished}
        compacted_df = self._per_key(
            warehouse.read(self._changes, source_slots)
        ).withColumn("slot", F.lit(slot))
        warehouse.append_partitions(self._changes, compacted_df, rebalance=False)
        warehouse.clear_partitions(self._changes, source_slots)
