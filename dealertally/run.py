"""Run context shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from dealertally.session import apply_tuning
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import Exports, filter_periods
from dealertally.sources.scratch import new_temp_folder
from dealertally.sources.snapshots import PublishedExports
from dealertally.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class Run:
    """A job's source tables, target warehouse and settings."""

    exports: Exports
    warehouse: Warehouse
    settings: Settings = DEFAULTS

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ) -> Run:
        apply_tuning(spark)
        warehouse = Warehouse(spark, settings.warehouse or new_temp_folder(spark))
        if settings.source_format == "table":
            exports = Exports.in_catalog(spark, source_dir)
        else:
            exports = Exports.in_folder(spark, source_dir, settings.source_format)
        return cls(
            (
                PublishedExports(warehouse, exports)
                if settings.from_last_load
                else exports
            ),
            warehouse,
            settings,
        )

    @classmethod
    def on_warehouse(cls, warehouse: Warehouse) -> Run:
        """Create a run that reads only from the warehouse."""
        return cls.open(
            warehouse.spark,
            warehouse.root,
            Settings(warehouse=warehouse.root, from_last_load=True),
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def with_settings(self, **overrides) -> Run:
        return replace(self, settings=replace(self.settings, **overrides))

    def for_periods(self, periods: Iterable[str | None]) -> Run:
        return self.with_settings(periods=tuple(periods))

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this run's periods."""
        return filter_periods(df, self.settings.periods)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a report's partitions for this run's periods with ``df`` and read them back."""
        self.warehouse.replace_partitions(
            table, self.in_scope(df), self.settings.periods
        )
        return self.stored(table)

    def stored(self, table: Table) -> DataFrame:
        """Read a stored report for this run's periods."""
        return self.warehouse.read(table, self.settings.periods)
