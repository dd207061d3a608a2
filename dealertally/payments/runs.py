"""Append-only ledgers in which each period is written exactly once, as one numbered run."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.functions.money import or_zero
from dealertally.operators.joins import lookup_join
from dealertally.sources.ledger import Ledger
from dealertally.sources.warehouse import Table, Warehouse

NUMBER_DIGITS = 6


class RunLedger:
    """A table partitioned by run number, with a registry that maps each number to its period.

    Numbers are registered before any row is appended, which makes retries idempotent: after a failure at any
    point, a period keeps its number and only the missing runs are added. If two writers run concurrently, the
    later one renumbers its periods, so no number is assigned twice and no period is booked twice.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._table = table
        self._number = table.partition_by
        ddl = f"{self._number} string, period string"
        self._register = Ledger(warehouse, Table(f"{table.name}_runs", ddl))

    def runs(self) -> DataFrame:
        """Return the number and period of every run, including runs that predate the registry."""
        if self._register.exists():
            return self._register.read()
        return (
            self._warehouse.read(self._table).select(self._number, "period").distinct()
        )

    def booked_periods(self) -> list[str]:
        """Return the periods whose run has been written, not just registered."""
        return list(dict.fromkeys(self._booked().values()))

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the ledger, optionally filtered to the runs of the given periods."""
        return self._warehouse.read(
            self._table, None if periods is None else self._booked(periods)
        )

    def pinned(
        self, attachment: Table, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the rows attached to the runs, optionally filtered to the runs of the given periods."""
        return self._warehouse.read_attached(
            self._table, attachment, self._booked(periods)
        )

    def append(
        self,
        df: DataFrame,
        due_dates: DataFrame,
        attachments: Mapping[Table, DataFrame] | None = None,
        made_from: DataFrame | None = None,
    ) -> None:
        """Append a run for each unbooked period in ``df``, continuing from the highest run number.

        Args:
            df: Rows to append. Evaluated twice, so either materialize them first or pass ``made_from``.
            due_dates: One ``due`` value per ``period``, used to order the new runs (nulls last).
                Periods missing from it are skipped.
            attachments: Additional rows, keyed by ``period``, that are committed atomically with that period's run.
            made_from: A source with the same due periods as ``df``, scanned instead of it to find those periods.
        """
        periods = (df if made_from is None else made_from).select("period").distinct()
        due_periods = due_dates.join(periods, "period", "left_semi")

        def with_new_runs(registered: DataFrame) -> DataFrame:
            runs = registered if self._register.exists() else self.runs()
            return runs.unionByName(
                self._numbered(due_periods.join(runs, "period", "left_anti"), runs)
            )

        runs = self._register.update(with_new_runs)
        missing_runs = runs.where(
            ~F.col(self._number).isin(self._warehouse.partitions(self._table))
        )
        with_run_number = partial(
            lookup_join, table=missing_runs, on="period", how="inner"
        )
        attached = {
            table: with_run_number(attachment_df)
            for table, attachment_df in (attachments or {}).items()
        }
        self._warehouse.add_partitions(self._table, with_run_number(df), attached)

    def _booked(self, periods: Collection[str] | None = None) -> dict[str, str]:
        """Return a mapping of run number to period for the stored runs."""
        stored_numbers = set(self._warehouse.built_partitions(self._table))
        runs = (
            self.runs().dropna().select(self._number, "period").collect()
            if stored_numbers
            else ()
        )
        selected_runs = (
            run for run in runs if periods is None or run.period in periods
        )
        return {
            number: period
            for number, period in selected_runs
            if number in stored_numbers
        }

    def _numbered(self, new_periods: DataFrame, runs: DataFrame) -> DataFrame:
        """Assign run numbers to new periods (one row each), continuing from the highest all-digit number in use."""
        existing = F.col(self._number)
        max_number = runs.select(
            F.max(F.when(existing.rlike(r"^\d+\z"), existing.try_cast("decimal(38,0)")))
        ).scalar()
        sorted_periods = F.sort_array(
            F.collect_list(F.struct(F.isnull("due"), "due", "period"))
        )
        number = (or_zero(max_number) + F.col("place") + 1).cast("string")
        padded = F.when(
            F.length(number) > NUMBER_DIGITS, F.raise_error("run numbers are used up")
        ).otherwise(F.lpad(number, NUMBER_DIGITS, "0"))
        ranked = new_periods.agg(sorted_periods.alias("queue")).select(
            F.posexplode("queue").alias("place", "entry")
        )
        return ranked.select(padded.alias(self._number), "entry.period")
