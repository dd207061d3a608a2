"""Materialized reports with source change detection for incremental refresh.

Each period partition stores a checksum: a hash of the fingerprints of all source rows that can affect that
period, plus the relevant settings. A period is stale if and only if its stored checksum differs from the one
computed from the current sources. The checksum is written after the data and removed when the data is
overwritten, so partitions left by an interrupted run are rebuilt rather than mistaken for up to date.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.sources.profile import Period
from dealertally.sources.warehouse import Table, Warehouse

ReportBuilder = Callable[[Run], DataFrame]


@dataclass(frozen=True)
class Sources:
    """All inputs that a report depends on, apart from the run time.

    Attributes:
        facts: Fact tables, read only for the source periods that ``reach`` returns for a report period.
        lookups: Lookup tables, read in full for every period.
        settings: Names of ``Settings`` fields.
    """

    facts: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    reach: Callable[[Period], Sequence[Period]] = lambda period: [period]

    def stamps(self, run: Run, built_periods: Collection[Period]) -> dict[Period, str]:
        """Return a checksum per run period, defaulting to ``built_periods`` plus all periods with fact data."""
        periods, config = run.settings.periods, {
            name: getattr(run.settings, name) for name in self.settings
        }
        lookups = [
            *self.lookups,
            *["event_types"] * config.get("registered_events_only", False),
        ]
        source_periods = (
            None
            if periods is None
            else {source for period in periods for source in self.reach(period)}
        )
        inputs = dict.fromkeys(self.facts, source_periods) | dict.fromkeys(lookups)
        results = run_concurrently(
            run.spark,
            [partial(run.exports.fingerprints, *args) for args in inputs.items()],
        )
        fingerprints = dict(zip(inputs, results, strict=True))
        shared_inputs = config, [
            sorted(fingerprints[name].values()) for name in lookups
        ]

        def compute_checksum(period: Period) -> str:
            fact_fingerprints = [
                fingerprints[name].get(source)
                for name in self.facts
                for source in self.reach(period)
            ]
            return hashlib.sha256(
                json.dumps([shared_inputs, fact_fingerprints]).encode()
            ).hexdigest()

        if periods is None:
            periods = [
                *built_periods,
                *[period for name in self.facts for period in fingerprints[name]],
            ]
        return {period: compute_checksum(period) for period in periods}


@dataclass(frozen=True)
class Report:
    """A table partitioned by period, with a ``build`` function that computes a run's periods from ``sources``.

    Attributes:
        amount: The column whose sum is the report's control total.
        final: Returns the finalized periods, which are never rebuilt even if their sources change.
    """

    table: Table
    build: ReportBuilder
    sources: Sources
    amount: str | None = None
    final: Callable[[Warehouse], Collection[Period]] = lambda warehouse: ()

    @property
    def name(self) -> str:
        return self.table.name.rpartition("/")[2]

    def outdated(self, run: Run) -> list[Period]:
        """Return the run's periods that were never built or whose sources have changed since the last build."""
        return self._outdated(run, self._stamps(run))

    def refresh(
        self,
        run: Run,
        force: Collection[Period] = (),
        build: ReportBuilder | None = None,
    ) -> list[Period]:
        """Rebuild the run's periods that are stale or listed in ``force`` in one pass, and return those periods.

        ``build`` overrides the default builder and must produce the same rows.
        """
        checksums = self._stamps(run)
        to_refresh = {*self._outdated(run, checksums), *force}
        self._replace(
            run,
            {p: checksum for p, checksum in checksums.items() if p in to_refresh},
            build or self.build,
        )
        return [period for period in checksums if period in to_refresh]

    def rebuild(self, run: Run) -> DataFrame:
        """Rebuild the run's periods, stale or not, and return the stored rows. Finalized periods are unchanged."""
        if run.settings.warehouse or self.final(run.warehouse):
            self._replace(run, self._stamps(run), self.build)
            return run.stored(self.table)
        # A temporary single-job warehouse is never refreshed, so skip fingerprinting the sources.
        return run.store(self.table, self.build(run))

    def build_times(self, run: Run) -> dict[Period, str]:
        """Return the ISO 8601 run time of the last build for each of the run's periods with a stored checksum."""
        markers = run.warehouse.marks(self.table, run.settings.periods)
        return {period: marker.partition("_")[2] for period, marker in markers.items()}

    def _stamps(self, run: Run) -> dict[Period, str]:
        checksums = self.sources.stamps(run, run.warehouse.built_partitions(self.table))
        finalized = self.final(run.warehouse)
        return {
            period: checksum
            for period, checksum in checksums.items()
            if period not in finalized
        }

    def _outdated(self, run: Run, checksums: dict[Period, str]) -> list[Period]:
        markers = run.warehouse.marks(self.table, checksums)
        return [
            period
            for period, checksum in checksums.items()
            if not markers.get(period, "").startswith(checksum)
        ]

    def _replace(
        self, run: Run, checksums: dict[Period, str], build: ReportBuilder
    ) -> None:
        if checksums:
            run, built_at = (
                run.for_periods(checksums),
                run.settings.run_time.isoformat(),
            )
            run.warehouse.replace_partitions(
                self.table, run.in_scope(build(run)), checksums
            )
            run.warehouse.mark(
                self.table,
                {
                    period: f"{checksum}_{built_at}"
                    for period, checksum in checksums.items()
                },
            )
