"""Run trigger ledger. A trigger arrives whenever the commission system finishes calculating a period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.functions.periods import MONTHLY, is_mid_monthly, is_monthly
from dealertally.operators.merge import flag_matched, insert_missing, update_matched
from dealertally.operators.versions import first_per_key
from dealertally.run import Run
from dealertally.sources.ledger import Ledger
from dealertally.sources.schemas import SCHEMAS
from dealertally.sources.warehouse import Table

_TRIGGER_SCHEMA = SCHEMAS["run_triggers"]
_ENTRY_SCHEMA = f"{_TRIGGER_SCHEMA}, run_flag string, status string, insert_ts timestamp, update_ts timestamp"


def trigger_order() -> list[Column]:
    """Return the sort order for triggers: oldest first, null timestamps last."""
    return [
        F.asc_nulls_last(column)
        for column in ("run_timestamp", "run_id", "period_name")
    ]


def deduplicate_triggers(triggers: DataFrame) -> DataFrame:
    return first_per_key(triggers, ["run_id"], trigger_order())


def filter_triggers_by_kind(triggers: DataFrame, kind: str) -> DataFrame:
    """Return the MONTHLY or MID MONTHLY triggers whose trimmed period name is a valid label for that kind."""
    is_valid_label = is_monthly if kind == MONTHLY else is_mid_monthly
    trimmed = triggers.withColumn("period_name", F.trim("period_name"))
    return trimmed.where(
        (F.upper("period_type") == kind) & is_valid_label(F.col("period_name"))
    )


class TriggerLedger:
    """Tracks pending and completed triggers. Changed rows are timestamped with the run time.

    Each ``kind`` of period close has its own ledger; a ledger with no kind accepts all triggers.
    """

    def __init__(self, run: Run, kind: str | None = None):
        prefix = f"{kind.lower().replace(' ', '')}_" if kind else ""
        self._kind = kind
        self._ledger = Ledger(
            run.warehouse, Table(f"control/{prefix}triggers", _ENTRY_SCHEMA)
        )
        self._started = Ledger(
            run.warehouse,
            Table(
                f"control/{prefix}started_runs", f"{_TRIGGER_SCHEMA}, started string"
            ),
        )
        self._run_time = run.settings.run_time
        self._stamp = F.lit(run.settings.run_time)

    def take_in(
        self, incoming: DataFrame, history_before: datetime | None = None
    ) -> None:
        """Insert triggers with a new ``run_id`` as pending.

        On the initial load, runs triggered before ``history_before`` are inserted as completed because
        they were processed before this ledger existed.
        """
        pending_values = {"run_flag": F.lit("N"), "status": F.lit("Pending")}
        entries = (
            filter_triggers_by_kind(incoming, self._kind) if self._kind else incoming
        )
        entries = entries.withColumns(
            {**pending_values, "insert_ts": self._stamp, "update_ts": self._stamp}
        )
        if history_before and not self._ledger.exists():
            entries = self._completed(
                entries, incoming.where(F.col("run_timestamp") < F.lit(history_before))
            )
        self._ledger.update(
            lambda existing: insert_missing(existing, entries, ["run_id"])
        )

    def pending(self) -> DataFrame:
        return self._ledger.read().where(F.col("run_flag") == "N")

    def start_next(self) -> DataFrame:
        """Record the oldest pending trigger as a started run and return it (at most one row).

        ``started`` is the ISO 8601 run time of the first attempt and is preserved across restarts.
        """
        oldest = self._oldest_pending().withColumn(
            "started", F.lit(self._run_time.isoformat())
        )
        started = self._started.update(
            lambda existing: insert_missing(existing, oldest, ["run_id"])
        )
        return started.join(oldest, "run_id", "left_semi")

    def complete(self, runs: DataFrame) -> DataFrame:
        """Mark all triggers with the given ``run_id`` values as completed and return the ledger."""
        return self._ledger.update(lambda existing: self._completed(existing, runs))

    def overview(self) -> DataFrame:
        """Return the ledger with ``is_next`` set on the triggers of the oldest pending run."""
        return flag_matched(
            self._ledger.read(), self._oldest_pending(), ["run_id"], "is_next"
        )

    def _oldest_pending(self) -> DataFrame:
        return self.pending().orderBy(*trigger_order()).limit(1)

    def _completed(self, triggers: DataFrame, runs: DataFrame) -> DataFrame:
        completed_values = {
            "run_flag": F.lit("Y"),
            "status": F.lit("Completed"),
            "update_ts": self._stamp,
        }
        return update_matched(triggers, runs, ["run_id"], completed_values)
