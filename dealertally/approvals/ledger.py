"""Audit ledger of approvals and tracking of approved sequence numbers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dealertally.approvals.mails import (
    extract_message_text,
    repartition_and_parse,
    quarantine_corrupt,
)
from dealertally.approvals.subjects import (
    filter_valid_periods,
    latest_approval_order,
    parse_subjects,
)
from dealertally.control.counters import COUNTER_KEY, record_latest_sequences
from dealertally.functions.periods import with_period_parts
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.merge import flag_matched
from dealertally.operators.versions import first_per_key, latest_version
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.sources.inbox import FILE_KEY, read_approval_emails
from dealertally.sources.ledger import Journal, Ledger
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Files can be redelivered and file names can be reused, so an email is identified by this composite key.
APPROVAL_KEY = ["source_file", "mail_received_time"]

# Steps triggered by an approval. Each step tracks its processed state independently.
PAYMENT, FINANCE = "payment", "finance"

APPROVALS = Table(
    "control/approvals",
    """source_file string, landed_ts timestamp, mail_received_time timestamp, mail_from string,
    mail_subject string, period string, file_sequence string, run_period string, mail_body string,
    insert_ts timestamp, first_intake bigint, intake bigint""",
    "intake",
)
_PROCESSED_FILES = Table(
    "control/read_files",
    "source_file string, landed_ts timestamp, intake bigint",
    "intake",
)
_CLOSING_SCHEMA = "source_file string, through_intake bigint"
_CURRENT_SCHEMA = """source_file string, landed_ts timestamp, mail_received_time timestamp, file_sequence string,
    period string, kind string, month_start date, through_intake bigint"""


class ApprovalLedger:
    """Tracks which approvals a ``step`` has processed. New rows are stamped with the run time.

    Emails are append-only and processed state is stored in a small, separate high-water mark table, so update
    cost does not grow with inbox history. A stream may ingest files while a run processes approvals.
    """

    def __init__(self, run: Run, step: str = PAYMENT):
        self._run = run
        self._step = step
        self._mails = Journal(run.warehouse, APPROVALS, APPROVAL_KEY)
        self._read_files = Journal(run.warehouse, _PROCESSED_FILES, FILE_KEY)
        self._closings = Ledger(
            run.warehouse, Table(f"control/{step}_closings", _CLOSING_SCHEMA)
        )
        self._current = Ledger(
            run.warehouse, Table(f"control/{step}_current_approval", _CURRENT_SCHEMA)
        )
        self._started: DataFrame | None = None

    def take_in(self, approvals: DataFrame) -> None:
        """Append new emails as unprocessed. Existing entries are left unchanged, so none is ever reopened.

        A delivery that predates all recorded deliveries of the same email is also appended and shares their state.
        """
        settings = self._run.settings
        entry_cols = {
            "mail_body": extract_message_text("mail_body", settings),
            "insert_ts": F.lit(settings.run_time),
        }

        def select_new_entries(existing: DataFrame) -> DataFrame:
            first_seen_aggs = F.min("landed_ts").alias("first_landed_ts"), F.min(
                "intake"
            ).alias("first_intake")
            candidates = conditional_lookup_join(
                approvals,
                existing.groupBy(*APPROVAL_KEY).agg(*first_seen_aggs),
                APPROVAL_KEY,
                nulls_equal=True,
            )
            return candidates.where(
                "first_landed_ts IS NULL OR landed_ts < first_landed_ts"
            ).withColumns(entry_cols)

        self._mails.add(select_new_entries)

    def take_in_files(self, files: DataFrame) -> None:
        """Parse each file not yet ingested once, record the approvals and quarantine corrupt files."""
        run = self._run
        with ScratchFolder(run.spark) as scratch:
            emails = scratch.keep(
                repartition_and_parse(self._read_files.unknown(files))
            )
            if not emails.isEmpty():
                approvals = parse_subjects(emails, run.settings.approval_subject)
                run_concurrently(
                    run.spark,
                    [
                        lambda: self.take_in(approvals),
                        lambda: quarantine_corrupt(run, emails),
                    ],
                )
                self._read_files.add_unknown(emails)

    def entries(self) -> DataFrame:
        """Return every recorded email delivery, with ``processed`` set to Y or N."""
        processed = F.when(
            F.coalesce("first_intake", "intake") <= F.col("through_intake"), "Y"
        ).otherwise("N")
        with_watermarks = lookup_join(
            self._mails.read(), self._closings.read(), "source_file"
        )
        return with_watermarks.withColumn("processed", processed).drop(
            "first_intake", "intake", "through_intake"
        )

    def mails(self) -> DataFrame:
        """Return the earliest delivery of each email (``first_landed_ts``), regardless of ingestion order."""
        earliest = first_per_key(self.entries(), APPROVAL_KEY, [F.asc("landed_ts")])
        return earliest.withColumnRenamed("landed_ts", "first_landed_ts")

    def pending(self) -> DataFrame:
        """Return a snapshot of the unprocessed entries. Closing it does not affect entries ingested afterwards."""
        last_batch = F.lit(self._mails.last_batch())
        with_watermarks = lookup_join(
            self._mails.read().where(F.col("intake") <= last_batch),
            self._closings.read(),
            "source_file",
        )
        unprocessed = with_watermarks.where(
            "coalesce(first_intake, intake) > coalesce(through_intake, 0)"
        )
        return unprocessed.withColumn("through_intake", last_batch)

    def next_approval(self) -> DataFrame:
        """Return the latest ``pending`` email with a parseable subject (at most one row)."""
        return (
            self.pending()
            .where(F.col("run_period").isNotNull())
            .orderBy(*latest_approval_order())
            .limit(1)
        )

    def finished_files(self) -> DataFrame:
        """Return the ingested file deliveries for which every email with the same file name is processed."""
        ingested_files = self._read_files.read().select(*FILE_KEY)
        file_status = (
            self.entries()
            .groupBy("source_file")
            .agg(F.bool_and(F.col("processed") == "Y").alias("finished"))
        )
        return lookup_join(
            ingested_files, file_status.where("finished"), "source_file", "left_semi"
        )

    def start_next(self) -> Row | None:
        """Ingest the inbox, store the next approval as ``current`` and return it if it has a valid period.

        Nothing is written if the inbox is empty.
        """
        files = read_approval_emails(self._run)
        if files.isEmpty():
            return None
        self.take_in_files(files)
        approval = with_period_parts(self.next_approval(), "period").withColumn(
            "period", F.col("period_name")
        )
        self._started = self._current.commit(approval)
        approval_row = self._started.first()
        if approval_row is None or approval_row.period is None:
            reason = (
                f"{approval_row.source_file} names no period"
                if approval_row
                else "no approval waits"
            )
            logger.warning("no %s run: %s", self._step, reason)
            return None
        return approval_row

    def current(self) -> DataFrame:
        """Return the approval started by this instance, falling back to the last one started by any run."""
        return self._current.read() if self._started is None else self._started

    def close(self, approvals: DataFrame) -> DataFrame:
        """Mark ``pending`` approvals as processed and return the updated ``entries``.

        This also covers all entries that had the same file names when the snapshot was taken.
        """

        def advance_watermarks(watermarks: DataFrame) -> DataFrame:
            combined = watermarks.union(approvals.select(*watermarks.columns))
            return combined.groupBy("source_file").agg(
                F.max("through_intake").alias("through_intake")
            )

        self._closings.update(advance_watermarks)
        return self.entries()

    def overview(self) -> DataFrame:
        """Return ``entries`` with ``is_next`` flagging the approval that the next run will process."""
        return flag_matched(self.entries(), self.next_approval(), FILE_KEY, "is_next")


def record_approved_sequences(warehouse: Warehouse, approvals: DataFrame) -> DataFrame:
    """Set the current sequence number per invoice type and month from the most recently delivered approval."""
    valid_approvals = filter_valid_periods(approvals).where(
        F.length("file_sequence") <= 9
    )
    updates = valid_approvals.withColumns(
        {
            "extract_name": F.translate("kind", " ", "_"),
            "extract_month": F.col("month_number"),
            "seq_num": F.col("file_sequence").try_cast("int"),
        }
    )
    return record_latest_sequences(
        warehouse, latest_version(updates, COUNTER_KEY, ["landed_ts", "source_file"])
    )
