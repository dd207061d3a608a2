"""Streaming ingestion of approval files into the ledger shared by the payment and finance runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealertally.approvals.ledger import ApprovalLedger
from dealertally.run import Run
from dealertally.sources.exports import Exports
from dealertally.sources.inbox import Inbox, read_approval_emails
from dealertally.sources.warehouse import Warehouse
from dealertally.streaming.live_table import StreamingSink, follow


class ApprovalIntake(StreamingSink):
    """Ingests each approval email exactly once.

    The ledger handles deduplication, so the stream is stateless, replaying a micro-batch is a no-op, and batch
    runs can ingest the same files concurrently.
    """

    name = "approval_inbox"

    def start(
        self, run: Run, arrivals: Exports | None, interval: str | None = None
    ) -> StreamingQuery:
        """Stream from the run's inbox directory, or from ``approval_emails`` if no inbox is configured."""
        ledger = ApprovalLedger(run)
        if not run.settings.inbox:
            files_df = arrivals["approval_emails"]
        elif interval:
            # There are no file arrival notifications, so use a rate source to poll the inbox on every trigger.
            ticks = run.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
            checkpoint = f"{self.name}_polls"
            return follow(
                run,
                checkpoint,
                ticks,
                lambda *_: ledger.take_in_files(read_approval_emails(run)),
                interval,
            )
        else:
            inbox = Inbox(run)
            inbox.receive()
            files_df = inbox.stream()
        return follow(
            run,
            self.name,
            files_df,
            lambda batch_df, _: ledger.take_in_files(batch_df),
            interval,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return (
            ApprovalLedger(Run.on_warehouse(warehouse))
            .mails()
            .select(
                "source_file",
                "mail_received_time",
                "first_landed_ts",
                "mail_subject",
                "period",
                "file_sequence",
                "run_period",
                "mail_body",
                "processed",
            )
        )


APPROVAL_INBOX = ApprovalIntake()
