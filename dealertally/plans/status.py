"""Read-only status of the scheduled runs, as recorded in the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.approvals.ledger import FINANCE, PAYMENT, ApprovalLedger
from dealertally.approvals.subjects import latest_approval_order
from dealertally.control.triggers import TriggerLedger, trigger_order
from dealertally.functions.periods import MID_MONTHLY, MONTHLY
from dealertally.payments.files import PaymentRuns
from dealertally.run import Run


def ledger_status(run: Run) -> dict[str, DataFrame]:
    """Return pending triggers and approvals in processing order, plus payment run totals, keyed by heading."""

    def get_pending_triggers(period_type: str) -> DataFrame:
        pending_df = (
            TriggerLedger(run, period_type)
            .overview()
            .where("run_flag = 'N'")
            .orderBy(*trigger_order())
        )
        return pending_df.select("run_id", "period_name", "run_timestamp", "is_next")

    def get_pending_approvals(step: str) -> DataFrame:
        pending_df = (
            ApprovalLedger(run, step)
            .overview()
            .where("processed = 'N'")
            .orderBy(*latest_approval_order())
        )
        return pending_df.select(
            "source_file", "mail_received_time", "period", "is_next"
        )

    return {
        "Pending monthly triggers": get_pending_triggers(MONTHLY),
        "Pending mid-monthly triggers": get_pending_triggers(MID_MONTHLY),
        "Pending approvals": get_pending_approvals(PAYMENT),
        "Approvals not yet handed to finance": get_pending_approvals(FINANCE),
        "Payment runs": PaymentRuns(run)
        .control_totals()
        .orderBy(F.desc("payment_run_number")),
    }
