"""Finance pipeline: process an approval e-mail and publish the credits for its period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealertally.approvals.ledger import FINANCE, ApprovalLedger
from dealertally.operators.joins import lookup_join
from dealertally.payments.outbound import (
    FINANCE_FEED,
    OUTBOUND_LEDGER,
    append_outbound_ledger,
    publish_feed,
    update_finance_feed,
)
from dealertally.payments.runs import RunLedger
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.warehouse import Table

_RESULT_TABLE = Table(
    "approved_finance_run", f"period string, source_file string, {FINANCE_FEED.ddl}"
)


def book_approved_period(run: Run) -> DataFrame | None:
    """Book the period of the latest approval pending for finance and return its rows, or None if none is pending."""
    approval = ApprovalLedger(run, FINANCE).start_next()
    return (
        None
        if approval is None
        else append_outbound_ledger(run.for_periods([approval.period]))
    )


def approved_finance_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Book the outbound credits for the latest pending approval's period and publish them to finance.

    The approval is closed last, and only for finance, so the payment run can happen before or after this one.
    Each period is booked and published exactly once, even if the run is restarted or the period is re-approved.
    """
    run = Run.open(spark, source_dir, settings)
    booked = book_approved_period(run)
    if booked is None:
        return _RESULT_TABLE.empty(spark)
    published = publish_feed(
        run.warehouse, update_finance_feed(run.warehouse, booked), settings.run_time
    )

    approvals = ApprovalLedger(run, FINANCE)
    approvals.close(approvals.current())
    approved_run = approvals.current().join(
        RunLedger(run.warehouse, OUTBOUND_LEDGER).runs(), "period"
    )
    return _RESULT_TABLE.conform(
        lookup_join(published, approved_run, "payment_run_no", "inner")
    )
