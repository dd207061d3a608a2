"""Payment runs: process approval e-mails and write payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.approvals.ledger import (
    APPROVAL_KEY,
    ApprovalLedger,
    record_approved_sequences,
)
from dealertally.approvals.subjects import filter_valid_periods, latest_approval_order
from dealertally.functions.money import PAYABLE, TOTAL, total
from dealertally.functions.periods import with_period_parts
from dealertally.invoicing.lines import read_stored_lines
from dealertally.invoicing.manifest import store_approved_manifest
from dealertally.invoicing.totals import INVOICE_KEY
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.versions import first_per_key
from dealertally.payments.files import PaymentRuns, file_name, period_due_dates
from dealertally.payments.lines import PAYMENT_LINES
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.inbox import FILE_KEY, Inbox, read_approval_emails
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table
from dealertally.streaming.approvals import APPROVAL_INBOX

_RESULT_TABLE = Table(
    "approved_payment_run",
    f"""invoice_no string, period string, source_file string, file_sequence string, payment_run_number string,
    file_name string, payment_lines bigint, paid_amount {TOTAL}, invoice_gross {PAYABLE}, processed string""",
)


def _pay_periods(
    run: Run, ledger: ApprovalLedger, approvals_df: DataFrame
) -> DataFrame:
    """Pay the run's periods in ``due`` order, given one approval per period, and return their manifest."""
    payments = PaymentRuns(run)
    payments.book(approvals_df.select("period", "due", *APPROVAL_KEY))
    tasks = [
        lambda: store_approved_manifest(run, read_stored_lines(run), ledger.entries()),
        payments.write_files,
        lambda: record_approved_sequences(run.warehouse, approvals_df),
    ]
    return run_concurrently(run.spark, tasks)[0]


def approved_payment_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pay the period of the latest pending approval and return the amount paid per invoice.

    The approval is closed last and each period is booked only once, so neither a restart nor a second
    approval causes a duplicate payment.
    """
    run = Run.open(spark, source_dir, settings)
    ledger = ApprovalLedger(run)
    next_approval = ledger.start_next()
    if next_approval is None:
        return _RESULT_TABLE.empty(spark)

    run = run.for_periods([next_approval.period])
    approval_df = ledger.current()
    manifest_df = _pay_periods(
        run, ledger, approval_df.withColumn("due", F.col("month_start"))
    )
    closed_df = approval_df.join(
        ledger.close(approval_df).select(*FILE_KEY, "processed"), FILE_KEY
    )
    return _RESULT_TABLE.conform(
        run.stored(PAYMENT_LINES)
        .groupBy(*INVOICE_KEY)
        .agg(
            F.count("*").alias("payment_lines"),
            F.sum("line_amount").alias("paid_amount"),
        )
        .join(
            manifest_df.selectExpr(*INVOICE_KEY, "gross_total AS invoice_gross"),
            INVOICE_KEY,
            "left",
        )
        .transform(lookup_join, PaymentRuns(run).ledger.runs(), "period")
        .transform(lookup_join, closed_df, "period")
        .withColumn("file_name", file_name())
    )


def pay_pending_approvals(run: Run) -> None:
    """Process all pending approvals with a valid period in one batch, as if handled sequentially, latest first.

    Closing an approval closes all approvals with its file name, so they are deduplicated to the latest per file
    name, then to the latest per period for payment. Periods missing from ``pay_periods`` are closed without payment.
    """
    ledger = ApprovalLedger(run)
    booked_keys_df = PaymentRuns(run).ledger.read().select(*APPROVAL_KEY).distinct()
    with ScratchFolder(run.spark) as scratch:
        pending_df = run.in_scope(
            filter_valid_periods(ledger.pending().drop("mail_body"))
        )
        latest_per_file_df = scratch.keep(
            first_per_key(pending_df, ["source_file"], latest_approval_order())
        )
        # An interrupted run may have booked an approval since superseded by a newer one with the same file name.
        unfinished_df = conditional_lookup_join(
            pending_df, booked_keys_df, APPROVAL_KEY, "left_semi", nulls_equal=True
        )
        due_df = first_per_key(
            latest_per_file_df.union(unfinished_df), ["period"], latest_approval_order()
        )
        due_df = due_df.join(period_due_dates(run), "period", "left_semi")
        # The unpartitioned window is safe because there is only one row per period.
        due_df = scratch.keep(
            due_df.withColumn(
                "due", F.row_number().over(Window.orderBy(*latest_approval_order()))
            )
        )
        if periods := due_df.agg(F.collect_set("period")).first()[0]:
            _pay_periods(run.for_periods(periods), ledger, due_df)
        if not latest_per_file_df.isEmpty():
            ledger.close(latest_per_file_df)


def inbox_payment_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the inbox, pay each approved period once, archive the processed files and return all e-mails.

    E-mails that triggered a payment include its run number, record count and amount. Approvals are closed after
    their payment files are written and are archived last, so the job is safe to rerun after a failure at any step.
    """
    run = Run.open(spark, source_dir, settings)
    ledger = ApprovalLedger(run)
    if settings.inbox:
        APPROVAL_INBOX.catch_up(run, arrivals=None)
    else:
        ledger.take_in_files(read_approval_emails(run))
    pay_pending_approvals(run)
    if settings.inbox:
        Inbox(run).archive(ledger.finished_files())

    runs = PaymentRuns(run).ledger.read().groupBy(*APPROVAL_KEY, "payment_run_number")
    runs = runs.agg(
        F.count("*").alias("file_records"), total("line_amount").alias("paid_amount")
    )
    return conditional_lookup_join(
        with_period_parts(ledger.mails(), "period"),
        runs,
        APPROVAL_KEY,
        nulls_equal=True,
    ).selectExpr(
        *APPROVAL_KEY,
        "first_landed_ts",
        "period_name AS period",
        "file_sequence",
        "processed",
        "payment_run_number",
        "file_records",
        "paid_amount",
    )
