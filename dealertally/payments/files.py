"""The payment files that accounts payable imports: one ``~``-delimited file per payment run."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.periods import get_latest_periods
from dealertally.functions.money import round_to_pence, total
from dealertally.invoicing.lines import LINE_REPORTS, PAID_LINES, invoice_type
from dealertally.operators.joins import lookup_join
from dealertally.payments.lines import PAYMENT_LINES_REPORT
from dealertally.payments.paid import paid_periods, payment_ledger
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.outbox import Outbox, escaped_record


def aggregate_payment_entries(payment_lines: DataFrame) -> DataFrame:
    """Sum ``line_amount`` grouped by all other columns. An invoice without a positive amount is a ``Credit``."""
    return (
        payment_lines.groupBy(
            *[column for column in payment_lines.columns if column != "line_amount"]
        )
        .agg(total("line_amount").alias("line_amount"))
        .withColumn(
            "invoice_type",
            F.when(F.col("invoice_amount") > 0, "Standard").otherwise("Credit"),
        )
        .withColumn("invoice_amount", round_to_pence("invoice_amount"))
    )


def file_name() -> Column:
    return F.concat(
        F.lit("AP_COMMISSION_PAYMENTS_"), "payment_run_number", F.lit(".dat")
    )


def _format_record(currency: str) -> Column:
    """Format a row as a delimited record in the 18-field import layout."""
    fields = [
        F.col("invoice_no"),
        F.col("invoice_type"),
        F.col("invoice_date"),
        F.lit(""),  # purchase order header
        F.lit(""),  # purchase order number
        F.col("payable_ref"),
        F.col("vendor_name"),
        F.lit("COMMISSIONS"),  # vendor site
        F.col("invoice_amount"),
        F.lit(currency),
        F.concat(F.lit("Commissions_"), "period"),
        F.col("payment_run_number"),
        F.col("line_number"),
        F.lit("ITEM"),  # line type
        F.col("line_amount"),
        F.col("line_desc"),
        F.lit("Standard"),  # tax code
        F.col("gl_code"),
    ]
    return escaped_record(fields, "~")


class PaymentRuns:
    """Manages the payment ledger and its payment files. Files are only ever generated from the ledger."""

    def __init__(self, run: Run):
        self._run = run
        self._settings = run.settings
        self.ledger = payment_ledger(run.warehouse)
        self.outbox = Outbox(run.warehouse, "ap_payments")

    def book(self, due_dates: DataFrame) -> None:
        """Book a payment run for each unpaid, in-scope ``period`` that has payment lines, ordered by ``due``.

        The period's invoice and payment lines are rebuilt, and the invoice lines are pinned to the payment run as
        it is booked. ``due_dates`` may identify the approval e-mail by ``source_file`` and ``mail_received_time``.
        """
        unpaid = self._run.in_scope(due_dates).where(
            ~F.col("period").isin(paid_periods(self._run.warehouse))
        )
        if not (
            invoice_types := dict(
                unpaid.dropna(subset="period")
                .select("period", invoice_type())
                .collect()
            )
        ):
            return
        to_rebuild = {PAYMENT_LINES_REPORT: list(invoice_types)}
        for period, period_invoice_type in invoice_types.items():
            if period_invoice_type:
                to_rebuild.setdefault(LINE_REPORTS[period_invoice_type], []).append(
                    period
                )
        tasks = [
            partial(report.rebuild, self._run.for_periods(periods))
            for report, periods in to_rebuild.items()
        ]
        payment_lines, *invoice_lines = run_concurrently(self._run.spark, tasks)

        null_cols = {
            name: F.lit(None)
            for name in ("source_file", "mail_received_time")
            if name not in unpaid.columns
        }
        booking_metadata = unpaid.withColumns(
            {**null_cols, "booked_ts": F.lit(self._settings.run_time)}
        )
        snapshots = (
            {PAID_LINES: reduce(DataFrame.union, invoice_lines)}
            if invoice_lines
            else {}
        )
        entries = lookup_join(
            aggregate_payment_entries(payment_lines),
            booking_metadata,
            "period",
            "inner",
        )
        self.ledger.append(entries, unpaid, snapshots, made_from=payment_lines)

    def write_files(self) -> DataFrame:
        """Write any missing files for the run's booked periods, and return ``records``."""
        records = self.records()
        self.outbox.write_records(records)
        return records

    def records(self) -> DataFrame:
        """Return the ledger rows for the run's periods, with their ``file_name`` and formatted ``record``."""
        booked = self.ledger.read(self._settings.periods).where(
            F.col("period").isNotNull()
        )
        return booked.withColumns(
            {
                "file_name": file_name(),
                "record": _format_record(self._settings.currency),
            }
        )

    def control_totals(self) -> DataFrame:
        """Return each payment run's ledger row count and amount, along with its file's record count."""
        by_run = self.records().groupBy("payment_run_number", "period", "file_name")
        return (
            by_run.agg(
                F.count("*").alias("ledger_rows"),
                total("line_amount").alias("paid_amount"),
            )
            .join(self.outbox.count_records(), "file_name", "left")
            .select(
                "payment_run_number",
                "period",
                "file_name",
                "ledger_rows",
                "file_records",
                "paid_amount",
            )
        )


def period_due_dates(run: Run) -> DataFrame:
    """Return each known ``period`` with its ``due`` date, the day after the period's last day."""
    return get_latest_periods(run.exports["pay_periods"]).selectExpr(
        "name AS period", "enddate AS due"
    )


def ap_payment_file(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Book each known period as a numbered payment run, oldest first, and write its payment file."""
    run = Run.open(spark, source_dir, settings)
    payments = PaymentRuns(run)
    payments.book(period_due_dates(run))
    return payments.write_files().select(
        "payment_run_number",
        "file_name",
        "period",
        "invoice_no",
        "invoice_type",
        "payable_ref",
        "vendor_name",
        "invoice_amount",
        "line_number",
        "line_amount",
        "line_desc",
        "gl_code",
        "record",
    )
