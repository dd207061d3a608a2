"""Line items for the self-billed invoices that the operator issues on behalf of its partners.

Until its period is paid, an invoice is recomputed from deposits and dated with the run date. Payment pins a
snapshot of the lines to the payment run, and all later jobs read that snapshot.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.classifiers import GL_STRINGS, build_classifier_lookup
from dealertally.dimensions.partners import with_partner
from dealertally.dimensions.periods import with_period_dates
from dealertally.functions.money import TOTAL, or_zero, sum_or_zero
from dealertally.functions.periods import is_mid_monthly, is_monthly
from dealertally.operators.joins import lookup_join
from dealertally.payments.paid import paid_periods, payment_ledger
from dealertally.reports.report import Report, Sources
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.warehouse import Table

MONTHLY_INVOICE = "MONTHLY"
MID_MONTHLY_INVOICE = "MID_MONTHLY"

# Partner attributes printed on an invoice.
PARTNER_FIELDS = [
    "partner_name",
    "address1",
    "address2",
    "address3",
    "address4",
    "address5",
    "your_ref",
    "contact",
    "payable_ref",
    "payment_terms",
    "vat_number",
]

_LINE_SCHEMA = f"""
    period string, account_no string, line_desc string, period_start_date date, period_end_date date,
    invoice_no string, invoice_date date, {", ".join(f"{field} string" for field in PARTNER_FIELDS)},
    value {TOTAL}, vat_percent decimal(12,4)"""
INVOICE_LINES = {
    MONTHLY_INVOICE: Table("invoicing/invoice_lines_monthly", _LINE_SCHEMA, "period"),
    MID_MONTHLY_INVOICE: Table(
        "invoicing/invoice_lines_midmonthly", _LINE_SCHEMA, "period"
    ),
}
PAID_LINES = Table("invoice_lines", _LINE_SCHEMA)


def invoice_type() -> Column:
    """Derive the invoice type from ``period``, or null if the period is not invoiced."""
    period = F.col("period")
    return F.when(is_monthly(period), MONTHLY_INVOICE).when(
        is_mid_monthly(period), MID_MONTHLY_INVOICE
    )


def invoice_number(invoice_date: date) -> Column:
    """Build the invoice number from the partner ID and invoice date. Payments reference the same number."""
    return F.concat("partner_id", F.lit(f"{invoice_date:%d%m%y}"))


def _is_invoiced(of_type: str | None) -> Column:
    return invoice_type() == of_type if of_type else invoice_type().isNotNull()


def draft_lines(run: Run, of_type: str | None = None) -> DataFrame:
    """Sum deposits that have a ledger code by period, account and line description, regardless of payment status.

    Deposits for unknown partners are grouped under a null account number so that they stay visible.
    If ``of_type`` is omitted, both invoice types are built.
    """
    exports = run.exports
    run_date = run.settings.run_date
    ledger_codes = build_classifier_lookup(exports, GL_STRINGS).selectExpr(
        "lookup_key AS earning_groups"
    )
    deposits = run.in_scope(exports["deposits"]).where(_is_invoiced(of_type))
    matched_partner_code = F.when(
        F.col("partner_id").isNotNull(), F.col("partner_code")
    )
    lines = (
        lookup_join(deposits, ledger_codes, "earning_groups", "left_semi")
        .transform(once_across_feeds)
        .transform(with_partner, exports["participants"], "partner_id")
        .groupBy("period", matched_partner_code.alias("partner_code"), "line_desc")
        .agg(sum_or_zero("deposit_amount").alias("value"))
        .transform(
            with_partner,
            exports["participants"],
            "partner_id",
            "vat_fraction",
            *PARTNER_FIELDS,
        )
        .transform(with_period_dates, exports["pay_periods"])
    )
    header_columns = {
        "account_no": F.col("partner_code"),
        "invoice_no": invoice_number(run_date),
        "invoice_date": F.lit(run_date),
        "vat_percent": or_zero("vat_fraction") * 100,
    }
    return INVOICE_LINES[MONTHLY_INVOICE].conform(lines.withColumns(header_columns))


_SOURCES = Sources(
    facts=("deposits",),
    lookups=("participants", "pay_periods", "classifiers", "category_classifiers"),
)
LINE_REPORTS = {
    of_type: Report(
        table,
        partial(draft_lines, of_type=of_type),
        _SOURCES,
        "value",
        final=paid_periods,
    )
    for of_type, table in INVOICE_LINES.items()
}


def _apply_pinned_lines(run: Run, lines: DataFrame, of_type: str | None) -> DataFrame:
    """Replace the lines of each paid period with the snapshot pinned to its payment run."""
    if not (paid_labels := paid_periods(run.warehouse)):
        return lines
    pinned_lines = payment_ledger(run.warehouse).pinned(
        PAID_LINES, run.settings.periods
    )
    return lines.where(~F.col("period").isin(paid_labels)).unionByName(
        pinned_lines.where(_is_invoiced(of_type))
    )


def line_rows(run: Run, of_type: str | None = None) -> DataFrame:
    """Return the current invoice lines: the pinned snapshot for paid periods, ``draft_lines`` otherwise."""
    return _apply_pinned_lines(run, draft_lines(run, of_type), of_type)


def read_stored_lines(run: Run, of_type: str | None = None) -> DataFrame:
    """Like ``line_rows``, but read unpaid periods from the stored tables instead of recomputing them."""
    tables = [INVOICE_LINES[of_type]] if of_type else INVOICE_LINES.values()
    return _apply_pinned_lines(
        run, reduce(DataFrame.union, map(run.stored, tables)), of_type
    )


def rebuild_lines(run: Run, of_type: str) -> DataFrame:
    """Overwrite the run's unpaid periods for one invoice type and return the lines as ``read_stored_lines`` does."""
    return _apply_pinned_lines(run, LINE_REPORTS[of_type].rebuild(run), of_type)


def invoice_lines_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the lines of each partner's monthly self-billed invoice."""
    return rebuild_lines(Run.open(spark, source_dir, settings), MONTHLY_INVOICE)


def invoice_lines_midmonthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the lines of each partner's mid-monthly self-billed invoice."""
    return rebuild_lines(Run.open(spark, source_dir, settings), MID_MONTHLY_INVOICE)
