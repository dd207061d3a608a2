"""Accounts-payable lines: deposits enriched with vendor, general ledger (GL) code and VAT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.classifiers import (
    GL_STRINGS,
    LOCATION,
    build_classifier_lookup,
)
from dealertally.dimensions.partners import PARTICIPANT_VERSION_ORDER, partner_code
from dealertally.functions.money import MONEY, RATE, TOTAL
from dealertally.invoicing.lines import invoice_number
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.numbering import (
    estimate_cardinality,
    with_row_number_and_totals,
)
from dealertally.operators.versions import latest_version
from dealertally.payments.paid import paid_periods
from dealertally.reports.report import Report, Sources
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.warehouse import Table

PAYMENT_LINES = Table(
    "payments/ap_payment_lines",
    f"""period string, partner_code string, userid string, invoice_no string, invoice_date date,
    vendor_name string, payable_ref string, receivable_ref string, vat_location string, vat_number string,
    invoice_amount {TOTAL}, line_number int, earning_groups string, line_desc string, line_amount {MONEY},
    gl_code string, vat_code int, vat_rate {RATE}""",
    "period",
)

_VENDOR_INVOICE_KEY = ["period", "partner_code", "charges_vat"]


def vendor_records(run: Run) -> DataFrame:
    """Return each partner's latest version with a VAT location and latest without one. Both are paid."""
    versions = run.exports["participants"].withColumn(
        "charges_vat", F.col("vat_location").isNotNull()
    )
    return latest_version(
        versions, ["partner_id", "charges_vat"], PARTICIPANT_VERSION_ORDER
    ).select(
        partner_code().alias("partner_code"),
        invoice_number(run.settings.run_date).alias("invoice_no"),
        F.concat(F.trim("firstname"), F.trim("lastname")).alias("vendor_name"),
        "charges_vat",
        "userid",
        "payable_ref",
        "receivable_ref",
        "vat_location",
        "vat_number",
    )


def payable_deposits(run: Run) -> DataFrame:
    """Return one row per deposit and vendor record. Vendors that charge VAT only get deposits with a GL code."""
    exports = run.exports
    gl_codes = build_classifier_lookup(exports, GL_STRINGS).selectExpr(
        "lookup_key AS earning_groups",
        "gl_code",
        "vat_code AS ledger_vat_code",
        "true AS is_coded",
    )
    vat_rates = build_classifier_lookup(exports, LOCATION).selectExpr(
        "lookup_key AS vat_location",
        "vat_code AS ledger_vat_code",
        "vat_code",
        "vat_rate",
    )
    return (
        once_across_feeds(
            run.in_scope(exports["deposits"]).where(F.col("period").isNotNull())
        )
        .withColumnRenamed("deposit_amount", "line_amount")
        .transform(lookup_join, vendor_records(run), "partner_code", "inner")
        .transform(lookup_join, gl_codes, "earning_groups")
        .where("is_coded OR NOT charges_vat")
        .transform(lookup_join, vat_rates, ["vat_location", "ledger_vat_code"])
    )


def payment_line_rows(run: Run) -> DataFrame:
    """Return payable deposits with their invoice total and the line number of their earning group.

    Both are computed on rows pre-aggregated by earning group and then joined back. This avoids skew: no task
    has to hold all deposits of a large partner.
    """
    deposits = payable_deposits(run)
    group_totals = with_row_number_and_totals(
        deposits.groupBy(*_VENDOR_INVOICE_KEY, "earning_groups").agg(
            F.sum("line_amount").alias("group_amount")
        ),
        _VENDOR_INVOICE_KEY,
        [F.asc_nulls_last("earning_groups")],
        "line_number",
        {"invoice_amount": F.col("group_amount")},
        estimate_cardinality(run.in_scope(run.exports["deposits"]), "earning_groups"),
    )
    lines = conditional_lookup_join(
        deposits,
        group_totals,
        [*_VENDOR_INVOICE_KEY, "earning_groups"],
        nulls_equal=True,
    )
    return PAYMENT_LINES.conform(
        lines.withColumn("invoice_date", F.lit(run.settings.run_date))
    )


_SOURCES = Sources(
    facts=("deposits",), lookups=("participants", "classifiers", "category_classifiers")
)
PAYMENT_LINES_REPORT = Report(
    PAYMENT_LINES, payment_line_rows, _SOURCES, "line_amount", final=paid_periods
)


def ap_payment_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store deposits as accounts-payable lines with vendor, invoice total, GL code and VAT.

    Lines of periods that are already paid are left unchanged.
    """
    return PAYMENT_LINES_REPORT.rebuild(Run.open(spark, source_dir, settings))
