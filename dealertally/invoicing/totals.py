"""Net, VAT and gross totals for invoices and invoice sections."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.functions.money import PAYABLE, round_to_pence
from dealertally.functions.text import normalize_code
from dealertally.invoicing.lines import MONTHLY_INVOICE, invoice_type, line_rows
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings

INVOICE_KEY = ["period", "invoice_no"]

# Monthly invoice sections in print order: other, mobile broadband, home broadband.
SECTIONS = ["OTHER", "MBB", "HBB"]


def section() -> Column:
    """Derive the invoice section from the line description's prefix."""
    prefix = F.left(normalize_code("line_desc"), F.lit(3))
    return F.when(prefix.isin(SECTIONS), prefix).otherwise(SECTIONS[0])


def section_sort_order(section_name: Column) -> Column:
    return F.find_in_set(section_name, F.lit(",".join(SECTIONS)))


def line_amounts() -> dict[str, Column]:
    """Return a line's net amount, and its VAT in pence (pounds times percent).

    Casting to a narrower decimal avoids precision loss in the multiplication.
    """
    return {
        "net": F.col("value"),
        "vat_pence": F.col("value").cast("decimal(25,4)") * F.col("vat_percent"),
    }


def _sum_lines(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    sums = [F.sum(amount).alias(name) for name, amount in line_amounts().items()]
    invoiced_lines = lines.where(F.col("invoice_no").isNotNull())
    return invoiced_lines.groupBy(*INVOICE_KEY, *group_cols).agg(
        F.count("*").alias("line_count"), *sums
    )


def _round_totals(net: Column, vat_pence: Column) -> dict[str, Column]:
    """Round the net and VAT totals once each, never per line, and add them to get the gross total."""
    net_total = round_to_pence(net)
    vat_total = (F.round(vat_pence) * Decimal("0.01")).cast(PAYABLE)
    return {
        "net_total": net_total,
        "vat_total": vat_total,
        "gross_total": (net_total + vat_total).cast(PAYABLE),
    }


def with_rounded_totals(invoices: DataFrame) -> DataFrame:
    """Replace summed ``line_amounts`` with rounded totals. Invoices with a negative net are titled as credits."""
    return (
        invoices.withColumns(_round_totals(F.col("net"), F.col("vat_pence")))
        .withColumn(
            "title",
            F.when(F.col("net_total") < 0, "Self Credit").otherwise(
                "Self Billed Invoice"
            ),
        )
        .drop("net", "vat_pence")
    )


def total_rows(lines: DataFrame, *header_cols: str) -> DataFrame:
    """Aggregate lines that have an invoice number to one row per invoice, keeping any extra ``header_cols``."""
    sums = _sum_lines(lines, "account_no", *header_cols).withColumn(
        "invoice_type", invoice_type()
    )
    return with_rounded_totals(
        sums.select(
            *INVOICE_KEY,
            "invoice_type",
            "account_no",
            *header_cols,
            "line_count",
            *line_amounts(),
        )
    )


def aggregate_sections(monthly_lines: DataFrame) -> DataFrame:
    """Return one row per non-empty section. Sections are rounded separately and may not sum to the invoice total."""
    invoice_window = Window.partitionBy(*INVOICE_KEY)
    invoice_amounts = _round_totals(
        F.sum("net").over(invoice_window), F.sum("vat_pence").over(invoice_window)
    )
    section_amounts = _round_totals(F.col("net"), F.col("vat_pence"))
    return _sum_lines(monthly_lines, section().alias("section")).select(
        *INVOICE_KEY,
        "section",
        F.row_number()
        .over(invoice_window.orderBy(section_sort_order(F.col("section"))))
        .alias("section_no"),
        "line_count",
        *[amount.alias(name) for name, amount in section_amounts.items()],
        invoice_amounts["gross_total"].alias("invoice_gross"),
    )


def invoice_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the net, VAT and gross totals of every invoice and classify it as an invoice or a credit."""
    return total_rows(line_rows(Run.open(spark, source_dir, settings)))


def invoice_sections(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute section totals (other, mobile broadband, home broadband) for every monthly invoice."""
    return aggregate_sections(
        line_rows(Run.open(spark, source_dir, settings), MONTHLY_INVOICE)
    )
