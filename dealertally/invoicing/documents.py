"""Formatted invoice text for a downstream renderer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import accounting_text, percent_text
from dealertally.functions.periods import is_monthly
from dealertally.functions.text import null_to_empty
from dealertally.invoicing.lines import PARTNER_FIELDS, line_rows
from dealertally.invoicing.totals import (
    INVOICE_KEY,
    line_amounts,
    section_sort_order,
    section,
    with_rounded_totals,
)
from dealertally.operators.numbering import (
    estimate_cardinality,
    with_row_number_and_totals,
)
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings


def document_rows(lines: DataFrame, max_lines: int | None = None) -> DataFrame:
    """Return one formatted row per invoice line, numbered in print order and including the header fields.

    ``max_lines`` is an upper bound on lines per invoice. If omitted, it is estimated with an extra scan of ``lines``.
    """
    section_order = F.when(is_monthly(F.col("period")), section_sort_order(section()))
    numbered_lines = with_row_number_and_totals(
        lines.where(F.col("invoice_no").isNotNull()),
        INVOICE_KEY,
        [section_order, F.asc_nulls_last("line_desc")],
        "line_no",
        line_amounts(),
        estimate_cardinality(lines, "line_desc") if max_lines is None else max_lines,
    )
    period_dates = [
        F.date_format(column, "d/M/yyyy")
        for column in ("period_start_date", "period_end_date")
    ]
    return with_rounded_totals(numbered_lines).select(
        *INVOICE_KEY,
        "line_no",
        "account_no",
        "title",
        F.date_format("invoice_date", "dd/MM/yyyy").alias("date_text"),
        F.concat_ws(" to ", *period_dates).alias("sales_period"),
        *[F.trim(null_to_empty(field)).alias(field) for field in PARTNER_FIELDS],
        F.trim(null_to_empty("line_desc")).alias("line_text"),
        accounting_text(F.col("value")).alias("amount_text"),
        percent_text(F.col("vat_percent")).alias("vat_text"),
        accounting_text(F.col("gross_total")).alias("gross_text"),
    )


def invoice_documents(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the printable text of every invoice: header fields and ordered, formatted lines."""
    run = Run.open(spark, source_dir, settings)
    return document_rows(
        line_rows(run),
        estimate_cardinality(run.in_scope(run.exports["deposits"]), "line_desc"),
    )
