"""Close and issue the invoices for all periods, paid or unpaid, and report unbilled amounts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import PAYABLE, or_zero, round_to_pence, total
from dealertally.invoicing.lines import INVOICE_LINES, draft_lines, rebuild_lines
from dealertally.invoicing.manifest import issue_invoices
from dealertally.invoicing.totals import INVOICE_KEY, total_rows
from dealertally.payments.paid import paid_periods, payment_ledger
from dealertally.payments.supplements import ACCOUNT_KEY, Supplements
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings


def billing_status(run: Run, lines: DataFrame) -> DataFrame:
    """Return each invoice in ``lines`` with its paid amount and the amount still unbilled after supplements."""
    paid = payment_ledger(run.warehouse).read(run.settings.periods)
    paid = paid.groupBy(*INVOICE_KEY).agg(total("line_amount").alias("paid_amount"))
    drafts = draft_lines(run).dropna(subset="account_no").select(*ACCOUNT_KEY, "value")
    supplement_offsets = Supplements(run).lines().selectExpr(*ACCOUNT_KEY, "-value")
    due = (
        drafts.union(supplement_offsets)
        .groupBy(*ACCOUNT_KEY)
        .agg(round_to_pence(F.sum("value")).alias("due"))
    )
    return (
        total_rows(lines, "invoice_date", "partner_name")
        .join(paid, INVOICE_KEY, "left")
        .join(due, ACCOUNT_KEY, "full")
        .select(
            *ACCOUNT_KEY,
            F.col("period").isin(paid_periods(run.warehouse)).alias("period_paid"),
            "invoice_no",
            "invoice_date",
            "partner_name",
            "line_count",
            "net_total",
            "vat_total",
            "gross_total",
            "paid_amount",
            (or_zero("due") - or_zero("net_total"))
            .cast(PAYABLE)
            .alias("unbilled_amount"),
        )
    )


def invoice_close_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the unpaid invoices, issue all invoices, and return the paid and unbilled amounts for each.

    A paid period is issued exactly as it was paid, so later changes show as unbilled until a supplement bills
    them. Rerunning with the same run time finishes issuing the invoices with the same sequence numbers.
    """
    run = Run.open(spark, source_dir, settings)
    lines = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(rebuild_lines, run, kind) for kind in INVOICE_LINES]
        ),
    )
    request_id = F.concat(F.lit(f"{settings.run_time.isoformat()} "), "period")
    issue_invoices(
        run.warehouse,
        lines,
        lines.select("period").distinct().withColumn("request_id", request_id),
    )
    return billing_status(run, lines)
