"""Offset self credits against later invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dealertally.dimensions.periods import with_period_dates
from dealertally.functions.money import PAYABLE
from dealertally.functions.periods import month_start
from dealertally.invoicing.lines import line_rows
from dealertally.invoicing.totals import total_rows
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings


def partner_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each invoice's payable amount net of earlier self credits, and the balance the partner still owes.

    Payments are never reclaimed, so the cumulative amount paid is the running maximum of the running total.
    This reduces the carry-forward to two window aggregations over one row per partner and period.
    """
    run = Run.open(spark, source_dir, settings)
    invoices = with_period_dates(
        total_rows(line_rows(run.with_settings(periods=None))),
        run.exports["pay_periods"],
    )
    period_end = F.coalesce("period_end_date", F.last_day(month_start(F.col("period"))))
    account_window = Window.partitionBy("account_no").orderBy(
        "ends", "invoice_type", "period"
    )

    def get_cumulative_paid(window: WindowSpec) -> Column:
        return F.greatest(F.max("running_total").over(window), F.lit(0))

    previously_paid = get_cumulative_paid(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    balances = (
        invoices.withColumn("ends", period_end)
        .withColumn(
            "running_total", F.sum("gross_total").over(account_window).cast(PAYABLE)
        )
        .select(
            "account_no",
            "period",
            "gross_total",
            (get_cumulative_paid(account_window) - previously_paid)
            .cast(PAYABLE)
            .alias("payable"),
            (get_cumulative_paid(account_window) - F.col("running_total"))
            .cast(PAYABLE)
            .alias("owed_by_partner"),
        )
    )
    return run.in_scope(balances)
