"""Supplementary payment run: settle late-arriving changes to paid periods."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import TOTAL, sum_or_zero
from dealertally.invoicing.lines import draft_lines
from dealertally.payments.supplements import ACCOUNT_KEY, Supplements
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings

_AMOUNT_COLUMNS = ("due_amount", "invoiced_amount", "supplemented_amount")


def settlement_rows(run: Run, supplements: Supplements) -> DataFrame:
    """Return the currently due, paid invoice, supplement and outstanding amounts per period and account."""
    amount_dfs = [
        draft_lines(run)
        .dropna(subset="account_no")
        .selectExpr(*ACCOUNT_KEY, "value AS due_amount"),
        supplements.paid_lines().selectExpr(*ACCOUNT_KEY, "value AS invoiced_amount"),
        supplements.lines().selectExpr(
            *ACCOUNT_KEY, "value AS supplemented_amount", "invoice_no", "supplement"
        ),
    ]
    sum_exprs = [sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), amount_dfs)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *sum_exprs, F.max_by("invoice_no", "supplement").alias("last_supplement_no")
        )
        .withColumn("period_paid", F.col("period").isin(supplements.paid_periods))
        .withColumn(
            "open_amount",
            F.expr("due_amount - invoiced_amount - supplemented_amount").cast(TOTAL),
        )
    )


def supplementary_payment_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Invoice and pay changes to paid periods, and return the outstanding balance per period and account.

    Unpaid periods are left to their regular payment run. Nothing is booked unless the data has changed, so the job
    is safe to run after every load or retry after a failure. No approval is checked: starting the job implies it.
    """
    run = Run.open(spark, source_dir, settings)
    Supplements(run).book_next()
    supplements = Supplements(run)
    run_concurrently(spark, [supplements.write_files, supplements.store_documents])
    return settlement_rows(run, supplements)
