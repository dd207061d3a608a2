"""Reconcile credits, deposits, invoices, payments and VAT."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.dimensions.mapping import get_credit_mapping
from dealertally.dimensions.partners import partner_code, with_partner
from dealertally.dimensions.periods import with_period_dates
from dealertally.functions.money import (
    PAYABLE,
    RATE,
    TOTAL,
    or_zero,
    round_to_pence,
    sum_or_zero,
)
from dealertally.invoicing.lines import draft_lines
from dealertally.invoicing.totals import INVOICE_KEY, total_rows
from dealertally.operators.joins import lookup_join, conditional_lookup_join
from dealertally.operators.versions import is_live, latest_version
from dealertally.payments.lines import payable_deposits
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds

_PENNY = Decimal("0.01")


def deposit_credit_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile deposits against credits per period, partner and earning group."""
    run = Run.open(spark, source_dir, settings)
    group_key = ["period", "partner_code", "earning_group"]
    mapping_key = ["event_type", "credit_type"]
    earning_groups = (
        get_credit_mapping(run.exports)
        .groupBy(*mapping_key)
        .agg(F.min("earning_group").alias("earning_group"))
    )
    credited = (
        lookup_join(
            once_across_feeds(run.in_scope(run.exports["credits"])),
            earning_groups,
            mapping_key,
            "inner",
        )
        .dropna(subset=group_key)
        .groupBy(*group_key)
        .agg(sum_or_zero("credit_amount").alias("credited"))
    )
    deposited = (
        once_across_feeds(run.in_scope(run.exports["deposits"]))
        .withColumnRenamed("earning_groups", "earning_group")
        .dropna(subset=group_key)
        .groupBy(*group_key)
        .agg(sum_or_zero("deposit_amount").alias("deposited"))
    )
    status = (
        F.when(F.col("deposited").isNull(), "NO_DEPOSIT")
        .when(F.col("credited").isNull(), "NO_CREDIT")
        .when(F.abs("difference") < _PENNY, "AGREED")
        .otherwise("DIFFERENT")
    )
    return (
        credited.join(deposited, group_key, "full")
        .withColumn(
            "difference", (or_zero("deposited") - or_zero("credited")).cast(TOTAL)
        )
        .withColumn("status", status)
    )


def invoice_payment_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each invoice's net amount against its payment lines and report the amount with no GL code."""
    run = Run.open(spark, source_dir, settings)
    invoiced = total_rows(draft_lines(run)).selectExpr(
        *INVOICE_KEY, "net_total AS invoiced"
    )
    paid = (
        payable_deposits(run)
        .groupBy(*INVOICE_KEY)
        .agg(
            round_to_pence(sum_or_zero("line_amount")).alias("paid"),
            F.sum(F.when(F.col("gl_code").isNull(), F.col("line_amount"))).alias(
                "uncoded"
            ),
        )
    )
    status = (
        F.when(F.col("paid").isNull(), "NOT_PAID")
        .when(F.col("invoiced").isNull(), "NOT_INVOICED")
        .when(F.col("paid") == F.col("invoiced"), "AGREED")
        .otherwise("DIFFERENT")
    )
    return invoiced.join(paid, INVOICE_KEY, "full").select(
        *INVOICE_KEY,
        "invoiced",
        "paid",
        (or_zero("paid") - or_zero("invoiced")).cast(PAYABLE).alias("difference"),
        or_zero("uncoded").cast(TOTAL).alias("uncoded_amount"),
        status.alias("status"),
    )


def deposit_vat_as_of(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare VAT billed at each partner's latest rate with VAT at the rate effective on the period start date."""
    run = Run.open(spark, source_dir, settings)
    participants = run.exports["participants"]
    group_key = ["period", "partner_code"]
    billed = (
        once_across_feeds(run.in_scope(run.exports["deposits"]))
        .groupBy(*group_key)
        .agg(sum_or_zero("deposit_amount").alias("net_amount"))
        .transform(with_period_dates, run.exports["pay_periods"], "inner")
        .transform(with_partner, participants, "vat_fraction", how="inner")
        .withColumn("latest_rate", or_zero("vat_fraction").cast(RATE))
    )
    rates = participants.where(is_live()).select(
        partner_code().alias("partner_code"),
        or_zero("vat_fraction").cast(RATE).alias("period_rate"),
        "effectivestartdate",
        "effectiveenddate",
        "payeeseq",
    )
    rates = latest_version(
        rates, ["partner_code", "effectivestartdate", "effectiveenddate"], ["payeeseq"]
    )
    is_effective = F.expr(
        "effectivestartdate <= period_start_date AND period_start_date < effectiveenddate"
    )
    # Cast to a lower precision so the product fits Spark's decimal limit without precision loss.
    difference = F.col("net_amount").cast("decimal(26,4)") * (
        F.col("latest_rate") - F.col("period_rate")
    )
    return (
        conditional_lookup_join(billed, rates, ["partner_code"], where=is_effective)
        .transform(latest_version, group_key, ["effectivestartdate", "payeeseq"])
        .select(
            *group_key,
            "net_amount",
            "latest_rate",
            "period_rate",
            round_to_pence(difference).alias("vat_difference"),
        )
    )
