"""Audits of dropped, double-counted, late, missing and clawed-back credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.approvals.subjects import approvals, filter_valid_periods
from dealertally.conditions import (
    is_earning_credit,
    is_event,
    is_legacy_sale,
    is_unreported_credit,
    is_volume_count,
    is_tracking_only_credit,
)
from dealertally.functions.money import TOTAL, or_zero, total, sum_or_zero
from dealertally.functions.text import is_true
from dealertally.operators.joins import lookup_join
from dealertally.operators.merge import flag_matched
from dealertally.payments.files import PaymentRuns
from dealertally.reports.details import reported_mapping, reported_periods
from dealertally.reports.exceptions import commissionable
from dealertally.rules import CLAWBACK, CONNECTION
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.schemas import CONTRACT_KEY, TRANSACTION_KEY
from dealertally.sources.scratch import truncate_lineage


def dropped_credit_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize all credits by outcome: included in the dealer reports, or the first reason for exclusion."""
    run = Run.open(spark, source_dir, settings)
    mapping_key = ["event_type", "credit_type"]
    sales = (
        run.in_scope(run.exports["sales_activity"])
        .groupBy(*TRANSACTION_KEY)
        .agg(F.bool_and(is_legacy_sale()).alias("only_legacy"))
    )
    outcome = (
        F.when(is_unreported_credit(), "TRACKING")
        .when(F.col("only_legacy").isNull(), "NO_SALE")
        .when(F.col("only_legacy"), "LEGACY")
        .when(~F.col("is_mapped"), "UNMAPPED")
        .otherwise("REPORTED")
    )
    return (
        run.in_scope(run.exports["credits"])
        .transform(
            flag_matched,
            reported_mapping(run).dropna(subset=mapping_key),
            mapping_key,
            "is_mapped",
        )
        .transform(lookup_join, sales, TRANSACTION_KEY)
        .groupBy("period", "feed", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("credit_count"),
            total("credit_amount").alias("credit_total"),
        )
    )


def repeated_credit_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicates and join fan-out inflate the reported amount, per period and credited partner.

    The dealer reports count a credit once per combination of credit copy, matching sale, mapping entry and
    period version. Each ``from_repeated_*`` column holds the amount one cause adds on top of the preceding causes.
    """
    run = Run.open(spark, source_dir, settings)
    exports = run.exports
    mapping_key = ["event_type", "credit_type"]

    def count_by_key(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(count_col))

    credits = (
        run.in_scope(exports["credits"]).where(~is_unreported_credit()).drop("feed")
    )
    sales = run.in_scope(exports["sales_activity"]).where(~is_legacy_sale())
    fanout_factors = (
        count_by_key(credits, credits.columns, "credits")
        .transform(
            lookup_join,
            count_by_key(reported_mapping(run), mapping_key, "mappings"),
            mapping_key,
            "inner",
        )
        .transform(
            lookup_join,
            count_by_key(sales, TRANSACTION_KEY, "sales"),
            TRANSACTION_KEY,
            "inner",
        )
        .transform(
            lookup_join,
            count_by_key(reported_periods(run), ["period"], "periods"),
            "period",
        )
        .fillna({"periods": 1})
    )
    amount = F.col("credit_amount")
    multiplier = F.lit(1)
    excess_aggs = []
    for cause in ("credits", "sales", "mappings", "periods"):
        excess_aggs.append(
            sum_or_zero(amount * (multiplier * (F.col(cause) - 1))).alias(
                f"from_repeated_{cause}"
            )
        )
        multiplier = multiplier * F.col(cause)
    return (
        fanout_factors.groupBy("period", "partner_code")
        .agg(
            F.count_if(multiplier > 1).alias("repeated_credits"),
            sum_or_zero(amount).alias("counted_once"),
            *excess_aggs,
            sum_or_zero(amount * multiplier).alias("reported"),
        )
        .where("repeated_credits > 0")
    )


def late_credits(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize payable credits calculated after the payment cutoff, per period and partner.

    For a paid period, the cutoff is ``paid_at``, when its payment run was booked, so credits paid by that run
    are never listed. For an unpaid period, it is ``approved_at``, the time of its latest approval.
    """
    run = Run.open(spark, source_dir, settings)
    approval_times = (
        filter_valid_periods(approvals(run))
        .groupBy("period")
        .agg(F.max("mail_received_time").alias("approved_at"))
    )
    payment_times = (
        PaymentRuns(run)
        .ledger.read(settings.periods)
        .groupBy("period")
        .agg(F.max("booked_ts").alias("paid_at"))
    )
    return (
        run.in_scope(run.exports["credits"])
        .where(~is_tracking_only_credit())
        .transform(
            lookup_join,
            truncate_lineage(approval_times.join(payment_times, "period", "full")),
            "period",
            "inner",
        )
        .where("credit_generated_date > coalesce(paid_at, approved_at)")
        .transform(once_across_feeds)
        .groupBy("period", "partner_code", "approved_at", "paid_at")
        .agg(
            F.count("*").alias("credit_count"),
            sum_or_zero("credit_amount").alias("credit_total"),
            F.max("credit_generated_date").alias("last_generated"),
        )
    )


def unpaid_transactions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return commissionable sales that earned no credits, or none with a positive amount."""
    run = Run.open(spark, source_dir, settings)
    credits = (
        run.in_scope(run.exports["credits"])
        .where(is_earning_credit())
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.count("*").alias("credit_count"),
            total("credit_amount").alias("credit_total"),
            F.max("credit_amount").alias("best_credit"),
        )
    )
    sales = commissionable(run.in_scope(run.exports["sales_activity"])).select(
        *TRANSACTION_KEY, "partner_code"
    )
    return (
        lookup_join(sales, credits, TRANSACTION_KEY)
        .where(~is_true(F.col("best_credit") > 0))
        .select(
            *sales.columns,
            F.nvl2("credit_count", F.lit("NOT_POSITIVE"), F.lit("NO_CREDIT")).alias(
                "reason"
            ),
            or_zero("credit_count").alias("credit_count"),
            "credit_total",
        )
        .distinct()
        .withColumnRenamed("event_type", "event_type_id")
    )


def _get_clawback_days(sales: DataFrame) -> DataFrame:
    """Return each contract's clawback dates, each with the latest connection on or before that date.

    The as-of match uses a window over one row per contract and day, which avoids a self-join.
    """
    event_date = F.col("compensation_date")
    running_window = Window.partitionBy(*CONTRACT_KEY).orderBy(event_date)
    return (
        sales.where(is_event(CONNECTION, CLAWBACK))
        .dropna(subset=[*CONTRACT_KEY, "compensation_date"])
        .groupBy(*CONTRACT_KEY, event_date)
        .agg(
            F.bool_or(is_event(CONNECTION)).alias("connected"),
            F.bool_or(is_event(CLAWBACK)).alias("reversed"),
        )
        .withColumn(
            "connection_date",
            F.max(F.when(F.col("connected"), event_date)).over(running_window),
        )
        .where("reversed")
        .select(
            *CONTRACT_KEY,
            event_date.alias("clawback_date"),
            "connection_date",
            F.datediff(event_date, "connection_date").alias("days_to_clawback"),
        )
    )


def clawback_matching(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each clawback to the connection it reverses, and compare the paid and recovered amounts."""
    exports = Run.open(spark, source_dir, settings).exports

    def sum_event_credits(event_type: str) -> Column:
        return F.sum(F.when(is_event(event_type), F.col("credit_amount")))

    balances = (
        once_across_feeds(
            exports["credits"].where(
                is_event(CONNECTION, CLAWBACK) & ~is_volume_count()
            )
        )
        .groupBy(*CONTRACT_KEY)
        .agg(
            sum_event_credits(CONNECTION).alias("paid"),
            (-sum_event_credits(CLAWBACK)).alias("recovered"),
        )
    )
    return (
        _get_clawback_days(exports["sales_activity"])
        .join(balances, CONTRACT_KEY, "left")
        .withColumns(
            {column: or_zero(column).cast(TOTAL) for column in ("paid", "recovered")}
        )
        .withColumn("outstanding", (F.col("paid") - F.col("recovered")).cast(TOTAL))
    )
