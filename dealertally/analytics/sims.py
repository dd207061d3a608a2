"""Active SIM counts and prepaid top-up retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.conditions import is_event
from dealertally.functions.money import TOTAL, sum_or_zero
from dealertally.rules import TOPUP
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds

# A sketch has 2 ** 14 buckets, which gives a standard error below 1%.
_HLL_PRECISION_BITS = 14


def topup_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly top-up retention and spend for SIM cohorts defined by acquisition month."""
    sales = Run.open(spark, source_dir, settings).exports["sales_activity"]
    topups = (
        sales.withColumnRenamed("disconnection_dt", "recharge_date")
        .where(is_event(TOPUP) & (F.trim("iccid") != ""))
        .dropna(subset=["accounting_date", "recharge_date"])
    )
    sim_window = Window.partitionBy("sim")
    cohort_window = Window.partitionBy("cohort_month")
    sim_months = (
        once_across_feeds(topups)
        .groupBy(
            F.trim("iccid").alias("sim"),
            F.trunc("recharge_date", "month").alias("month"),
        )
        .agg(F.min("accounting_date").alias("acquired"), F.sum("value").alias("spent"))
        .withColumns(
            {
                "cohort_month": F.trunc(F.min("acquired").over(sim_window), "month"),
                "is_first_month": F.col("month") == F.min("month").over(sim_window),
            }
        )
    )
    cohort_size = F.sum("newcomers").over(cohort_window)
    return (
        sim_months.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_no"),
        )
        .agg(
            F.count("*").alias("active_sims"),
            F.count_if("is_first_month").alias("newcomers"),
            sum_or_zero("spent").alias("topup_total"),
        )
        .select(
            "cohort_month",
            "month_no",
            cohort_size.alias("cohort_size"),
            "active_sims",
            (F.col("active_sims") / cohort_size).alias("retention"),
            "topup_total",
            F.sum("topup_total")
            .over(cohort_window.orderBy("month_no"))
            .cast(TOTAL)
            .alias("cumulative_total"),
        )
    )


def approx_active_sims(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct active SIMs per partner and month, per partner, per month and overall.

    Sales are scanned once to build a HyperLogLog sketch per partner and month; coarser grains merge the sketches.
    """
    sales = Run.open(spark, source_dir, settings).exports["sales_activity"]
    grain = F.get(
        F.lit(["PARTNER_MONTH", "PARTNER", "MONTH", "ALL"]), F.grouping_id().cast("int")
    )
    return (
        sales.where(F.trim("iccid") != "")
        .dropna(subset=["partner_code", "compensation_date"])
        .groupBy(
            "partner_code", F.trunc("compensation_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg(F.trim("iccid"), _HLL_PRECISION_BITS).alias("sketch"),
        )
        .cube("partner_code", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sims"),
        )
        .select("grain", "partner_code", "month_start", "sale_rows", "sims")
    )
