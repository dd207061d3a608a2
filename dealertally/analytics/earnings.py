"""Partner earnings rankings, and rollups by reporting dimension and period hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.dimensions.periods import get_latest_periods
from dealertally.functions.money import (
    TOTAL,
    sum_columns,
    split_earnings_and_clawbacks,
    or_zero,
    ratio,
    total,
    sum_or_zero,
)
from dealertally.functions.periods import is_monthly
from dealertally.operators.hierarchy import ancestors
from dealertally.operators.joins import lookup_join
from dealertally.operators.versions import latest_version
from dealertally.reports.details import aggregate_details
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.schemas import TRANSACTION_KEY


def partner_league(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    places: int = 10,
) -> DataFrame:
    """Return the top partners by commission per month and line of business, with their share of the total."""
    group_keys = ["period", "lob"]
    earnings = aggregate_details(
        Run.open(spark, source_dir, settings),
        [*group_keys, "partner_code"],
        sums={"commission": or_zero("credit_amount")},
        credits_where=is_monthly(F.col("period")) & F.col("lob").isNotNull(),
        sales_where=F.col("partner_code").isNotNull(),
    ).withColumn("commission", F.col("commission").cast(TOTAL))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("commission"), "partner_code")
    )
    return (
        earnings.withColumn("place", rank)
        .where(F.col("place") <= places)
        .join(
            earnings.groupBy(*group_keys).agg(F.sum("commission").alias("whole")),
            group_keys,
        )
        .select(
            *group_keys,
            "place",
            "partner_code",
            "commission",
            ratio(F.col("commission"), F.col("whole")).alias("share"),
        )
    )


def _null_unless_in_grain(dimension_code: str, column: str) -> Column:
    return F.when(F.col("grain").contains(dimension_code), F.col(column)).alias(column)


def commission_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cube earnings, clawbacks and transaction counts by period (P), line of business (L) and dealer (D).

    ``cube`` with a distinct count would expand every transaction eightfold. Instead, one row per transaction and
    group is flagged for each grouping set of L and D. A transaction belongs to one period, so the flags are
    additive like the amounts, and only the finest-grain aggregates are expanded into the eight grouping sets.
    """
    amount_aggs = [total(name).alias(name) for name in ("earned", "clawed_back")]
    transactions = aggregate_details(
        Run.open(spark, source_dir, settings),
        [*TRANSACTION_KEY, "lob", "partner_code"],
        sums=split_earnings_and_clawbacks("credit_amount"),
    )

    def flag_first_row(partition_cols: list[str], *order_cols: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*TRANSACTION_KEY, *partition_cols).orderBy(
                    *order_cols
                )
            )
            == 1
        ).cast("int")

    count_flags = {
        "in_all": flag_first_row([], "lob", "partner_code"),
        "in_lob": flag_first_row(["lob"], "partner_code"),
        "in_dealer": flag_first_row(["partner_code"], "lob"),
        "in_both": F.lit(1),
    }
    base_aggregates = (
        transactions.withColumns(count_flags)
        .groupBy("period", "lob", "partner_code")
        .agg(*amount_aggs, *[F.sum(name).alias(name) for name in count_flags])
    )
    by_lob = F.col("grain").contains("L")
    by_dealer = F.col("grain").contains("D")
    transaction_count = (
        F.when(by_lob & by_dealer, F.col("in_both"))
        .when(by_lob, F.col("in_lob"))
        .when(by_dealer, F.col("in_dealer"))
        .otherwise(F.col("in_all"))
    )
    return (
        base_aggregates.withColumn(
            "grain", F.explode(F.lit(["", "L", "D", "LD", "P", "PL", "PD", "PLD"]))
        )
        .groupBy(
            "grain",
            _null_unless_in_grain("P", "period"),
            _null_unless_in_grain("L", "lob"),
            _null_unless_in_grain("D", "partner_code"),
        )
        .agg(
            *amount_aggs,
            total(sum_columns("earned", "clawed_back")).alias("net"),
            F.sum(transaction_count).alias("transactions"),
        )
        .replace("", "ALL", subset=["grain"])
    )


def period_hierarchy_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each partner's deposits to their own period and every ancestor period, from weeks to years."""
    exports = Run.open(spark, source_dir, settings).exports
    nodes = latest_version(exports["pay_periods"], ["periodseq"], ["removedate"])
    period_ancestors = (
        get_latest_periods(exports["pay_periods"])
        .selectExpr("name AS period", "periodseq AS node")
        .join(ancestors(nodes, "periodseq", "parentseq"), "node")
        .join(
            nodes.selectExpr("periodseq AS ancestor", "name AS period_name"), "ancestor"
        )
    )
    return (
        once_across_feeds(exports["deposits"].where(F.col("partner_code").isNotNull()))
        .groupBy("partner_code", "period")
        .agg(F.count("*").alias("deposits"), F.sum("deposit_amount").alias("amount"))
        .transform(lookup_join, period_ancestors, "period", "inner")
        .groupBy("partner_code", F.col("ancestor").alias("periodseq"), "period_name")
        .agg(
            F.max("steps").alias("levels_below"),
            F.sum("deposits").alias("deposit_count"),
            sum_or_zero(F.when(F.col("steps") == 0, F.col("amount"))).alias(
                "own_amount"
            ),
            sum_or_zero("amount").alias("amount"),
        )
    )
