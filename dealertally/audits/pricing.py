"""Audit the pricebook and the bonuses paid from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import TOTAL, or_zero
from dealertally.functions.text import any_of, normalize_code
from dealertally.operators.intervals import coverage, merge_stretches, ranges_in_force
from dealertally.operators.joins import lookup_join
from dealertally.reports.exceptions import candidate_rows
from dealertally.reports.pricebook import (
    BROADBAND_DEVICE,
    CHECKS,
    OFFER_KEY,
    VOICE_DEVICE,
    lookup_name,
    offers,
    with_offer,
)
from dealertally.rules import CONNECTION
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.schemas import TRANSACTION_KEY

_OFFER_TERMS = [
    "mdlt_name",
    "partner_code",
    "product_code",
    "tariff_code",
    "tenure",
    "reward_type",
    "commitment_type",
    "source_attr",
]
_START = "effective_start_dt"
_END = "effective_end_dt"


def _get_bonus_prices(pricebook: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the number of effective connection bonus prices and the latest value per offer and sale date."""
    is_bonus = F.when(
        F.col("lookup_name").isin(BROADBAND_DEVICE), F.col("device_prices")
    ).otherwise(any_of(map(F.col, CHECKS)))
    prices = offers(pricebook).where(is_bonus).withColumnRenamed("value", "book_value")
    sales_with_offer = with_offer(sales.withColumn("lookup_name", lookup_name()))
    return ranges_in_force(
        sales_with_offer, prices, OFFER_KEY, "price_date", _START, _END, "book_value"
    )


def price_variance_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the bonus paid for each pay-monthly connection with the pricebook value effective on its date."""
    run = Run.open(spark, source_dir, settings)
    is_connection = F.upper("event_type") == CONNECTION
    lookup = F.col("lookup_name")
    expected_bonus_type = F.when(lookup.isin(VOICE_DEVICE), "HANDSET").when(
        lookup.isin(BROADBAND_DEVICE), "DEVICE"
    )
    paid_bonus_type = F.regexp_extract(
        normalize_code("credit_type"), r"_(HANDSET|DEVICE|TARIFF)\z", 1
    )
    bonuses = (
        run.in_scope(run.exports["credits"])
        .where(is_connection & (paid_bonus_type != ""))
        .groupBy(*TRANSACTION_KEY, paid_bonus_type.alias("bonus"))
        .agg(F.sum("credit_amount").alias("paid"))
    )
    connections = (
        candidate_rows(run)
        .withColumnRenamed("event_type_id", "event_type")
        .where(is_connection & lookup.isNotNull())
        .withColumn("bonus", expected_bonus_type.otherwise("TARIFF"))
    )
    prices = _get_bonus_prices(
        run.exports["pricebook"],
        run.in_scope(run.exports["sales_activity"]).where(is_connection),
    )
    variance = (or_zero("paid") - F.col("book_value")).cast(TOTAL)
    status = (
        F.when(variance > 0, "OVERPAID")
        .when(variance < 0, "UNDERPAID")
        .when(variance == 0, "AGREED")
    )
    return (
        lookup_join(connections, bonuses, [*TRANSACTION_KEY, "bonus"])
        .transform(with_offer)
        .transform(lookup_join, prices, [*OFFER_KEY, "price_date"])
        .select(
            "period",
            "order_id",
            "line_number",
            "subline_number",
            "partner_code",
            "lookup_name",
            "tariff_code",
            "accounting_date",
            or_zero("ranges").alias("price_rows"),
            "book_value",
            or_zero("paid").cast(TOTAL).alias("paid"),
            variance.alias("variance"),
            status.otherwise("NO_PRICE").alias("status"),
        )
    )


def pricebook_overlaps_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find date ranges within each offer's lifetime with no price (gaps) or multiple prices (overlaps)."""
    pricebook = Run.open(spark, source_dir, settings).exports["pricebook"].distinct()
    issue = F.when(F.col("prices") == 0, "GAP").when(F.col("prices") > 1, "OVERLAP")
    return (
        coverage(pricebook, _OFFER_TERMS, _START, _END, {"prices": F.lit(True)})
        .withColumn("issue", issue)
        .transform(merge_stretches, _OFFER_TERMS, "issue")
        .where(F.col("issue").isNotNull())
        .select(
            *_OFFER_TERMS,
            "from_date",
            "to_date",
            "issue",
            F.datediff("to_date", "from_date").alias("days"),
        )
    )
