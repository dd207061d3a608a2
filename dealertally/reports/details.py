"""Dealer details: payable credits joined to their sales. Base table for the other dealer reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally import rules
from dealertally.conditions import is_event, is_legacy_sale, is_unreported_credit
from dealertally.dimensions.mapping import get_credit_mapping
from dealertally.dimensions.partners import with_partner
from dealertally.dimensions.periods import get_latest_periods, get_period_dates
from dealertally.functions.money import MONEY
from dealertally.functions.text import normalize_code, matches_any_pattern
from dealertally.operators.joins import fits_broadcast, lookup_join
from dealertally.reports.report import Report, Sources
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.schemas import TRANSACTION_KEY
from dealertally.sources.warehouse import Table

# Transaction-level statement columns, as opposed to credit-level columns.
TRANSACTION_COLUMNS = f"""
    order_id string, line_number int, subline_number int, event_type string, period string,
    period_start_date date, period_end_date date, connection_id string, connection_dt date,
    disconnection_dt date, reason_code string, adjustment_date date, addon_date date, topup_date date,
    partner_code string, partner_name string, lob string, bus_service_type string, business_type string,
    service_type string, contract_type string, commitment_type string, tenure {MONEY},
    product_code string, product_desc string, tariff_code string, tariff_desc string,
    addon_name string, addon_value {MONEY}, imei1 string, imei2 string, iccid string, msisdn string,
    portin_msisdn string, first_name string, last_name string, bill_to_cust_id string,
    customer_status string, sold_by_dealer_code string, channel string, channel_name string,
    data_source string, txn_ref_no string, adhoc_trans boolean"""

DEALER_DETAILS = Table(
    "reports/dealer_details",
    f"""{TRANSACTION_COLUMNS},
    credit_type string, credit_name string, credit_amount {MONEY}, connections int,
    compensation_date date, accounting_date date, sale_value {MONEY}, plan_desc string,
    device_desc string, product_group string, customer_type string, tariff_price {MONEY},
    discount_type string, mrc string, mrc_less_vat string, triple_net string, targeted_mrc {MONEY},
    partner_margin {MONEY}, device_cost {MONEY}, comments string, week_in_year int, modified_ts timestamp""",
    "period",
)

DETAIL_SOURCES = Sources(
    facts=("sales_activity", "credits"),
    lookups=("participants", "pay_periods", "classifiers", "category_classifiers"),
    settings=("registered_events_only", "latest_period_only", "sub_brand"),
)

# Skip pre-aggregation up to this many sales per key, since it requires a shuffle of all their columns.
MAX_UNAGGREGATED_SALES = 32

# Target date column -> source date column of the sale. The credit type determines which target is populated.
_DATES_BY_KIND = {
    "adjustment_date": "event_date",
    "addon_date": "accounting_date",
    "connection_dt": "accounting_date",
}


def detail_rows(run: Run) -> DataFrame:
    """Return one row per payable credit, sale with the same transaction key, and mapping entry.

    Credits with no matching sale or mapping are dropped; ``dropped_credit_audit`` reports them. The partner
    code comes from the sale, while the name comes from the credited partner. A period with two versions
    duplicates every row unless ``Settings.latest_period_only`` is set.
    """
    settings = run.settings
    audit_cols = {
        "week_in_year": F.lit(settings.run_date.isocalendar().week),
        "modified_ts": F.lit(settings.run_time),
    }
    return DEALER_DETAILS.conform(
        _join_periods_and_sales(
            run, _with_partner_name(run, _payable_credits(run)), _sales(run)
        ).withColumns(audit_cols)
    )


def aggregate_details(
    run: Run,
    grain: Sequence[str],
    details_df: DataFrame | None = None,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    sale_maxima: Sequence[str] = (),
    others: Sequence[Column] = (),
    credits_where: Column | str = "true",
    sales_where: Column | str = "true",
) -> DataFrame:
    """Aggregate ``details_df`` by ``grain``, or compute the same result from the exports if it is omitted.

    When reading the exports, each transaction's credits are pre-aggregated to ``grain`` before the join to
    sales. If any key has many sales, the sales are pre-aggregated too and sums are multiplied by their count,
    so a many-to-many join key costs the sum of its row counts rather than their product.

    Args:
        sums: Expressions to sum, over credit columns including ``type_code``.
        maxima: Expressions to take the maximum of, over the same columns.
        sale_maxima: Sale columns to take the maximum of.
        others: Additional aggregates over the transaction key that are unaffected by duplicate rows.
        credits_where: Filter predicate on credit or mapping columns.
        sales_where: Filter predicate on sale columns.
    """
    sums, maxima = sums or {}, maxima or {}
    credit_aggs = [
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    ]
    sale_aggs = [F.max(name).alias(name) for name in sale_maxima]
    if details_df is not None:
        df = (
            details_df.where(credits_where)
            .where(sales_where)
            .withColumn("type_code", normalize_code("credit_type"))
        )
        return (
            df.withColumns({**sums, **maxima})
            .groupBy(*grain)
            .agg(*credit_aggs, *sale_aggs, *others)
        )

    required_cols = {*TRANSACTION_KEY, *grain}
    required_cols |= {
        col
        for kind, source in _DATES_BY_KIND.items()
        if kind in grain
        for col in ("date_kind", source)
    }

    def pre_aggregate(df: DataFrame, *aggregates: Column) -> DataFrame:
        group_cols = [
            col for col in df.columns if col in required_cols or col == "partner_code"
        ]
        return df.groupBy(*group_cols).agg(*aggregates)

    credits_df = (
        _payable_credits(run).where(credits_where).withColumns({**sums, **maxima})
    )
    if "partner_name" not in grain:
        credits_df = credits_df.drop("partner_code")
    elif fits_broadcast(run.exports["participants"]):
        credits_df = _with_partner_name(run, credits_df)
    else:
        # The name lookup needs a shuffle join on the partner, so pre-aggregate to shuffle fewer rows.
        credits_df = _with_partner_name(run, pre_aggregate(credits_df, *credit_aggs))
    credits_df = pre_aggregate(credits_df, *credit_aggs)
    sales_df = _sales(run).where(sales_where)
    if (
        run.exports.largest_transaction("sales_activity", run.settings.periods)
        <= MAX_UNAGGREGATED_SALES
    ):
        df = _join_periods_and_sales(run, credits_df, sales_df)
    else:
        df = _join_periods_and_sales(
            run,
            credits_df,
            pre_aggregate(sales_df, F.count("*").alias("sales"), *sale_aggs),
        )
        df = df.withColumns({name: F.col(name) * F.col("sales") for name in sums})
    return df.groupBy(*grain).agg(*credit_aggs, *sale_aggs, *others)


def filter_reported_events(run: Run, df: DataFrame) -> DataFrame:
    """Keep rows whose event has an exact match in ``event_types`` if ``Settings.registered_events_only`` is set."""
    if not run.settings.registered_events_only:
        return df
    registered_events_df = run.exports["event_types"].selectExpr(
        "eventtypeid AS event_type"
    )
    return lookup_join(df, registered_events_df, "event_type", "left_semi")


def reported_mapping(run: Run) -> DataFrame:
    """Return the mapping entries used to report credits."""
    mapping_df = filter_reported_events(run, get_credit_mapping(run.exports))
    return mapping_df.select(
        "event_type", "credit_type", "lob", "bus_service_type", "business_type"
    )


def reported_periods(run: Run) -> DataFrame:
    """Return the period versions that supply the period dates for credits."""
    versions_df = run.exports["pay_periods"]
    return get_period_dates(
        get_latest_periods(versions_df)
        if run.settings.latest_period_only
        else versions_df
    )


def _payable_credits(run: Run) -> DataFrame:
    """Prepare the credit side of the details join."""
    credits_df = run.exports.by_transaction("credits", run.settings.periods).where(
        ~is_unreported_credit()
    )
    credits_df = lookup_join(
        credits_df, reported_mapping(run), ["event_type", "credit_type"], "inner"
    )
    type_code = F.col("type_code")
    date_kind = (
        F.when(type_code.isin(rules.ADJUSTMENT_TYPES), "adjustment_date")
        .when(matches_any_pattern(type_code, rules.ADDON), "addon_date")
        .otherwise("connection_dt")
    )
    return (
        credits_df.drop("feed")
        .withColumn("type_code", normalize_code("credit_type"))
        .withColumns(
            {
                "date_kind": date_kind,
                "connections": _connection_delta(run.settings.sub_brand),
            }
        )
    )


def _with_partner_name(run: Run, credits_df: DataFrame) -> DataFrame:
    """Replace the credited partner's code with its name."""
    return with_partner(credits_df, run.exports["participants"], "partner_name").drop(
        "partner_code"
    )


def _sales(run: Run) -> DataFrame:
    """Prepare the sales side of the details join."""
    derived_cols = {
        "connection_id": F.concat("order_id", F.lit("/"), "line_number"),
        "topup_date": F.when(is_event(rules.TOPUP), F.col("event_date")),
        "first_name": F.trim("first_name"),
        "last_name": F.trim("last_name"),
    }
    return (
        run.exports.by_transaction("sales_activity", run.settings.periods)
        .where(~is_legacy_sale())
        .withColumnsRenamed({"compensation_date": "event_date", "value": "sale_value"})
        .withColumns(derived_cols)
    )


def _join_periods_and_sales(
    run: Run, credits_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Join credits to periods and sales. Sales are joined last so a later groupBy can reuse their partitioning."""
    # Both sides grow with business volume, so avoid a broadcast join even if the compressed files are small.
    df = lookup_join(credits_df, reported_periods(run), "period").join(
        sales_df.hint("merge"), TRANSACTION_KEY
    )
    dates = {
        kind: source
        for kind, source in _DATES_BY_KIND.items()
        if {"date_kind", source} <= set(df.columns)
    }
    return df.withColumns(
        {
            kind: F.when(F.col("date_kind") == kind, F.col(source))
            for kind, source in dates.items()
        }
    )


def _connection_delta(sub_brand: str | None) -> Column:
    """Return +1 for a customer acquisition, -1 for a clawback of one, and 0 otherwise."""
    connection_events = [rules.CONNECTION]
    clawback_events = [rules.CLAWBACK]
    if sub_brand:
        connection_events.append(rules.SUB_BRAND_CONNECTION.format(brand=sub_brand))
        clawback_events.append(rules.SUB_BRAND_CLAWBACK.format(brand=sub_brand))
    delta = is_event(*connection_events).cast("int") - is_event(*clawback_events).cast(
        "int"
    )
    is_first_topup = is_event(rules.TOPUP) & (F.col("line_number") == 1)
    return (
        F.when(is_first_topup, 1)
        .when(normalize_code("event_description") == "ACQUISITION", delta)
        .otherwise(0)
    )


DETAILS_REPORT = Report(DEALER_DETAILS, detail_rows, DETAIL_SOURCES, "credit_amount")


def dealer_details(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store every payable credit with its sale, partner, line of business and period."""
    return DETAILS_REPORT.rebuild(Run.open(spark, source_dir, settings))
