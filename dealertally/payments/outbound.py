"""Outbound finance feeds that list the transactions covered by each monthly payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.conditions import is_commissionable_source, is_unreported_credit
from dealertally.dimensions.classifiers import CREDIT_MAPPINGS, build_classifier_lookup
from dealertally.dimensions.partners import partner_code, with_partner
from dealertally.dimensions.periods import get_latest_periods
from dealertally.functions.money import MONEY
from dealertally.functions.periods import is_monthly, month_start
from dealertally.functions.text import normalize_code
from dealertally.invoicing.lines import invoice_number
from dealertally.operators.joins import lookup_join
from dealertally.payments.runs import RunLedger
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import once_across_feeds
from dealertally.sources.schemas import TRANSACTION_KEY
from dealertally.sources.scratch import ScratchFolder, truncate_lineage
from dealertally.sources.warehouse import Table, Warehouse

OUTBOUND_LEDGER = Table(
    "payments/outbound_credits",
    f"""period string, payment_run_no string, partner_id string, lastname string, payable_ref string,
    receivable_ref string, vat_location string, vat_number string, doc_no string, doc_date date,
    doc_type string, earning_groups string, line_desc string, order_id string, line int, subline int,
    event_type string, compensation_date date, credit_type string, credit_amount {MONEY}, payment_type string""",
    "payment_run_no",
)
FINANCE_FEED = Table(
    "payments/finance_feed",
    f"""payment_run_no string, participant_id string, ar_customer_number string, ap_supplier_number string,
    participant_name string, vat_status string, vat_number string, doc_no string, doc_date string,
    doc_type string, doc_line_type string, doc_line_text string, order_id string, line int, subline int,
    event_type string, compensation_date string, credit_type string, earnings_group string,
    payment_value_exvat {MONEY}, payment_type string""",
    "payment_run_no",
)
FINANCE_TABLE = Table(
    "finance/commission_credits",
    f"{FINANCE_FEED.ddl}, insert_ts timestamp",
    "payment_run_no",
)


def _monthly_periods(run: Run) -> DataFrame:
    periods = get_latest_periods(run.exports["pay_periods"]).selectExpr(
        "name AS period", "startdate", "enddate"
    )
    return run.in_scope(periods).where(is_monthly(F.col("period")))


def _deposit_lines(run: Run) -> DataFrame:
    """Return the distinct deposit lines per partner and period, with each earning group's credit type."""
    credit_types = build_classifier_lookup(run.exports, CREDIT_MAPPINGS).selectExpr(
        "lookup_key AS earning_groups", "name AS credit_type"
    )
    payee_columns = [
        "partner_id",
        "lastname",
        "payable_ref",
        "receivable_ref",
        "vat_location",
        "vat_number",
    ]
    return (
        run.in_scope(run.exports["deposits"])
        .select("partner_code", "period", "earning_groups", "line_desc")
        .transform(lookup_join, credit_types, "earning_groups", "inner")
        .distinct()
        .transform(
            with_partner, run.exports["participants"], *payee_columns, how="inner"
        )
    )


def _credits_by_payment_period(run: Run) -> DataFrame:
    """Return payable credits, with one row for each period that contains the sale date.

    The day after a period is included in it, so a sale on the 1st falls in two periods. Exploding periods
    into days turns the range join into an equi-join and filters out other months' sales before the shuffle.
    The days are materialized first, so that the broadcast decision is based on their actual size.
    """
    days = F.when(
        F.col("startdate") <= F.col("enddate"), F.sequence("startdate", "enddate")
    )
    period_days = (
        _monthly_periods(run)
        .select("period", F.explode(days))
        .toDF("paid_in", "compensation_date")
    )
    sales = run.exports["sales_activity"].where(
        is_commissionable_source(normalize_code("data_source"))
    )
    sales = lookup_join(
        sales, truncate_lineage(period_days), "compensation_date", "inner"
    )
    credits = run.exports["credits"].where(~is_unreported_credit())
    if run.settings.periods is not None:
        # A month's sales are booked in only a few periods, so skip reading the credits of all other periods.
        credits = run.for_periods(
            sales.agg(F.collect_set("period")).first()[0]
        ).in_scope(credits)
    sales = once_across_feeds(sales).select(
        *TRANSACTION_KEY, "compensation_date", "paid_in"
    )
    credits = once_across_feeds(credits).drop("compensation_date")
    return (
        credits.join(sales.hint("merge"), TRANSACTION_KEY)
        .drop("period")
        .withColumnRenamed("paid_in", "period")
    )


def outbound_rows(run: Run) -> DataFrame:
    """Build outbound ledger rows by joining credits to deposit lines on partner, credit type and period."""
    run_date = run.settings.run_date
    matched_credits = lookup_join(
        _credits_by_payment_period(run),
        _deposit_lines(run),
        ["partner_code", "credit_type", "period"],
        "inner",
    )
    document_columns = {
        "doc_no": invoice_number(run_date),
        "doc_date": F.lit(run_date),
        "doc_type": F.when(F.col("credit_amount") >= 0, "Self bill Invoice").otherwise(
            "Credit Note"
        ),
        "payment_type": F.when(
            F.col("event_type").endswith("Back"), "CLAWBACK"
        ).otherwise("PAYMENT"),
        "line": F.col("line_number"),
        "subline": F.col("subline_number"),
    }
    columns = [
        column
        for column in OUTBOUND_LEDGER.schema.names
        if column != OUTBOUND_LEDGER.partition_by
    ]
    return matched_credits.withColumns(document_columns).select(*columns)


def append_outbound_ledger(run: Run) -> DataFrame:
    """Append the run's unbooked periods to the outbound ledger, oldest first, and return all in-scope rows."""
    ledger = RunLedger(run.warehouse, OUTBOUND_LEDGER)
    months = _monthly_periods(run).select(
        "period", month_start(F.col("period")).alias("due")
    )
    unbooked_run = run
    if booked := ledger.booked_periods():
        unbooked_run = run.for_periods(
            set(months.agg(F.collect_set("period")).first()[0]).difference(booked)
        )
    if unbooked_run.settings.periods != ():
        with ScratchFolder(run.spark) as scratch:
            ledger.append(scratch.keep(outbound_rows(unbooked_run)), months)
    return ledger.read(run.settings.periods)


def update_finance_feed(warehouse: Warehouse, outbound: DataFrame) -> DataFrame:
    """Map outbound runs to the finance system's schema, append them to the feed and return the whole feed."""
    column_mapping = {
        "participant_id": partner_code(),
        "participant_name": F.col("lastname"),
        "ar_customer_number": F.col("receivable_ref"),
        "ap_supplier_number": F.col("payable_ref"),
        "vat_status": F.nvl2("vat_location", F.lit("Y"), F.lit("N")),
        "doc_date": F.date_format("doc_date", "yyyyMMdd"),
        "doc_line_type": F.col("earning_groups"),
        "doc_line_text": F.col("line_desc"),
        "compensation_date": F.date_format("compensation_date", "yyyyMMdd"),
        "earnings_group": F.col("earning_groups"),
        "payment_value_exvat": F.col("credit_amount"),
    }
    warehouse.append_partitions(
        FINANCE_FEED, outbound.withColumns(column_mapping), rebalance=False
    )
    return warehouse.read(FINANCE_FEED)


def publish_feed(
    warehouse: Warehouse, feed: DataFrame, insert_ts: datetime
) -> DataFrame:
    """Append unpublished runs to the finance table and return the whole table."""
    warehouse.append_partitions(
        FINANCE_TABLE, feed.withColumn("insert_ts", F.lit(insert_ts)), rebalance=False
    )
    return warehouse.read(FINANCE_TABLE)


def outbound_credits(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Book the credits covered by each month's payments as a numbered run in the outbound ledger."""
    return append_outbound_ledger(Run.open(spark, source_dir, settings))


def finance_feed(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Book the outbound credits and publish each run exactly once to the finance table, using its schema."""
    run = Run.open(spark, source_dir, settings)
    return publish_feed(
        run.warehouse,
        update_finance_feed(run.warehouse, append_outbound_ledger(run)),
        settings.run_time,
    )
