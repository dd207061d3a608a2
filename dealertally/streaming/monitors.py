"""Live tables for monitoring between period closes.

Late-arriving credits and sales must always be counted, so these streams have no watermark and their
state is unbounded. The state holds keys, digests and totals, and is stored on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally import rules
from dealertally.conditions import (
    has_transaction_key,
    is_event,
    is_tracking_only_credit,
)
from dealertally.functions.money import TOTAL, sum_columns, split_earnings_and_clawbacks
from dealertally.functions.text import row_digest
from dealertally.reports.exceptions import commissionable
from dealertally.reports.pricebook import (
    FLAGS,
    lookup_name,
    price_cover,
    with_missing_flags,
)
from dealertally.run import Run
from dealertally.sources.exports import Exports
from dealertally.sources.schemas import TRANSACTION_KEY
from dealertally.sources.warehouse import Table
from dealertally.streaming.approvals import APPROVAL_INBOX
from dealertally.streaming.live_table import LiveTable

_SALT_BUCKETS = 64
_ALERT_COLUMNS = [
    "period",
    "order_id",
    "line_number",
    "subline_number",
    "event_type_id",
    "partner_code",
    "tariff_code",
    "product_code",
    "lookup_name",
    "missing",
]


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping row digests in state rather than full rows.

    A salted first pass prevents skew by spreading the duplicates of a row across tasks.
    """
    dedup_keys = {
        "_digest": row_digest(rows.columns),
        "_salt": F.spark_partition_id() % _SALT_BUCKETS,
    }
    return (
        rows.withColumns(dedup_keys)
        .dropDuplicates(list(dedup_keys))
        .dropDuplicates(["_digest"])
        .drop(*dedup_keys)
    )


def _accruals(run: Run, arrivals: Exports) -> DataFrame:
    return (
        _deduplicate_stream(
            arrivals["credits"].where(~is_tracking_only_credit()).drop("feed")
        )
        .groupBy("period", "partner_code")
        .agg(
            F.count("*").alias("credit_count"),
            *[
                F.sum(amount).alias(name)
                for name, amount in split_earnings_and_clawbacks(
                    "credit_amount"
                ).items()
            ],
            F.max("credit_generated_date").alias("last_generated"),
        )
        .withColumn("accrued", sum_columns("earned", "clawed_back"))
    )


def _matches(run: Run, arrivals: Exports) -> DataFrame:
    """Match credits to sales by aggregating their union. A stream-stream join would buffer and pair every row."""
    sales_df = arrivals["sales_activity"].selectExpr(
        *TRANSACTION_KEY, "true AS is_sale"
    )
    credits_df = arrivals["credits"].selectExpr(
        *TRANSACTION_KEY, "false AS is_sale", "credit_amount"
    )
    status = F.when(F.col("sale_rows") == 0, "NO_SALE").when(
        F.col("credit_rows") == 0, "NO_CREDIT"
    )
    return (
        sales_df.unionByName(credits_df, allowMissingColumns=True)
        .where(has_transaction_key())
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.count_if("is_sale").alias("sale_rows"),
            F.count_if(~F.col("is_sale")).alias("credit_rows"),
            F.sum("credit_amount").alias("credit_total"),
        )
        .withColumn("status", status.otherwise("MATCHED"))
        .withColumnsRenamed({"line_number": "line", "subline_number": "subline"})
    )


def _weekly_counts(run: Run, arrivals: Exports) -> DataFrame:
    is_first_topup = is_event(rules.TOPUP) & (F.col("line_number") == 1)
    return (
        arrivals["sales_activity"]
        .where(
            (is_event(rules.CONNECTION, rules.CLAWBACK) | is_first_topup)
            & F.col("compensation_date").isNotNull()
        )
        .select(
            F.trunc("compensation_date", "week").alias("week_start"),
            "partner_code",
            *TRANSACTION_KEY,
        )
        .transform(_deduplicate_stream)
        .groupBy("week_start", "partner_code")
        .agg(
            F.count_if(is_event(rules.CONNECTION)).alias("connections"),
            F.count_if(is_event(rules.CLAWBACK)).alias("clawbacks"),
            F.count_if(is_first_topup).alias("first_topups"),
        )
        .withColumn("net_adds", F.expr("connections + first_topups - clawbacks"))
    )


def _alerts(run: Run, arrivals: Exports) -> DataFrame:
    """Flag sales with missing prices. Pricebook coverage is materialized once at stream start, not per batch."""
    prices = price_cover(run.exports["pricebook"])
    prices = run.warehouse.replace(Table.like("live/price_cover", prices), prices)
    missing_flags = F.concat_ws(
        ",", *[F.when(F.col(f"{flag}_missing") == "Y", flag) for flag in sorted(FLAGS)]
    )
    return (
        with_missing_flags(
            commissionable(arrivals["sales_activity"]).withColumn(
                "lookup_name", lookup_name()
            ),
            prices,
        )
        .withColumns({"event_type_id": F.col("event_type"), "missing": missing_flags})
        .where(F.col("missing") != "")
        .select(*_ALERT_COLUMNS)
        .transform(_deduplicate_stream)
    )


# Accrued commission per partner and period. A credit that appears in both feeds is counted once.
PARTNER_ACCRUALS = LiveTable(
    "partner_accruals",
    f"""period string, partner_code string, credit_count bigint, earned {TOTAL}, clawed_back {TOTAL},
    accrued {TOTAL}, last_generated timestamp""",
    ["period", "partner_code"],
    _accruals,
)

# Credit-to-sale match status per transaction, regardless of arrival order.
CREDIT_SALE_MATCH = LiveTable(
    "credit_sale_match",
    f"""order_id string, line int, subline int, event_type string, period string, sale_rows bigint,
    credit_rows bigint, credit_total {TOTAL}, status string""",
    ["order_id", "line", "subline", "event_type", "period"],
    _matches,
)

# Customers gained and lost per partner and week. A restated sale is counted once.
WEEKLY_CONNECTIONS = LiveTable(
    "weekly_connections",
    """week_start date, partner_code string, connections bigint, clawbacks bigint, first_topups bigint,
    net_adds bigint""",
    ["week_start", "partner_code"],
    _weekly_counts,
)

# Sales with missing prices, flagged on arrival so the pricebook can be corrected before the period close.
PRICEBOOK_ALERTS = LiveTable(
    "pricebook_alerts",
    """period string, order_id string, line_number int, subline_number int, event_type_id string,
    partner_code string, tariff_code string, product_code string, lookup_name string, missing string""",
    _ALERT_COLUMNS,
    _alerts,
)

LIVE_TABLES = {
    table.name: table
    for table in (
        PARTNER_ACCRUALS,
        CREDIT_SALE_MATCH,
        WEEKLY_CONNECTIONS,
        PRICEBOOK_ALERTS,
        APPROVAL_INBOX,
    )
}
