"""Export the dealer statement as sequence-numbered CSV files, one per service and month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.control.counters import SequenceAllocator, numbered_file_name
from dealertally.functions.money import MONEY, TOTAL, sum_columns
from dealertally.functions.periods import is_monthly, month_number, month_start
from dealertally.operators.joins import lookup_join
from dealertally.reports.details import DETAIL_SOURCES
from dealertally.reports.report import Report
from dealertally.reports.statement import of_service, statement_rows
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.outbox import Outbox
from dealertally.sources.warehouse import Table

# Extract file schema: column name, data type and dealer-facing header.
_LAYOUT = [
    ("partner_code", "string", "Partner Code"),
    ("partner_name", "string", "Partner Name"),
    ("bus_service_type", "string", "Service Type"),
    ("connection_id", "string", "Connection ID"),
    ("connection_dt", "date", "Connection Date"),
    ("disconnection_dt", "date", "Disconnection Date"),
    ("reason_code", "string", "Disconnection Reason"),
    ("adjustment_date", "date", "Adjustment Date"),
    ("addon_date", "date", "Add-On Date"),
    ("imei1", "string", "IMEI1"),
    ("imei2", "string", "IMEI2"),
    ("topup_date", "date", "PrePay TopUp Date"),
    ("txn_ref_no", "string", "PrePay Topup Ref"),
    ("event_type", "string", "Event Type"),
    ("iccid", "string", "ICCID"),
    ("msisdn", "string", "Initial MSISDN"),
    ("portin_msisdn", "string", "Port In MSISDN"),
    ("product_code", "string", "Device Product Code"),
    ("product_desc", "string", "Device Product Name"),
    ("source", "string", "Source"),
    ("tariff_code", "string", "Tariff ID"),
    ("tariff_desc", "string", "Tariff Name"),
    ("tenure", MONEY, "Tenure(Months)"),
    ("addon_name", "string", "Add-On Name"),
    ("first_name", "string", "First Name"),
    ("last_name", "string", "Last Name"),
    ("sold_by_dealer_code", "string", "Sold By Dealer Code"),
    ("comments", "string", "Comments"),
    ("connections", "int", "Connections"),
    ("total_payment", TOTAL, "Total Payment"),
    ("tariff_bonus", TOTAL, "Tariff Bonus"),
    ("device_bonus", MONEY, "Device Bonus"),
    ("addon_bonus", TOTAL, "Addon Bonus"),
    ("usim_bonus", MONEY, "uSIM Refund"),
    ("topup_bonus", MONEY, "Topup Bonus"),
    ("revshare_bonus", MONEY, "Revshare"),
    ("rebate_bonus", MONEY, "Rebate"),
    ("advance_bonus", MONEY, "Advance Payment"),
    ("misc_bonus", MONEY, "Miscellaneous"),
]


@dataclass(frozen=True)
class DealerExtract:
    """Extract definition for one service, excluding the columns that don't apply to it."""

    service: str
    without: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"dealer_extract_{self.service.lower()}"

    @property
    def file_pattern(self) -> str:
        return f"DEALER_DETAILED_STATEMENT_{self.service}_MMYYYY_<SEQ>.csv"

    @property
    def headers(self) -> dict[str, str]:
        return {
            column: header
            for column, _, header in _LAYOUT
            if column not in self.without
        }

    @cached_property
    def table(self) -> Table:
        columns = [
            f"{column} {data_type}"
            for column, data_type, _ in _LAYOUT
            if column not in self.without
        ]
        return Table(
            f"reports/{self.name}", ", ".join(["period string", *columns]), "period"
        )

    @cached_property
    def report(self) -> Report:
        def build(run: Run) -> DataFrame:
            return self.rows(statement_rows(run), run.settings.sender)

        sources = replace(DETAIL_SOURCES, settings=(*DETAIL_SOURCES.settings, "sender"))
        return Report(self.table, build, sources, "total_payment")

    def rows(self, statement_df: DataFrame, sender: str) -> DataFrame:
        """Return unposted monthly lines with a non-zero payment, combining bonuses into dealer-facing categories."""
        is_due = (
            is_monthly(F.col("period"))
            & (F.col("total_payment") != 0)
            & (F.col("is_posted") == 0)
        )
        derived_cols = {
            "tariff_bonus": sum_columns(
                "tariff_bonus", "mrcsubsidy_bonus", "mrcshare_bonus"
            ),
            "addon_bonus": sum_columns(
                "addon_bonus", "addon_mrcshare_bonus", "addon_subsidy_bonus"
            ),
            "device_bonus": F.col("promotion_bonus"),
            "source": F.lit(sender),
        }
        return self.table.conform(
            of_service(statement_df, self.service)
            .where(is_due)
            .withColumns(derived_cols)
        )

    def requests(self, run: Run) -> DataFrame:
        """Return a file sequence number request for each of the run's stored periods."""
        return run.in_scope(run.warehouse.partition_rows(self.table)).select(
            "period",
            F.lit(self.file_pattern).alias("extract_name"),
            month_number(month_start(F.col("period"))).alias("extract_month"),
        )

    def write(self, run: Run, allocations_df: DataFrame) -> DataFrame:
        """Write any missing files for the allocated sequence numbers and return the rows with their file names."""
        df = allocations_df.where(
            F.col("extract_name") == self.file_pattern
        ).withColumn("file_name", numbered_file_name())
        output_df = lookup_join(
            run.stored(self.table), df.select("period", "file_name"), "period"
        )
        Outbox(run.warehouse, self.name).write_csv(output_df, self.headers)
        return output_df.select("period", "file_name", *self.headers)


PAYM_EXTRACT = DealerExtract(
    "PAYM", without=("topup_bonus", "revshare_bonus", "rebate_bonus")
)
PAYG_EXTRACT = DealerExtract("PAYG")


def deliver_extracts(
    run: Run, extracts: Sequence[DealerExtract], request_id: str
) -> list[DataFrame]:
    """Write a file for each extract and stored period of the run, and return each extract's rows.

    Idempotent per ``request_id``: a retry allocates no new sequence numbers and writes only missing files.
    """
    df = reduce(DataFrame.unionByName, [extract.requests(run) for extract in extracts])
    allocations_df = SequenceAllocator(run.warehouse).draw(
        df.withColumn("request_id", F.lit(request_id)), [F.col("period")]
    )
    return run_concurrently(
        run.spark, [partial(extract.write, run, allocations_df) for extract in extracts]
    )


def _export_extract(run: Run, extract: DealerExtract) -> DataFrame:
    extract.report.rebuild(run.with_settings(registered_events_only=True))
    return deliver_extracts(
        run, [extract], request_id=run.settings.run_time.isoformat()
    )[0]


def dealer_extract_paym(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the pay-monthly statement of registered events as one numbered CSV file per month."""
    return _export_extract(Run.open(spark, source_dir, settings), PAYM_EXTRACT)


def dealer_extract_payg(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the prepaid statement of registered events as one numbered CSV file per month."""
    return _export_extract(Run.open(spark, source_dir, settings), PAYG_EXTRACT)
