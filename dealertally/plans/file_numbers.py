"""Reserve sequence numbers for the files that triggered runs will write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.control.counters import SequenceAllocator, numbered_file_name
from dealertally.control.triggers import deduplicate_triggers, trigger_order
from dealertally.functions.periods import (
    is_mid_monthly,
    is_monthly,
    month_number,
    month_start,
    shift_month,
)
from dealertally.invoicing.manifest import INVOICE_COUNTER
from dealertally.reports.extracts import PAYG_EXTRACT, PAYM_EXTRACT
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings


def reserve_file_numbers(run: Run, triggers: DataFrame) -> DataFrame:
    """Allocate sequence numbers, in trigger order, for each run's invoices and each monthly run's dealer extracts.

    Allocations are keyed by run id, which the close runs use to look them up. A trigger without a recognized
    period defaults to the month before the run date.
    """
    period = F.trim("period_name")
    counters = F.when(
        is_monthly(period),
        F.lit([INVOICE_COUNTER, PAYM_EXTRACT.file_pattern, PAYG_EXTRACT.file_pattern]),
    )
    month = F.when(is_monthly(period) | is_mid_monthly(period), month_start(period))
    requests = deduplicate_triggers(triggers).select(
        "*",
        F.col("run_id").cast("string").alias("request_id"),
        F.explode(counters.otherwise(F.lit([INVOICE_COUNTER]))).alias("extract_name"),
        month_number(
            month.otherwise(F.lit(shift_month(run.settings.run_date, -1)))
        ).alias("extract_month"),
    )
    allocations = SequenceAllocator(run.warehouse).draw(requests, trigger_order())
    return allocations.select(
        "run_id",
        "extract_name",
        "extract_month",
        "seq_num",
        numbered_file_name().alias("file_name"),
    )


def file_numbers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reserve file numbers for all triggered runs, so downstream consumers can be given file names in advance."""
    run = Run.open(spark, source_dir, settings)
    return reserve_file_numbers(run, run.exports["run_triggers"])
