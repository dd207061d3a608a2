"""Mid-monthly close: build invoices for the weeks calculated since the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.control.triggers import (
    TriggerLedger,
    deduplicate_triggers,
    trigger_order,
)
from dealertally.functions.money import PAYABLE
from dealertally.functions.periods import MID_MONTHLY
from dealertally.invoicing.lines import MID_MONTHLY_INVOICE, rebuild_lines
from dealertally.invoicing.manifest import document_names, assign_file_sequences
from dealertally.invoicing.totals import total_rows
from dealertally.operators.joins import lookup_join
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.warehouse import Table

MID_MONTHLY_DOCUMENTS = Table(
    "invoicing/midmonthly_documents",
    f"""run_id bigint, invoice_no string, period string, account_no string, file_sequence string,
    document_name string, gross_total {PAYABLE}""",
    "run_id",
)


def midmonthly_close_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process all pending mid-monthly triggers and return the numbered invoice documents for each.

    Deposits are read once regardless of how many triggers are pending; sequence numbers still follow trigger order.
    Allocations are keyed by run id, so a restart reuses the same numbers.
    """
    return close_pending_weeks(Run.open(spark, source_dir, settings))


def close_pending_weeks(run: Run) -> DataFrame:
    triggers = TriggerLedger(run, MID_MONTHLY)
    triggers.take_in(run.exports["run_triggers"])
    pending = deduplicate_triggers(triggers.pending()).withColumns(
        {"period": F.col("period_name"), "request_id": F.col("run_id").cast("string")}
    )
    periods, run_ids = pending.agg(
        F.collect_set("period"), F.collect_set("request_id")
    ).first()
    if not periods:
        return MID_MONTHLY_DOCUMENTS.empty(run.spark)

    lines = rebuild_lines(run.for_periods(periods), MID_MONTHLY_INVOICE)
    issues = assign_file_sequences(
        run.warehouse, pending, lines, trigger_order()
    ).select("run_id", "period", "file_sequence")
    documents = lookup_join(total_rows(lines), issues, "period", "inner").withColumns(
        document_names()
    )
    run.warehouse.replace_partitions(MID_MONTHLY_DOCUMENTS, documents, run_ids)
    triggers.complete(pending)
    return run.warehouse.read(MID_MONTHLY_DOCUMENTS, run_ids)
