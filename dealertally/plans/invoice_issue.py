"""Issue mid-monthly and approved invoices, recording their text, status and latest sequence number."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.approvals.subjects import approvals
from dealertally.control.counters import COUNTER_KEY
from dealertally.functions.periods import month_number, month_start
from dealertally.invoicing import manifest
from dealertally.invoicing.lines import (
    MID_MONTHLY_INVOICE,
    invoice_type,
    line_rows,
    read_stored_lines,
)
from dealertally.operators.joins import lookup_join
from dealertally.operators.merge import insert_missing, update_matched
from dealertally.payments.paid import paid_periods
from dealertally.plans.midmonthly_close import (
    MID_MONTHLY_DOCUMENTS,
    close_pending_weeks,
)
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.ledger import Ledger
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Table

TRIGGER, APPROVAL = "TRIGGER", "APPROVAL"

_ISSUE_KEY = ["origin", "period", "file_sequence", "as_paid"]
ISSUES = Table(
    "control/issues",
    "origin string, period string, file_sequence string, as_paid boolean, suffix string, done boolean",
)


def store_open_issues(run: Run) -> DataFrame:
    """Register an issue for each numbered trigger and approval, then store the open issues' text and return them.

    An approval issued before its period was paid is reissued once, using the lines as paid.
    """
    tasks = [
        partial(close_pending_weeks, run),
        lambda: manifest.store_approved_manifest(run, line_rows(run), approvals(run)),
    ]
    _, approved_documents = run_concurrently(run.spark, tasks)

    def build_issues(
        documents: DataFrame, origin: str, as_paid: Column, suffix: Column
    ) -> DataFrame:
        issues = documents.select(
            F.lit(origin), "period", "file_sequence", as_paid, suffix, F.lit(False)
        )
        return issues.toDF(*ISSUES.schema.names).distinct()

    is_paid = F.col("period").isin(paid_periods(run.warehouse))
    incoming = build_issues(
        run.warehouse.read(MID_MONTHLY_DOCUMENTS), TRIGGER, F.lit(False), F.lit("")
    )
    incoming = incoming.union(
        build_issues(approved_documents, APPROVAL, is_paid, manifest.approved_suffix())
    )
    ledger = Ledger(run.warehouse, ISSUES)
    issues = ledger.update(
        lambda existing: insert_missing(existing, incoming, _ISSUE_KEY)
    ).where("NOT done")

    for origin in (TRIGGER, APPROVAL):
        origin_issues = issues.where(F.col("origin") == origin)
        scoped_run = run.for_periods(
            origin_issues.agg(F.collect_set("period")).first()[0]
        )
        with ScratchFolder(run.spark) as scratch:
            # While a period is unpaid, a trigger's documents use the lines stored by its run.
            if origin == TRIGGER:
                lines = read_stored_lines(scoped_run, MID_MONTHLY_INVOICE)
            else:
                lines = scratch.keep(line_rows(scoped_run))
            manifest.store_documents(run.warehouse, lines, origin_issues)
    return issues


def invoice_issue_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Issue the invoices for mid-monthly triggers and approvals, and return their stored text and status.

    Issues are marked as done last, so the next run resumes an interrupted one with the same file names and
    sequence numbers. Completed issues are never reprocessed.
    """
    run = Run.open(spark, source_dir, settings)
    warehouse = run.warehouse
    ledger = Ledger(run.warehouse, ISSUES)
    issues = store_open_issues(run)
    bundles = manifest.confirm_documents(warehouse, issues)
    latest_issues = manifest.record_latest_issues(
        warehouse, issues.where(F.col("origin") == TRIGGER)
    )
    ledger.update(
        lambda existing: update_matched(
            existing, issues, _ISSUE_KEY, {"done": F.lit(True)}
        )
    )

    counter_columns = {
        "extract_name": invoice_type(),
        "extract_month": month_number(month_start(F.col("period"))),
    }
    bundle_lookup = (
        issues.withColumns(counter_columns)
        .join(
            latest_issues.where(F.col("extract_name") == MID_MONTHLY_INVOICE),
            COUNTER_KEY,
            "left",
        )
        .select(
            manifest.document_names(F.col("suffix"))["bundle_name"], "origin", "seq_num"
        )
        .toDF("bundle_name", "origin", "latest_seq")
    )
    statuses = warehouse.read(manifest.MANIFEST, bundles).select(
        "document_name", "status"
    )
    return (
        warehouse.read(manifest.DOCUMENT_TEXT, bundles)
        .transform(lookup_join, bundle_lookup, "bundle_name")
        .transform(lookup_join, statuses, "document_name")
        .select(
            "document_name",
            "line_no",
            "origin",
            "period",
            "invoice_no",
            "file_sequence",
            "account_no",
            "title",
            "date_text",
            "sales_period",
            "partner_name",
            "line_text",
            "amount_text",
            "vat_text",
            "gross_text",
            "status",
            "latest_seq",
        )
    )
