"""Manifests of invoice documents, with their file names and sequence numbers.

Each issuance of a period's invoices gets the month's next sequence number and produces one document bundle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.approvals.subjects import (
    approvals,
    filter_valid_periods,
    latest_approval_order,
)
from dealertally.control.counters import (
    SequenceAllocator,
    file_sequence,
    record_latest_sequences,
)
from dealertally.functions.money import PAYABLE
from dealertally.functions.periods import document_code, month_number, month_start
from dealertally.invoicing.documents import document_rows
from dealertally.invoicing.lines import (
    INVOICE_LINES,
    MONTHLY_INVOICE,
    PARTNER_FIELDS,
    invoice_type,
    line_rows,
    rebuild_lines,
)
from dealertally.invoicing.totals import INVOICE_KEY, total_rows
from dealertally.operators.joins import lookup_join
from dealertally.operators.merge import update_matched
from dealertally.operators.versions import first_per_key
from dealertally.payments.paid import paid_periods
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.warehouse import Table, Warehouse

INVOICE_COUNTER = "INVOICE"

MANIFEST = Table(
    "invoicing/manifest",
    """period string, file_sequence string, invoice_no string, account_no string, document_name string,
    bundle_name string, status string""",
    "bundle_name",
)
DOCUMENT_TEXT = Table(
    "invoicing/document_text",
    f"""document_name string, file_sequence string, period string, invoice_no string, line_no int,
    account_no string, title string, date_text string, sales_period string,
    {", ".join(f"{field} string" for field in PARTNER_FIELDS)},
    line_text string, amount_text string, vat_text string, gross_text string, bundle_name string""",
    "bundle_name",
)
APPROVED_MANIFEST = Table(
    "invoicing/approved_manifest",
    f"""period string, invoice_no string, invoice_type string, account_no string, source_file string,
    file_sequence string, document_name string, bundle_name string, gross_total {PAYABLE}""",
    "period",
)


def document_names(suffix: Column | str = "") -> dict[str, Column]:
    """Build ``document_name`` and ``bundle_name`` from ``period``, ``account_no`` and ``file_sequence``."""

    def build_file_name(*account_cols: str) -> Column:
        parts = [
            invoice_type(),
            F.lit("INVOICE_PDF"),
            *account_cols,
            document_code(F.col("period")),
            "file_sequence",
        ]
        return F.concat(F.concat_ws("_", *parts), F.lit(suffix), F.lit(".pdf"))

    return {
        "document_name": build_file_name("account_no"),
        "bundle_name": build_file_name(),
    }


def assign_file_sequences(
    warehouse: Warehouse,
    requests: DataFrame,
    lines: DataFrame,
    order_by: Sequence[Column],
) -> DataFrame:
    """Assign a ``file_sequence`` to each request (``request_id``, ``period``) whose period has invoices."""
    counter_key = {
        "extract_name": F.lit(INVOICE_COUNTER),
        "extract_month": month_number(month_start(F.col("period"))),
    }
    invoiced_periods = (
        lines.where(F.col("invoice_no").isNotNull())
        .agg(F.collect_set("period"))
        .first()[0]
    )
    allocations = SequenceAllocator(warehouse).draw(
        requests.where(F.col("period").isin(invoiced_periods)).withColumns(counter_key),
        order_by,
    )
    return allocations.withColumn("file_sequence", file_sequence())


def _collect_bundle_names(issuances: DataFrame) -> list[str]:
    return issuances.agg(
        F.collect_set(document_names(F.col("suffix"))["bundle_name"])
    ).first()[0]


def store_documents(
    warehouse: Warehouse, lines: DataFrame, issuances: DataFrame
) -> None:
    """Write manifest rows (status N) and document text for each issuance (``period``, ``file_sequence``, ``suffix``).

    Issuances whose text is already stored are skipped, except in paid periods, where that text may be a stale draft.
    """
    bundles = list(
        set(_collect_bundle_names(issuances)).difference(
            warehouse.built_partitions(DOCUMENT_TEXT)
        )
    )
    if paid_labels := paid_periods(warehouse):
        bundles = list(
            {
                *bundles,
                *_collect_bundle_names(
                    issuances.where(F.col("period").isin(paid_labels))
                ),
            }
        )

    def with_document_names(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, issuances.select("period", "file_sequence", "suffix"), "period", "inner"
        )
        return joined.withColumns(document_names(F.col("suffix"))).where(
            F.col("bundle_name").isin(bundles)
        )

    if bundles:
        manifest = with_document_names(
            lines.select(*INVOICE_KEY, "account_no").dropna().distinct()
        )
        warehouse.replace_partitions(
            MANIFEST, manifest.withColumn("status", F.lit("N")), bundles
        )
        warehouse.replace_partitions(
            DOCUMENT_TEXT, with_document_names(document_rows(lines)), bundles
        )


def confirm_documents(warehouse: Warehouse, issuances: DataFrame) -> list[str]:
    """Set status Y on the issuances' documents whose text is stored, and return the bundle names."""
    bundles = _collect_bundle_names(issuances)
    stored_text = warehouse.read(DOCUMENT_TEXT, bundles)
    manifest = update_matched(
        warehouse.read(MANIFEST, bundles),
        stored_text,
        ["document_name"],
        {"status": F.lit("Y")},
    )
    warehouse.replace_partitions(MANIFEST, manifest, bundles)
    return bundles


def record_latest_issues(warehouse: Warehouse, issuances: DataFrame) -> DataFrame:
    """Record the highest issued sequence number per invoice type and month as the current one."""
    month = month_number(month_start(F.col("period")))
    grouped = issuances.groupBy(
        invoice_type().alias("extract_name"), month.alias("extract_month")
    )
    latest = grouped.agg(
        F.max(F.col("file_sequence").cast("int")).alias("seq_num"),
        F.lit(None).alias("source_file"),
    )
    return record_latest_sequences(warehouse, latest)


def issue_invoices(
    warehouse: Warehouse, lines: DataFrame, requests: DataFrame
) -> DataFrame:
    """Issue the invoices for each requested period in ``request_id`` order and return their manifest.

    A document starts with status N and is set to Y once its text is stored, so the manifest of an interrupted
    run shows what is missing. Retrying a request completes it with the same sequence number.
    """
    issuances = assign_file_sequences(
        warehouse, requests, lines, [F.col("request_id")]
    ).withColumn("suffix", F.lit(""))
    store_documents(warehouse, lines, issuances)
    bundles = confirm_documents(warehouse, issuances)
    record_latest_issues(warehouse, issuances)
    return warehouse.read(MANIFEST, bundles)


def approved_suffix() -> Column:
    """Extract an approved bundle's file name suffix from ``bundle_name``."""
    return F.regexp_extract("bundle_name", r"_APPROVED_\d+", 0)


def issue_monthly_invoices(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the monthly invoices, issue them with their month's next sequence number and store their text."""
    run = Run.open(spark, source_dir, settings)
    lines = rebuild_lines(run, MONTHLY_INVOICE)
    periods = run.in_scope(run.warehouse.partition_rows(INVOICE_LINES[MONTHLY_INVOICE]))
    return issue_invoices(
        run.warehouse,
        lines,
        periods.withColumn("request_id", F.lit(settings.run_time.isoformat())),
    )


def store_approved_manifest(
    run: Run, lines: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Store the manifest for periods approved in ``subjects``, naming files by latest approval and invoice date.

    The lines of a paid period are immutable, so reruns produce the same document names and amounts.
    """
    latest_approvals = first_per_key(
        filter_valid_periods(subjects), ["period"], latest_approval_order()
    )
    approved_periods = latest_approvals.select("period", "source_file", "file_sequence")
    invoices = lookup_join(
        total_rows(lines, "invoice_date"), approved_periods, "period", "inner"
    )
    suffix = F.concat(F.lit("_APPROVED_"), F.date_format("invoice_date", "yyyyMMdd"))
    return run.store(APPROVED_MANIFEST, invoices.withColumns(document_names(suffix)))


def approved_invoice_manifest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the document names for every approved period, using the sequence number of its latest approval."""
    run = Run.open(spark, source_dir, settings)
    return store_approved_manifest(run, line_rows(run), approvals(run))
