"""Test that the invoices of a paid period are immutable across later job runs."""

from pathlib import Path
from dealertally.invoicing.lines import PAID_LINES, invoice_lines_monthly
from dealertally.invoicing.manifest import APPROVED_MANIFEST, DOCUMENT_TEXT
from dealertally.payments.files import ap_payment_file
from dealertally.payments.lines import ap_payment_lines
from dealertally.payments.paid import payment_ledger
from dealertally.plans.invoice_issue import invoice_issue_run
from dealertally.plans.payment_run import approved_payment_run
from tests.tables import APRIL, SUBJECT, utc, values

NEXT_DAY = {"run_time": utc("2026-05-21 08:00")}


def april_files(warehouse):
    patterns = [
        f"*/{table}/period={APRIL}/*.parquet"
        for table in ("invoice_lines_monthly", "ap_payment_lines")
    ]
    return {
        file
        for pattern in [*patterns, "payments/payment_ledger/**/*"]
        for file in Path(warehouse.root).glob(pattern)
    }


def test_invoices_issued_after_payment_match_paid_lines(tables, warehouse, run_job):
    tables.deposit(9).mail("month", f"{SUBJECT} 1 {APRIL} 0003")
    assert values(run_job(invoice_issue_run), "amount_text") == ["9.00"]
    tables.deposit(1)
    run_job(approved_payment_run)
    manifest = values(warehouse.read(APPROVED_MANIFEST))

    tables.deposit(99)
    assert values(
        run_job(invoice_issue_run, **NEXT_DAY),
        "document_name",
        "invoice_no",
        "amount_text",
        "status",
    ) == [
        (
            "MONTHLY_INVOICE_PDF_IP_1_APR2026_0003_APPROVED_20260520.pdf",
            "1200526",
            "10.00",
            "Y",
        )
    ]
    assert values(warehouse.read(APPROVED_MANIFEST)) == manifest


def test_payment_interrupted_before_commit_snapshots_lines_from_retry(
    tables, warehouse, run_job, stopped_at
):
    tables.deposit(10)
    with stopped_at("sources.warehouse.Warehouse.add_partitions"):
        run_job(ap_payment_file, periods=(APRIL,))
    tables.deposit(1)
    paid = values(
        run_job(ap_payment_file, periods=(APRIL,), **NEXT_DAY),
        "invoice_no",
        "line_amount",
    )
    assert (
        values(payment_ledger(warehouse).pinned(PAID_LINES), "invoice_no", "value")
        == paid
        == [("1210526", 11)]
    )
