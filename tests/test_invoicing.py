import pytest

from dealertally.control.counters import LATEST_SEQUENCES
from dealertally.invoicing import manifest
from dealertally.invoicing.balances import partner_balances
from dealertally.invoicing.documents import invoice_documents
from dealertally.invoicing.lines import invoice_lines_monthly
from dealertally.invoicing.manifest import (
    MANIFEST,
    approved_invoice_manifest,
    issue_monthly_invoices,
)
from dealertally.invoicing.totals import invoice_sections, invoice_totals
from dealertally.operators import numbering
from dealertally.sources.ledger import Ledger
from tests.tables import APRIL, MARCH, SUBJECT, WEEK, utc, values


def test_lines_require_ledger_code_and_deduplicate_deposits_across_feeds(
    tables, run_job
):
    tables.deposit(10).deposit(10, feed="PAYG").deposit(1).deposit(
        99, earning_groups="uncoded"
    )
    tables.deposit(2, partner_code="IP_8").deposit(3, partner_code="IP_9")
    assert values(
        run_job(invoice_lines_monthly),
        "account_no",
        "invoice_no",
        "value",
        "vat_percent",
    ) == [
        (None, None, 5, 0),
        ("IP_1", "1200526", 11, 20),
    ]


def test_totals_and_title(tables, run_job):
    tables.deposit(100).deposit(-20, line_desc="Clawback").deposit(
        -0.025, period=MARCH
    ).deposit(-0.004, period=WEEK)
    assert values(
        run_job(invoice_totals),
        "period",
        "net_total",
        "vat_total",
        "gross_total",
        "title",
    ) == [
        (WEEK, 0, 0, 0, "Self Billed Invoice"),
        (APRIL, 80, 16, 96, "Self Billed Invoice"),
        (MARCH, -0.03, -0.01, -0.04, "Self Credit"),
    ]


def test_vat_just_below_half_a_penny_is_not_rounded_twice(tables, run_job):
    tables.partner("2", vat_fraction=0.005001).deposit(0.9998, partner_code="IP_2")
    assert values(run_job(invoice_totals), "vat_total") == [0]


def test_sections_are_numbered_consecutively_and_rounded_independently(tables, run_job):
    tables.deposit(0.004, line_desc=" hbb hub").deposit(0.004, line_desc=None)
    assert values(
        run_job(invoice_sections),
        "section_no",
        "section",
        "gross_total",
        "invoice_gross",
    ) == [
        (1, "OTHER", 0, 0.01),
        (2, "HBB", 0, 0.01),
    ]


@pytest.mark.parametrize(
    "window_rows",
    [numbering.MAX_WINDOW_ROWS, 1],
    ids=["small invoices", "oversized invoices"],
)
def test_documents_order_lines_by_section_only_on_monthly_invoices(
    tables, run_job, monkeypatch, window_rows
):
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", window_rows)
    for period in (APRIL, WEEK):
        tables.deposit(-1234.5, line_desc="HBB", period=period).deposit(
            1, period=period
        ).deposit(2, line_desc=None, period=period)
    documents_df = run_job(invoice_documents)
    assert values(documents_df, "period", "line_no", "line_text") == [
        (WEEK, 1, "HBB"),
        (WEEK, 2, "Voice"),
        (WEEK, 3, ""),
        (APRIL, 1, "Voice"),
        (APRIL, 2, ""),
        (APRIL, 3, "HBB"),
    ]
    last_line_df = documents_df.where(f"period = '{APRIL}' AND line_no = 3")
    assert values(
        last_line_df,
        "date_text",
        "sales_period",
        "address1",
        "amount_text",
        "vat_text",
        "gross_text",
    ) == [
        ("20/05/2026", "1/4/2026 to 30/4/2026", "", "(1,234.50)", "20%", "(1,477.80)")
    ]


def test_failed_invoice_run_stays_pending_and_resumes_with_same_number(
    tables, warehouse, run_job, monkeypatch
):
    tables.deposit(5).deposit(5, period=MARCH, partner_code="IP_9")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(manifest, "document_rows", lambda lines: 1 / 0)
        run_job(issue_monthly_invoices)
    assert values(warehouse.read(MANIFEST), "status") == ["N"]

    run_job(issue_monthly_invoices)
    run_job(issue_monthly_invoices, run_time=utc("2026-05-20 15:00"))
    assert values(warehouse.read(MANIFEST), "document_name", "status") == [
        ("MONTHLY_INVOICE_PDF_IP_1_APR2026_0001.pdf", "Y"),
        ("MONTHLY_INVOICE_PDF_IP_1_APR2026_0002.pdf", "Y"),
    ]
    assert values(Ledger(warehouse, LATEST_SEQUENCES).read()) == [
        ("MONTHLY", "042026", 2, None)
    ]


def test_approved_documents_use_sequence_number_of_latest_approval(tables, run_job):
    tables.deposit(5, period=WEEK).deposit(5)
    tables.mail("new", f"{SUBJECT} 06/05/2026 APR2026D 02").mail(
        "undated", f"{SUBJECT} 06/05/2026 APR26D 09", received=None
    )
    assert values(run_job(approved_invoice_manifest), "document_name") == [
        "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_02_APPROVED_20260520.pdf"
    ]


def test_self_credit_offsets_only_later_invoices(tables, run_job):
    tables.deposit(100, period="February 2026 M").deposit(-50, period=MARCH).deposit(
        20, period=WEEK
    ).deposit(40)
    assert values(
        run_job(partner_balances), "gross_total", "payable", "owed_by_partner"
    ) == [
        (-60, 0, 60),
        (24, 0, 36),
        (48, 12, 0),
        (120, 120, 0),
    ]
    assert values(run_job(partner_balances, periods=(APRIL,)), "payable") == [12]
