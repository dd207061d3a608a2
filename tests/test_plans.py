"""End-to-end pipeline tests that inject failures at critical steps and verify recovery on restart."""

from pathlib import Path

from dealertally import Run
from dealertally.approvals.ledger import APPROVALS, ApprovalLedger
from dealertally.control.counters import COUNTERS, LATEST_SEQUENCES
from dealertally.invoicing.manifest import DOCUMENT_TEXT, MANIFEST
from dealertally.payments.outbound import FINANCE_TABLE, OUTBOUND_LEDGER
from dealertally.payments.paid import PAYMENT_LEDGER
from dealertally.plans.finance_run import approved_finance_run
from dealertally.plans.invoice_issue import invoice_issue_run
from dealertally.plans.midmonthly_close import midmonthly_close_run
from dealertally.plans.payment_run import approved_payment_run
from dealertally.plans.status import ledger_status
from dealertally.sources.ledger import Ledger
from tests.tables import APRIL, MARCH, SUBJECT, WEEK, mail_json, utc, values


def _status(warehouse, heading):
    return ledger_status(Run.on_warehouse(warehouse))[heading]


def _outbound_files(warehouse):
    return sorted(
        file
        for file in Path(warehouse.root, "outbox").glob("*/*")
        if not file.name.startswith(".")
    )


def test_midmonthly_restart_does_not_reallocate_sequence_numbers(
    tables, warehouse, run_job, stopped_at
):
    tables.deposit(10, period=WEEK).deposit(5, period="APR26A")
    for run_id, (period, trigger_time) in enumerate(
        [
            (WEEK, None),
            ("APR26B", "2026-04-15"),
            (WEEK, "2026-04-29"),
            ("APR26A", "2026-04-08"),
        ]
    ):
        tables.trigger(run_id, period, trigger_time, "Mid Monthly")
    with stopped_at("control.triggers.TriggerLedger.complete"):
        run_job(midmonthly_close_run)
    assert values(run_job(midmonthly_close_run), "run_id", "document_name") == [
        (0, "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_0003.pdf"),
        (2, "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_0002.pdf"),
        (3, "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026A_0001.pdf"),
    ]
    assert values(Ledger(warehouse, COUNTERS).read()) == [("INVOICE", "042026", 3)]
    assert run_job(midmonthly_close_run).isEmpty()


def test_period_is_paid_once_despite_failures_and_second_approval(
    tables, warehouse, run_job, stopped_at
):
    tables.deposit(10).mail("newer", f"{SUBJECT} 06/05/2026 april 2026 m 0005")
    tables.mail(
        "older", f"{SUBJECT} 05/05/2026 {APRIL} 0004", received="2026-05-05T08:00:00Z"
    )
    tables.mail(
        "reply",
        f"RE: {SUBJECT} 07/05/2026 {MARCH} 0001",
        received="2026-05-07T08:00:00Z",
    )
    for step in (
        "payments.runs.lookup_join",  # After the run number is registered, before the payment is booked
        "sources.outbox.Outbox.write_records",
        "approvals.ledger.ApprovalLedger.close",
    ):
        with stopped_at(step):
            run_job(approved_payment_run)
    assert values(
        _status(warehouse, "Payment runs"), "period", "ledger_rows", "file_records"
    ) == [(APRIL, 1, 1)]

    assert values(run_job(approved_payment_run, run_time=utc("2026-05-21 08:00"))) == [
        (
            "1200526",
            APRIL,
            "newer",
            "0005",
            "000001",
            "AP_COMMISSION_PAYMENTS_000001.dat",
            1,
            10,
            12,
            "Y",
        )
    ]
    entries_df = ApprovalLedger(Run.on_warehouse(warehouse)).entries()
    assert values(entries_df, "source_file", "processed") == [
        ("newer", "Y"),
        ("older", "N"),
    ]
    approval_files = set(Path(warehouse.path(APPROVALS)).rglob("*.parquet"))
    assert values(Ledger(warehouse, LATEST_SEQUENCES).read()) == [
        ("MONTHLY", "042026", 5, "newer")
    ]

    tables.deposit(99, line_desc="after the payment")
    rerun_df = run_job(approved_payment_run)
    assert values(
        rerun_df, "source_file", "payment_run_number", "paid_amount", "invoice_gross"
    ) == [("older", "000001", 10, 12)]
    assert values(warehouse.read(PAYMENT_LEDGER), "line_amount") == [10]
    assert [
        len(file.read_text().splitlines()) for file in _outbound_files(warehouse)
    ] == [1]
    assert (
        approval_files
        and set(Path(warehouse.path(APPROVALS)).rglob("*.parquet")) == approval_files
    )


def test_period_is_sent_to_finance_once_despite_failure_and_second_approval(
    tables, warehouse, run_job, stopped_at
):
    tables.mapping("CT_CVSA_TARIFF").deposit(1).sale().credit(amount=6)
    tables.deposit(1, period=MARCH).sale(
        period=MARCH, compensation_date="2026-03-09"
    ).credit(period=MARCH)
    tables.mail("week", f"{SUBJECT} 1 APR2026D 1", received="2026-05-07T08:00:00Z")
    tables.mail("new", f"{SUBJECT} 1 {APRIL} 2")
    tables.mail("old", f"{SUBJECT} 1 {APRIL} 1", received="2026-05-05T08:00:00Z")
    assert run_job(approved_finance_run).isEmpty()
    with stopped_at("plans.finance_run.publish_feed"):
        run_job(approved_finance_run)
    assert values(
        _status(warehouse, "Approvals not yet handed to finance"), "source_file"
    ) == ["new", "old"]

    tables.credit(amount=99)
    for approval in ("new", "old"):
        actual = values(
            run_job(approved_finance_run),
            "period",
            "source_file",
            "payment_run_no",
            "payment_value_exvat",
        )
        assert actual == [(APRIL, approval, "000001", 6)]
    assert (
        warehouse.read(OUTBOUND_LEDGER).count()
        == warehouse.read(FINANCE_TABLE).count()
        == 1
    )
    assert values(_status(warehouse, "Pending approvals"), "source_file") == [
        "new",
        "old",
        "week",
    ]


def test_invoices_are_issued_once_with_original_names_after_failure(
    tables, warehouse, run_job, stopped_at
):
    tables.deposit(10, period=WEEK).deposit(1234.5)
    tables.trigger(1, WEEK, "2026-04-29", "Mid Monthly").trigger(
        2, WEEK, "2026-04-30", "Mid Monthly"
    )
    tables.mail("week", f"{SUBJECT} 1 APR2026D 0007").mail(
        "month", f"{SUBJECT} 1 {APRIL} 0003"
    )
    with stopped_at("invoicing.manifest.confirm_documents"):
        run_job(invoice_issue_run)
    assert values(warehouse.read(MANIFEST), "status") == ["N"] * 4

    issued_df = run_job(invoice_issue_run, run_time=utc("2026-05-21"))
    assert values(
        issued_df,
        "document_name",
        "origin",
        "amount_text",
        "gross_text",
        "status",
        "latest_seq",
    ) == [
        (
            "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_0001.pdf",
            "TRIGGER",
            "10.00",
            "12.00",
            "Y",
            2,
        ),
        (
            "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_0002.pdf",
            "TRIGGER",
            "10.00",
            "12.00",
            "Y",
            2,
        ),
        (
            "MID_MONTHLY_INVOICE_PDF_IP_1_APR2026D_0007_APPROVED_20260520.pdf",
            "APPROVAL",
            "10.00",
            "12.00",
            "Y",
            2,
        ),
        (
            "MONTHLY_INVOICE_PDF_IP_1_APR2026_0003_APPROVED_20260520.pdf",
            "APPROVAL",
            "1,234.50",
            "1,481.40",
            "Y",
            None,
        ),
    ]
    assert run_job(invoice_issue_run, run_time=utc("2026-05-22")).isEmpty()
    assert warehouse.read(DOCUMENT_TEXT).count() == 4
    assert values(Ledger(warehouse, COUNTERS).read()) == [("INVOICE", "042026", 2)]


def test_payment_run_writes_nothing_until_inbox_has_a_file(
    tables, tmp_path, warehouse, run_job
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    tables.deposit(3, period=WEEK)
    assert run_job(approved_payment_run, inbox=str(inbox)).isEmpty()
    assert not Path(warehouse.root).exists()
    (inbox / "approval.json").write_text(
        mail_json(f"{SUBJECT} 06/05/2026 APR2026D 0001")
    )
    assert values(
        run_job(approved_payment_run, inbox=str(inbox)), "period", "paid_amount"
    ) == [(WEEK, 3)]


def test_approval_with_unknown_period_type_creates_no_payment(
    tables, warehouse, run_job
):
    tables.deposit(3, period="Q2 2026").mail(
        "odd", f"{SUBJECT} 06/05/2026 Q2 2026 0001"
    )
    assert run_job(approved_payment_run).isEmpty()
    assert not _outbound_files(warehouse)
