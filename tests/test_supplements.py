"""Tests that post-payment adjustments are billed and paid exactly once, separately from the original invoices."""

from pathlib import Path

from dealertally import Run
from dealertally.payments.files import ap_payment_file
from dealertally.payments.paid import payment_ledger
from dealertally.payments.supplements import (
    SUPPLEMENT_LINES,
    SUPPLEMENT_TEXT,
    Supplements,
)
from dealertally.plans.invoice_close import invoice_close_run
from dealertally.plans.supplementary_run import supplementary_payment_run
from tests.tables import APRIL, MARCH, WEEK, utc, values

NEXT_DAY = {"run_time": utc("2026-05-21 08:00")}


def records(warehouse, run_no):
    return (
        Path(
            warehouse.root, f"outbox/ap_payments/AP_COMMISSION_PAYMENTS_{run_no:06}.dat"
        )
        .read_text()
        .splitlines()
    )


def booked_payments(warehouse):
    return values(
        payment_ledger(warehouse).read(), "payment_run_number", "period", "line_amount"
    )


def test_added_and_removed_deposits_are_settled_at_billed_vat_rate(
    tables, warehouse, run_job
):
    tables.partner("2").deposit(10).deposit(4, partner_code="IP_2").deposit(
        7, period=MARCH
    )
    run_job(ap_payment_file, periods=(APRIL,))

    del tables.rows["deposits"][1]
    # The new VAT location gives partner 1 a second vendor record, which must not duplicate the April payment.
    tables.partner("1", lastname="Renamed", vat_fraction=0, vat_location="UK").partner(
        "3", vat_fraction=0.05
    )
    tables.ledger_code("LATE", "GL2").deposit(5, earning_groups="LATE").deposit(
        1, line_desc=None
    )
    tables.deposit(2, partner_code="IP_3").deposit(9, partner_code="IP_unknown")
    assert values(run_job(supplementary_payment_run, **NEXT_DAY)) == [
        (APRIL, "IP_1", 16, 10, 6, "1S0001", True, 0),
        (APRIL, "IP_2", 0, 4, -4, "2S0001", True, 0),
        (APRIL, "IP_3", 2, 0, 2, "3S0001", True, 0),
        (MARCH, "IP_1", 7, 0, 0, None, False, 7),
    ]
    assert values(
        payment_ledger(warehouse).pinned(SUPPLEMENT_LINES),
        "invoice_no",
        "value",
        "vat_percent",
    ) == [("1S0001", 1, 20), ("1S0001", 5, 20), ("2S0001", -4, 20), ("3S0001", 2, 5)]
    run_fields = "GBP~Commissions_Supplement 0001~000002"
    assert records(warehouse, 2) == [
        f"1S0001~Standard~2026-05-21~~~~Renamed~COMMISSIONS~6.00~{run_fields}~1~ITEM~1.0000~{APRIL}~Standard~GL1",
        f"1S0001~Standard~2026-05-21~~~~Renamed~COMMISSIONS~6.00~{run_fields}~2~ITEM~5.0000~{APRIL} Voice~Standard~GL2",
        f"2S0001~Credit~2026-05-21~~~~Shop 2~COMMISSIONS~-4.00~{run_fields}~1~ITEM~-4.0000~{APRIL} Voice~Standard~GL1",
        f"3S0001~Standard~2026-05-21~~~~Shop 3~COMMISSIONS~2.00~{run_fields}~1~ITEM~2.0000~{APRIL} Voice~Standard~GL1",
    ]
    assert values(
        warehouse.read(SUPPLEMENT_TEXT),
        "document_name",
        "line_no",
        "line_text",
        "title",
        "gross_text",
    ) == [
        (
            "SUPPLEMENT_INVOICE_PDF_IP_1_0001.pdf",
            1,
            APRIL,
            "Self Billed Invoice",
            "7.20",
        ),
        (
            "SUPPLEMENT_INVOICE_PDF_IP_1_0001.pdf",
            2,
            f"{APRIL} Voice",
            "Self Billed Invoice",
            "7.20",
        ),
        (
            "SUPPLEMENT_INVOICE_PDF_IP_2_0001.pdf",
            1,
            f"{APRIL} Voice",
            "Self Credit",
            "(4.80)",
        ),
        (
            "SUPPLEMENT_INVOICE_PDF_IP_3_0001.pdf",
            1,
            f"{APRIL} Voice",
            "Self Billed Invoice",
            "2.10",
        ),
    ]
    closed_df = run_job(invoice_close_run, periods=(APRIL,), **NEXT_DAY)
    assert values(closed_df, "invoice_no", "paid_amount", "unbilled_amount") == [
        (None, None, 0),
        ("1200526", 10, 0),
        ("2200526", 4, 0),
    ]


def test_adjustments_are_paid_once_across_failed_repeated_and_stale_runs(
    spark, tables, warehouse, settings, run_job, stopped_at
):
    tables.deposit(10)
    run_job(ap_payment_file, periods=(APRIL,))
    stale_supplements = Supplements(
        Run.open(spark, tables.deposit(1).write(), settings)
    )
    for step in (
        "sources.warehouse.Warehouse.add_partitions",
        "sources.outbox.Outbox.write_records",
    ):
        with stopped_at(step):
            run_job(supplementary_payment_run)
    stale_supplements.book_next()
    tables.deposit(2)
    for _ in range(2):
        settled_df = run_job(supplementary_payment_run, **NEXT_DAY)

    assert values(settled_df) == [(APRIL, "IP_1", 13, 10, 3, "1S0002", True, 0)]
    assert booked_payments(warehouse) == [
        ("000001", APRIL, 10),
        ("000002", "Supplement 0001", 1),
        ("000003", "Supplement 0002", 2),
    ]
    assert [len(records(warehouse, run_no)) for run_no in (1, 2, 3)] == [1, 1, 1]


def test_skips_clawbacks_for_missing_source_data_and_ignores_unselected_periods(
    tables, warehouse, run_job
):
    tables.partner("2").deposit(7, period=MARCH).deposit(
        4, partner_code="IP_2"
    ).deposit(3, period=WEEK)
    run_job(ap_payment_file)
    original_payments = booked_payments(warehouse)

    del tables.rows["deposits"][0], tables.rows["participants"][1]
    tables.deposit(1, period=WEEK)
    settled_df = run_job(supplementary_payment_run, periods=(MARCH, APRIL))
    assert values(settled_df, "period", "account_no", "open_amount") == [
        (APRIL, "IP_2", -4),
        (MARCH, "IP_1", -7),
    ]
    assert booked_payments(warehouse) == original_payments
