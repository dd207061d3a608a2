"""Tests for the reports derived from dealer details, with hand-calculated expected results."""

import csv
from pathlib import Path

import pytest
from dealertally.reports.details import DEALER_DETAILS, dealer_details
from dealertally.reports.extracts import dealer_extract_payg, dealer_extract_paym
from tests.tables import APRIL, MARCH, utc, values

TARIFF = "CT_CVSA_TARIFF"


def test_details_require_payable_mapped_credit_and_non_legacy_sale(tables, run_job):
    tables.mapping(TARIFF, "CT_PAYG_ITU")
    tables.sale(data_source=None).credit(amount=1).credit("CT_PAYG_ITU").credit(
        "CT_UNMAPPED"
    )
    tables.credit(event_description=" volume cnt").credit(order_id="no sale")
    tables.sale(order_id="old", data_source=" legacy").credit(order_id="old")
    tables.sale(line_number=None).credit(line_number=None)
    assert values(
        run_job(dealer_details), "connection_id", "credit_amount", "week_in_year"
    ) == [("O1/1", 1, 21)]


def test_credit_type_determines_date_column(tables, run_job):
    tables.mapping(TARIFF, "CT_CVSA_ADDON", "CT_MANUAL_ADJ").sale().credit().credit(
        "CT_CVSA_ADDON"
    ).credit("CT_MANUAL_ADJ")
    assert values(
        run_job(dealer_details),
        "credit_type",
        "connection_dt",
        "addon_date",
        "adjustment_date",
    ) == [
        ("CT_CVSA_ADDON", None, "2026-04-10", None),
        (TARIFF, "2026-04-10", None, None),
        ("CT_MANUAL_ADJ", None, None, "2026-04-11"),
    ]


def test_details_use_selling_partner_code_and_credited_partner_name(tables, run_job):
    tables.partner("2").mapping(TARIFF).sale().credit(
        partner_code="IP_2", event_description="Acquisition"
    )
    assert values(
        run_job(dealer_details), "partner_code", "partner_name", "connections"
    ) == [("IP_1", "Shop 2", 1)]


def test_second_period_version_duplicates_rows_unless_latest_period_only(
    tables, run_job
):
    tables.period(APRIL, "2026-04-01", "2026-04-30", removedate="2026-03-01").mapping(
        TARIFF
    ).sale().credit()
    assert values(run_job(dealer_details), "period_end_date") == [
        "2026-04-29",
        "2026-04-30",
    ]
    assert values(
        run_job(dealer_details, latest_period_only=True), "period_end_date"
    ) == ["2026-04-30"]


def test_excludes_unregistered_events_from_extracts_and_optionally_from_details(
    tables, run_job
):
    events = ["ET_CONN_UPFR", "ET_REMOVED", "ET_UNKNOWN"]
    for event in events:
        tables.mapping(TARIFF, event=event).sale(event_type=event).credit(
            event_type=event
        )
    tables.event_type("ET_CONN_UPFR").event_type(
        "ET_REMOVED", removedate="2021-01-01"
    ).event_type("et_unknown")
    assert values(run_job(dealer_details), "event_type") == events
    assert (
        values(run_job(dealer_details, registered_events_only=True), "event_type")
        == events[:2]
    )
    assert values(run_job(dealer_extract_paym), "event_type") == events[:2]


def test_rerun_loads_late_credits_only_for_selected_period(tables, warehouse, run_job):
    tables.mapping(TARIFF).sale().credit(amount=1).sale(period=MARCH).credit(
        amount=2, period=MARCH
    )
    run_job(dealer_details)
    tables.credit(amount=3).credit(amount=4, period=MARCH)
    run_job(dealer_details, periods=(APRIL,))
    assert values(warehouse.read(DEALER_DETAILS), "credit_amount") == [1, 2, 3]
    tables.rows["credits"].clear()
    run_job(dealer_details, periods=(APRIL,))
    assert values(warehouse.read(DEALER_DETAILS), "credit_amount") == [2]


def test_extract_files_are_numbered_per_month_and_retry_reuses_number(
    tables, warehouse, run_job
):
    tables.mapping(TARIFF, "CT_CVHA_SUBSIDY").sale(comments='a, "b"\nc').credit(
        amount=10
    ).credit("CT_CVHA_SUBSIDY", 5)
    tables.sale(period=MARCH).credit(amount=0, period=MARCH)
    for day in ("2026-05-20", "2026-05-20", "2026-05-21"):
        run_job(dealer_extract_paym, run_time=utc(day))
    files = sorted(Path(warehouse.root, "outbox").rglob("*.csv"))
    assert [file.name for file in files] == [
        f"DEALER_DETAILED_STATEMENT_PAYM_042026_000{n}.csv" for n in (1, 2)
    ]
    with files[0].open(newline="", encoding="utf-8") as file:
        [row] = csv.DictReader(file)
    assert (
        row["Partner Code"],
        row["Tariff Bonus"],
        row["Comments"],
        row["IMEI1"],
    ) == ("IP_1", "15.0000", 'a, "b"\nc', "")


def test_payg_extract_sums_topup_revenue_share_and_rebate(tables, warehouse, run_job):
    topup = {"event_type": "ET_PAYG_NONITU", "feed": "PAYG"}
    amounts = {
        "CT_PAYG_NONITU_TOPUP1": 4,
        "CT_PAYG_NONITU_REVSHARE": 0.5,
        "CT_PAYG_ITU_REBATE": 2,
    }
    tables.event_type("ET_PAYG_NONITU").mapping(
        *amounts, event="ET_PAYG_NONITU", service="PAYG"
    ).sale(**topup)
    for credit_type, amount in amounts.items():
        tables.credit(credit_type, amount, **topup)
    tables.mapping(TARIFF).sale().credit()
    assert values(
        run_job(dealer_extract_payg), "file_name", "topup_date", "total_payment"
    ) == [("DEALER_DETAILED_STATEMENT_PAYG_042026_0001.csv", "2026-04-11", 6.5)]
    [path] = Path(warehouse.root, "outbox").rglob("*.csv")
    header, row = csv.reader(path.read_text().splitlines())
    assert list(zip(header, row, strict=True))[-5:-2] == [
        ("Topup Bonus", "4.0000"),
        ("Revshare", "0.5000"),
        ("Rebate", "2.0000"),
    ]
    assert (header[10:12], row[11]) == (["IMEI2", "PrePay TopUp Date"], "2026-04-11")
