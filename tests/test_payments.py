from pathlib import Path

import pytest

from dealertally.payments.files import ap_payment_file
from dealertally.payments.lines import ap_payment_lines
from dealertally.payments.outbound import finance_feed, outbound_credits
from dealertally.payments.paid import PAYMENT_LEDGER
from tests.tables import APRIL, MARCH, WEEK, utc, values


def _seed_legacy_runs(spark, warehouse, *run_numbers):
    runs_df = spark.sql(
        f"SELECT explode(array({', '.join(map(repr, run_numbers))})) AS payment_run_number"
    )
    warehouse.replace(
        PAYMENT_LEDGER,
        PAYMENT_LEDGER.empty(spark).unionByName(runs_df, allowMissingColumns=True),
    )


def test_partner_with_null_and_non_null_vat_location_gets_lines_for_both(
    tables, run_job
):
    tables.partner("1", vat_location="UK", removedate="2025-01-01")
    tables.entry(
        "LOCATION", genericattribute1="UK", genericnumber1=0.2, genericnumber2=1
    )
    tables.deposit(10).deposit(5, earning_groups="A uncoded").deposit(
        1, earning_groups=None
    )
    result = run_job(ap_payment_lines)
    assert values(
        result,
        "vat_location",
        "line_number",
        "line_amount",
        "invoice_amount",
        "gl_code",
        "vat_rate",
    ) == [
        (None, 1, 5, 16, None, None),
        (None, 2, 10, 16, "GL1", None),
        (None, 3, 1, 16, None, None),
        ("UK", 1, 10, 10, "GL1", 0.2),
    ]


def test_payment_file_matches_expected_bytes(tables, warehouse, run_job):
    tables.partner("2", firstname=" Zoë ", lastname="A~B", payable_ref="V2")
    tables.deposit(1.005, partner_code="IP_2", line_desc="x\\y").deposit(
        2, partner_code="IP_2", line_desc="x\\y"
    )
    run_job(ap_payment_file)
    [file] = Path(warehouse.root, "outbox").rglob("*.dat")
    assert file.name == "AP_COMMISSION_PAYMENTS_000001.dat"
    assert file.read_bytes().decode() == (
        "2200526~Standard~2026-05-20~~~V2~ZoëA\\~B~COMMISSIONS~3.01~GBP~Commissions_April 2026 M~000001~1~ITEM"
        "~3.0050~x\\\\y~Standard~GL1\n"
    )


def test_run_numbers_continue_from_max_in_period_end_order(
    spark, tables, warehouse, run_job
):
    _seed_legacy_runs(spark, warehouse, "000009", "x")
    tables.deposit(0.001).deposit(0, period=WEEK).deposit(5, period="unknown")
    expected = [("000010", WEEK, "Credit"), ("000011", APRIL, "Standard")]
    assert (
        values(run_job(ap_payment_file), "payment_run_number", "period", "invoice_type")
        == expected
    )
    tables.deposit(7, line_desc="too late").deposit(-1, period=MARCH)
    assert values(
        run_job(ap_payment_file), "payment_run_number", "period", "invoice_type"
    ) == [*expected, ("000012", MARCH, "Credit")]


def test_run_number_overflow_raises_instead_of_truncating(
    spark, tables, warehouse, run_job
):
    _seed_legacy_runs(spark, warehouse, "999999")
    tables.deposit(1)
    with pytest.raises(Exception, match="run numbers are used up"):
        run_job(ap_payment_file)


def test_sale_on_first_of_month_matches_two_periods_for_its_partner_only(
    tables, run_job
):
    tables.partner("2").mapping("CT_CVSA_TARIFF").deposit(1).deposit(2).deposit(
        1, period=MARCH
    ).deposit(1, partner_code="IP_2")
    tables.sale(event_type="ET_Back", compensation_date="2026-04-01").credit(
        amount=-3, event_type="ET_Back"
    )
    assert values(
        run_job(outbound_credits),
        "payment_run_no",
        "period",
        "partner_id",
        "doc_type",
        "payment_type",
    ) == [
        ("000001", MARCH, "1", "Credit Note", "CLAWBACK"),
        ("000002", APRIL, "1", "Credit Note", "CLAWBACK"),
    ]


def test_single_month_run_includes_late_booked_sales(tables, run_job):
    tables.mapping("CT_CVSA_TARIFF").deposit(1, period=MARCH).sale(
        compensation_date="2026-03-30"
    ).credit(amount=4)
    assert values(
        run_job(outbound_credits, periods=(MARCH,)), "period", "credit_amount"
    ) == [(MARCH, 4)]


def test_finance_feed_includes_each_run_exactly_once(tables, run_job):
    tables.mapping("CT_CVSA_TARIFF").deposit(1).sale().credit()
    tables.deposit(1, period=MARCH).sale(
        period=MARCH, compensation_date="2026-03-09"
    ).credit(period=MARCH)
    run_job(finance_feed, periods=(MARCH,), run_time=utc("2026-04-20"))
    assert values(
        run_job(finance_feed),
        "payment_run_no",
        "participant_id",
        "compensation_date",
        "insert_ts",
    ) == [
        ("000001", "IP_1", "20260309", "2026-04-20 00:00:00"),
        ("000002", "IP_1", "20260411", "2026-05-20 08:00:00"),
    ]
