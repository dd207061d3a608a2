"""Tests for the audits and exact analytics, with hand-calculated expected results."""

from dealertally.analytics.earnings import (
    commission_rollup,
    partner_league,
    period_hierarchy_rollup,
)
from dealertally.analytics.sims import topup_retention
from dealertally.audits.credits import (
    clawback_matching,
    dropped_credit_audit,
    late_credits,
    repeated_credit_audit,
    unpaid_transactions,
)
from dealertally.audits.identities import (
    repeated_device_claims,
    subscriber_identity_groups,
)
from dealertally.audits.loads import load_changes
from dealertally.audits.mappings import mapping_change_impact
from dealertally.audits.partners import participant_changes
from dealertally.audits.reconciliation import (
    deposit_credit_reconciliation,
    deposit_vat_as_of,
    invoice_payment_reconciliation,
)
from dealertally.audits.validation import source_validation
from dealertally.plans.payment_run import approved_payment_run
from tests.tables import APRIL, MARCH, SUBJECT, utc, values

TARIFF = "CT_CVSA_TARIFF"
IMEI = "123456789012345"


def test_validation_counts_and_quarantines_rule_violations(
    spark, tables, settings, run_job
):
    tables.sale(value=1).sale(value=1, feed="PAYG").sale(value=2).credit(
        order_id="no sale"
    ).credit(order_id=None)
    tables.deposit(None, partner_code="IP_9")
    validation_df = run_job(source_validation)
    assert validation_df.count() == 20
    assert values(validation_df.where("bad_rows > 0")) == [
        ("credits", "no_sale", 1, 2),
        ("credits", "null_key", 1, 2),
        ("deposits", "null_amount", 1, 1),
        ("deposits", "unknown_partner", 1, 1),
        ("sales_activity", "conflicting_key", 3, 3),
        ("sales_activity", "repeated_row", 1, 3),
    ]
    quarantined_df = spark.read.parquet(f"{settings.warehouse}/quarantine/credits")
    assert values(quarantined_df, "order_id", "rule") == [
        (None, "null_key"),
        ("no sale", "no_sale"),
    ]


def test_every_credit_has_one_outcome(tables, run_job):
    tables.mapping(TARIFF, TARIFF).sale().sale(data_source="Legacy").sale(
        order_id="old", data_source="Legacy"
    )
    tables.credit(amount=1).credit(None, 2).credit(amount=3, order_id="old").credit(
        amount=4, order_id=None
    )
    tables.credit("CT_PAYG_ITU", 5, order_id="no sale")
    assert values(run_job(dropped_credit_audit), "credit_total", "outcome") == [
        (1, "REPORTED"),
        (2, "UNMAPPED"),
        (3, "LEGACY"),
        (4, "NO_SALE"),
        (5, "TRACKING"),
    ]


def test_duplicate_credit_breakdown_by_cause_sums_to_reported_amount(tables, run_job):
    tables.period(APRIL, "2026-04-01", "2026-04-30", removedate="2026-03-01").mapping(
        TARIFF
    )
    tables.sale().sale().sale().credit(amount=1).credit(amount=1, feed="PAYG").sale(
        period=MARCH
    ).credit(period=MARCH)
    assert values(run_job(repeated_credit_audit)) == [
        (APRIL, "IP_1", 1, 1, 1, 4, 0, 6, 12)
    ]


def test_credit_is_late_only_if_unpaid_and_generated_after_latest_approval(
    tables, run_job
):
    for day in ("06", "09"):
        tables.mail(day, f"{SUBJECT} 1 {APRIL} 1", received=f"2026-05-{day}T08:00:00Z")
    for amount, period, day in (
        (1, APRIL, "05"),
        (2, APRIL, "07"),
        (4, APRIL, "10"),
        (8, MARCH, "10"),
    ):
        tables.credit(
            amount=amount, period=period, credit_generated_date=f"2026-05-{day}"
        )
        tables.deposit(amount, period=period)
    assert values(run_job(late_credits), "period", "paid_at", "credit_total") == [
        (APRIL, None, 4)
    ]

    assert values(
        run_job(approved_payment_run, run_time=utc("2026-05-11")), "paid_amount"
    ) == [7]
    tables.credit(amount=16, credit_generated_date="2026-05-12")
    tables.mail("13", f"{SUBJECT} 1 {APRIL} 2", received="2026-05-13T08:00:00Z")
    assert values(run_job(late_credits), "period", "paid_at", "credit_total") == [
        (APRIL, "2026-05-11 00:00:00", 16)
    ]


def test_detects_row_level_changes_since_previous_load(tables, run_job):
    tables.deposit(1).deposit(1).deposit(1).deposit(2, partner_code=None).deposit(
        None, period=None
    )
    run_job(load_changes, run_time=utc("2026-05-01"))
    del tables.rows["deposits"][1:4]
    tables.deposit(2, partner_code=None, feed="PAYG").deposit(5, partner_code="IP_2")
    assert values(run_job(load_changes)) == [
        ("deposits", None, 1, 0, 0, 0, 0, False),
        ("deposits", APRIL, 1, 2, 3, 3, 2, True),
    ]


def test_change_impact_uses_mapping_as_of_credit_generation_time(tables, run_job):
    old_version = {"removedate": "2026-03-01"}
    new_version = {"createdate": "2026-03-01"}
    tables.mapping("CT_MOVED", "CT_GONE", "CT_SAME", lob="B", **old_version).mapping(
        "CT_MOVED", lob="C", **old_version
    )
    tables.mapping("CT_MOVED", "CT_NEW", lob=None, **new_version).mapping(
        "CT_SAME", lob="B", **new_version
    )
    for credit_type in (
        "CT_MOVED",
        "CT_MOVED",
        "CT_GONE",
        "CT_NEW",
        "CT_SAME",
        "CT_NEVER",
    ):
        for generated_at in ("2026-02-28 23:59:59", "2026-03-01", None):
            tables.credit(credit_type, 5, credit_generated_date=generated_at)
    assert values(run_job(mapping_change_impact).drop("period", "partner_code")) == [
        ("CT_GONE", "UNMAPPED", "B", None, 1, 5),
        ("CT_MOVED", "MOVED", "B", None, 2, 10),
        ("CT_NEW", "MAPPED", None, None, 1, 5),
    ]


def test_unpaid_sales(tables, run_job):
    for order_id, amounts in {"paid": (5, -9), "none": (), "zero": (0, None)}.items():
        tables.sale(order_id=order_id).sale(order_id=order_id).credit(
            "CT_PAYG_ITU", 7, order_id=order_id
        )
        for amount in amounts:
            tables.credit(amount=amount, order_id=order_id)
    assert values(
        run_job(unpaid_transactions), "order_id", "reason", "credit_count"
    ) == [("none", "NO_CREDIT", 0), ("zero", "NOT_POSITIVE", 2)]


def test_clawback_matches_latest_preceding_connection(tables, run_job):
    clawback = {"event_type": "ET_Conn_Upfr_Back"}
    for day in ("2026-01-01", "2026-03-01", "2026-06-01"):
        tables.sale(compensation_date=day, period=MARCH)
    tables.sale(compensation_date="2026-03-11", **clawback).sale(
        compensation_date="2025-12-01", **clawback
    )
    tables.credit(amount=30, period=MARCH).credit(
        amount=30, period=MARCH, feed="PAYG"
    ).credit(amount=-10, **clawback)
    assert values(
        run_job(clawback_matching),
        "connection_date",
        "days_to_clawback",
        "paid",
        "outstanding",
    ) == [
        (None, None, 30, 20),
        ("2026-03-01", 10, 30, 20),
    ]


def test_deposits_reconcile_with_credits_within_one_penny(tables, run_job):
    tables.mapping(TARIFF).credit(amount=10).deposit(10.009).credit(
        amount=10, period=MARCH
    ).deposit(9.99, period=MARCH)
    tables.credit(amount=None, period="X").deposit(1, period="Y")
    assert values(run_job(deposit_credit_reconciliation), "period", "status") == [
        (APRIL, "AGREED"),
        (MARCH, "DIFFERENT"),
        ("X", "NO_DEPOSIT"),
        ("Y", "NO_CREDIT"),
    ]


def test_deposit_without_gl_code_is_paid_but_not_invoiced(tables, run_job):
    tables.deposit(10).deposit(4, earning_groups="uncoded")
    assert values(
        run_job(invoice_payment_reconciliation),
        "invoiced",
        "paid",
        "uncoded_amount",
        "status",
    ) == [(10, 14, 4, "DIFFERENT")]


def test_compares_vat_with_rate_as_of_period_start(bare_tables, run_job):
    bare_tables.period(MARCH, "2026-03-01", "2026-04-01").period(
        APRIL, "2026-04-01", "2026-05-01"
    )
    bare_tables.partner(
        vat_fraction=None,
        effectivestartdate="2026-03-02",
        effectiveenddate="2026-04-02",
    )
    bare_tables.partner(effectivestartdate="2026-04-02").deposit(100).deposit(
        100, period=MARCH
    )
    assert values(
        run_job(deposit_vat_as_of), "period", "period_rate", "vat_difference"
    ) == [(APRIL, 0, 20), (MARCH, None, None)]


def test_partner_changes(tables, run_job):
    tables.partner("2", removedate="2026-01-01").partner(
        "3", createdate="2026-01-01", lastname=None
    )
    tables.partner("4", removedate="2026-01-01").partner(
        "4", createdate="2026-01-01", vat_number="GB1", contact="ignored"
    )
    assert values(run_job(participant_changes)) == [
        ("2", "partner", "REMOVED", "Shop 2", None),
        ("3", "partner", "ADDED", None, None),
        ("4", "vat_number", "CHANGED", None, "GB1"),
    ]


def test_device_claims_match_either_imei_column_and_ignore_placeholders(
    tables, run_job
):
    tables.sale(imei1=IMEI, imei2="0" * 15).sale(imei1=IMEI).sale(
        line_number=None, imei1="0" * 15, imei2=f" {IMEI}"
    )
    assert values(
        run_job(repeated_device_claims), "imei", "claim_count", "partner_count"
    ) == [(IMEI, 2, 1)]


def test_links_contracts_transitively_by_identifiers_of_same_type(tables, run_job):
    tables.sale(order_id="C", iccid="11").sale(
        order_id="B", iccid="11", msisdn="22", partner_code="IP_2"
    )
    tables.sale(order_id="A", portin_msisdn="22", imei1="000").sale(
        order_id="D", msisdn="11", imei1="000"
    )
    assert values(
        run_job(subscriber_identity_groups),
        "order_id",
        "group_order_id",
        "group_size",
        "partner_count",
    ) == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 1),
    ]


def test_league_share_is_relative_to_total_of_all_partners(spark, tables):
    tables.mapping(TARIFF)
    for partner, amount in {"IP_3": 6, "IP_2": 6, "IP_1": -4}.items():
        tables.sale(order_id=partner, partner_code=partner).credit(
            amount=amount, order_id=partner
        )
    assert values(
        partner_league(spark, tables.write(), places=1),
        "place",
        "partner_code",
        "share",
    ) == [(1, "IP_2", 0.75)]


def test_rollup_total_counts_transaction_once_across_lines_of_business(tables, run_job):
    tables.mapping(TARIFF).mapping("CT_OTHER", lob=None).sale().credit(amount=5).credit(
        "CT_OTHER", -2
    )
    result_df = run_job(commission_rollup).where("grain IN ('ALL', 'L')")
    assert values(result_df, "grain", "lob", "earned", "net", "transactions") == [
        ("ALL", None, 5, 3, 1),
        ("L", None, 0, -2, 1),
        ("L", "CVSA", 5, 5, 1),
    ]


def test_deposits_roll_up_through_period_hierarchy(bare_tables, run_job):
    bare_tables.period("year", None, None).period(
        "month", None, None, parentseq=0
    ).period("week", None, None, parentseq=1)
    bare_tables.deposit(1, period="week").deposit(10, period="month")
    assert values(
        run_job(period_hierarchy_rollup),
        "period_name",
        "levels_below",
        "own_amount",
        "amount",
    ) == [
        ("month", 1, 10, 11),
        ("week", 0, 1, 1),
        ("year", 2, 0, 11),
    ]


def test_retention_assigns_sims_to_cohorts_by_first_month(tables, run_job):
    for iccid, acquisition_date, topup_date in (
        ("1", "01-31", "01-31"),
        ("1", "02-05", "03-01"),
        ("1", "01-31", "03-09"),
        ("2", "01-02", "01-03"),
    ):
        tables.sale(
            event_type="ET_PAYG_NONITU",
            iccid=iccid,
            value=5,
            accounting_date=f"2026-{acquisition_date}",
            disconnection_dt=f"2026-{topup_date}",
        )
    assert values(run_job(topup_retention)) == [
        ("2026-01-01", 0, 2, 2, 1.0, 10, 10),
        ("2026-01-01", 2, 2, 1, 0.5, 10, 20),
    ]
