"""Tests for jobs that use the pricebook, with hand-calculated expected values."""

from dealertally.audits.pricing import price_variance_audit, pricebook_overlaps_gaps
from tests.tables import values

SIM_ONLY = {
    "service_type": "Voice",
    "contract_type": "SIMO",
    "commitment_type": "New Contract",
    "tariff_code": "T1",
}
YEAR = ("2026-01-01", "2027-01-01")


def test_bonus_variance_uses_price_with_latest_start_date(tables, run_job):
    tables.price(*YEAR, value=99).price("2026-04-01", "2026-05-01", value=12).price(
        "2026-04-01", "2026-06-01", value=None
    )
    tables.sale(**SIM_ONLY).credit(amount=10).credit("CT_CVSA_ADDON", 5)
    assert values(
        run_job(price_variance_audit), "price_rows", "book_value", "variance", "status"
    ) == [(3, 12, -2, "UNDERPAID")]


def test_gaps_and_overlaps_are_reported_as_contiguous_date_ranges(tables, run_job):
    for start, end in ((1, 5), (5, 12), (8, 10), (9, 11), (15, 20), (25, 25)):
        tables.price(f"2026-01-{start:02}", f"2026-01-{end:02}")
    assert values(run_job(pricebook_overlaps_gaps), "from_date", "issue", "days") == [
        ("2026-01-08", "OVERLAP", 3),
        ("2026-01-12", "GAP", 3),
    ]
