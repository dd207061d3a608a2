from datetime import date
from pathlib import Path

from dealertally.dimensions.classifiers import classifier_lookups
from dealertally.dimensions.mapping import (
    MAPPING_HISTORY,
    get_credit_mapping,
    get_daily_mappings,
    lob_mapping,
)
from dealertally.dimensions.partners import latest_participants
from dealertally.sources.exports import Exports
from tests.tables import utc, values


def test_keeps_latest_partner_version_even_if_removed(bare_tables, run_job):
    bare_tables.partner(
        "1", lastname="Old", vat_location="UK", removedate="2021-01-01"
    ).partner("1", lastname="New")
    bare_tables.partner("2", removedate="2020-06-01").partner(None)
    result = run_job(latest_participants)
    assert values(
        result, "partner_code", "partner_name", "vat_location", "is_live", "versions"
    ) == [
        ("IP_1", "New", None, True, 2),
        ("IP_2", "Shop 2", None, False, 1),
    ]


def test_lookups_keep_removed_entries_and_drop_keys_shadowed_by_another_tree(
    bare_tables, run_job
):
    bare_tables.ledger_code("RETIRED", removedate="2021-01-01").ledger_code("HIDDEN")
    bare_tables.entry("REGIONS", genericattribute1="HIDDEN").entry(
        " location ", genericattribute1="UK"
    )
    assert values(run_job(classifier_lookups), "lookup", "lookup_key") == [
        ("GL STRINGS", "RETIRED"),
        ("LOCATION", "UK"),
    ]


def test_mapping_excludes_removed_entries(bare_tables, run_job):
    bare_tables.mapping("CT_LIVE").mapping("CT_GONE", removedate="2021-01-01")
    assert values(run_job(lob_mapping), "credit_type") == ["CT_LIVE"]


def test_daily_snapshot_reflects_mapping_as_of_midnight(spark, bare_tables):
    bare_tables.mapping(
        "CT_A", createdate="2026-01-02 00:00:01", removedate="2026-01-05 00:00"
    )
    exports = Exports.in_folder(spark, bare_tables.write())
    assert values(
        get_daily_mappings(exports, date(2026, 1, 1), date(2026, 1, 9)), "snapshot_date"
    ) == ["2026-01-03", "2026-01-04"]
    assert [
        get_credit_mapping(exports, date(2026, 1, day)).count() for day in (2, 3, 4, 5)
    ] == [0, 1, 1, 0]


def test_history_retains_one_snapshot_per_day_for_five_months(
    spark, bare_tables, warehouse, run_job
):
    exports = Exports.in_folder(spark, bare_tables.mapping("CT_A").write())
    warehouse.replace(
        MAPPING_HISTORY,
        get_daily_mappings(exports, date(2026, 2, 26), date(2026, 2, 28)),
    )
    for _ in range(2):
        run_job(lob_mapping, run_time=utc("2026-07-31 08:00"))
    assert values(warehouse.read(MAPPING_HISTORY), "snapshot_date") == [
        "2026-02-28",
        "2026-07-31",
    ]
    assert len(list(Path(warehouse.path(MAPPING_HISTORY)).rglob("*.parquet"))) == 2
