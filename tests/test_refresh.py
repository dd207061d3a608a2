"""Tests that an incremental refresh rebuilds the right periods and matches a full run."""

from pathlib import Path

import pytest

from dealertally import Run, Settings
from dealertally.payments.lines import PAYMENT_LINES_REPORT
from dealertally.plans.monthly_close import CLOSE_REPORTS
from dealertally.sources.exports import Exports
from dealertally.sources.profile import fingerprints, profile_slices
from tests.tables import values

TOPUP = {"feed": "PAYG", "event_type": "ET_PAYG_NONITU"}


@pytest.fixture
def now(spark, tables, settings):
    """Return a factory that opens a run on the tables' contents at call time."""
    return lambda **overrides: Run.open(spark, tables.write(), settings).with_settings(
        **overrides
    )


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_shifted_values(spark):
    cases = {
        "plain": ["'a', NULL", "'b', 'c'"],
        "reordered": ["'b', 'c'", "'a', NULL"],
        "repeated": ["'a', NULL", "'b', 'c'", "'b', 'c'", "'b', 'c'"],
        "other repeats": ["'a', NULL", "'a', NULL", "'a', NULL", "'b', 'c'"],
        "shifted": ["NULL, 'a'", "'b', 'c'"],
        "empty text": ["'a', ''", "'b', 'c'"],
        "cut elsewhere": ["'a', NULL", "'bc', ''"],
    }
    values_sql = ", ".join(
        f"('{label}', {row})" for label, rows in cases.items() for row in rows
    )
    df = spark.sql(f"VALUES {values_sql} AS t (label, x, y)")
    hashes = [
        fingerprints(profile_slices(df.where(df.label == label).drop("label")))[None]
        for label in cases
    ]
    assert hashes[0] == hashes[1] and len(set(hashes)) == len(cases) - 1


@pytest.mark.parametrize(
    "report", [*CLOSE_REPORTS, PAYMENT_LINES_REPORT], ids=lambda report: report.name
)
def test_report_declares_exact_table_and_setting_dependencies(spark, data_dir, report):
    class SettingsSpy(Settings):
        def __getattribute__(self, name):
            settings_read.add(name)
            return super().__getattribute__(name)

    def load_table(name):
        tables_read.add(name)
        return run.exports.raw(name).limit(0)

    run = Run.open(spark, str(data_dir / "sf0.001"))
    tables_read = set()
    settings_read = set()
    report.build(Run(Exports(load_table), run.warehouse, SettingsSpy()))
    assert tables_read == {*report.sources.facts, *report.sources.lookups}
    assert settings_read & vars(run.settings).keys() - {"run_time", "periods"} == set(
        report.sources.settings
    )
