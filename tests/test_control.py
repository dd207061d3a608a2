from dealertally import Run
from dealertally.control.counters import COUNTERS
from dealertally.control.triggers import TriggerLedger
from dealertally.control.working_days import next_working_time
from dealertally.plans.file_numbers import reserve_file_numbers
from dealertally.sources.ledger import Ledger
from tests.tables import APRIL, MARCH, WEEK, values


def test_trigger_ledger_processes_oldest_run_first_and_never_reopens_it(
    spark, tables, settings
):
    tables.trigger(3, APRIL, "2026-05-01").trigger(3, APRIL, "2026-05-09").trigger(
        1, MARCH, None
    ).trigger(2, WEEK, "2026-05-02")
    run = Run.open(spark, tables.write(), settings)
    ledger = TriggerLedger(run)
    ledger.take_in(run.exports["run_triggers"])
    ledger.complete(ledger.start_next())
    ledger.take_in(run.exports["run_triggers"])
    assert values(ledger.overview(), "run_id", "status", "is_next") == [
        (1, "Pending", False),
        (2, "Pending", True),
        (3, "Completed", False),
        (3, "Completed", False),
    ]


def test_file_numbers_resume_from_stored_counter_and_reset_each_month(
    spark, tables, settings
):
    tables.trigger(8, WEEK, "2026-05-01").trigger(7, "unknown", "2026-05-02").trigger(
        9, f" {MARCH}", "2026-05-03"
    )
    run = Run.open(spark, tables.write(), settings)
    counters = Ledger(run.warehouse, COUNTERS)
    counters.commit(
        spark.sql(
            "SELECT 'INVOICE' AS extract_name, '042026' AS extract_month, 4 AS seq_num"
        )
    )
    for _ in range(2):
        assert values(
            reserve_file_numbers(run, run.exports["run_triggers"]),
            "run_id",
            "file_name",
            "seq_num",
        ) == [
            (7, "INVOICE", 6),
            (8, "INVOICE", 5),
            (9, "DEALER_DETAILED_STATEMENT_PAYG_032026_0001.csv", 1),
            (9, "DEALER_DETAILED_STATEMENT_PAYM_032026_0001.csv", 1),
            (9, "INVOICE", 1),
        ]
    assert ("INVOICE", "042026", 6) in values(counters.read())


def test_run_starts_immediately_only_on_working_day_before_cutoff(tables, run_job):
    tables.days("N", "2026-05-01", "2026-05-01", "2026-05-05").days(
        "Y", "2026-05-01", "2026-05-04"
    ).days("n", "2026-05-03")
    expected_starts = {
        "2025-12-25 09:00:00": "2026-04-30 23:01:00",
        "2026-04-30 09:00:00": "2026-04-30 23:01:00",
        "2026-05-01 12:29:59": "2026-05-01 12:29:59",
        "2026-05-01 12:30:00": "2026-05-04 23:01:00",
        "2026-05-04 23:00:30": "2026-05-04 23:00:30",
        "2026-05-05 15:00:00": None,
        "2026-05-06 09:00:00": None,
    }
    for landed_ts in expected_starts:
        tables.file("mail.json", "", landed_ts)
    assert (
        dict(values(run_job(next_working_time), "landed_ts", "start_ts"))
        == expected_starts
    )


def test_start_time_is_null_when_calendar_is_empty(tables, run_job):
    tables.file("mail.json", "")
    assert values(run_job(next_working_time), "local_date", "start_ts") == [
        ("2026-05-06", None)
    ]
