"""Tests for concurrent ledger writes. To force a conflict, a second writer runs just before the first one's rename."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealertally.control.counters import SequenceAllocator
from dealertally.payments.runs import RunLedger
from dealertally.session import run_concurrently
from dealertally.sources import ledger
from dealertally.sources.ledger import ConcurrentUpdateError, Journal, Ledger
from dealertally.sources.warehouse import Table, Warehouse
from tests.tables import APRIL, MARCH, values

NAMES = Table("names", "name string")
RUNS = Table("runs", "number string, period string, amount int", "number")
NOTES = Table("notes", "period string, amount int")


@pytest.fixture
def rival(spark, warehouse, monkeypatch):
    """Run ``action`` once on a second Warehouse instance, just before the first commits to ``folder``."""

    def inject_concurrent_write(folder, action):
        def claim(draft, target, original=warehouse.storage.claim):
            if pending_actions and Path(target).parent.name == folder:
                pending_actions.pop()(Warehouse(spark, warehouse.root))
            return original(draft, target)

        pending_actions = [action]
        monkeypatch.setattr(warehouse.storage, "claim", claim)

    return inject_concurrent_write


def add_name(warehouse, name):
    return Ledger(warehouse, NAMES).update(
        lambda df: df.union(warehouse.spark.sql(f"SELECT '{name}'"))
    )


def book(warehouse, period, amount):
    df = warehouse.spark.sql(
        f"SELECT '{period}' AS period, {amount} AS amount, 1 AS due"
    )
    RunLedger(warehouse, RUNS).append(df, df, {NOTES: df})


def test_conflicting_update_is_retried_on_latest_version(warehouse, rival):
    rival("names", lambda other_warehouse: add_name(other_warehouse, "theirs"))
    assert values(add_name(warehouse, "ours"), "name") == ["ours", "theirs"]
    assert values(Ledger(warehouse, NAMES).read(1), "name") == ["theirs"]
    assert sorted(path.name for path in Path(warehouse.path(NAMES)).iterdir()) == [
        "1",
        "2",
    ]


def test_update_fails_without_committing_after_max_attempts(
    warehouse, rival, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_ATTEMPTS", 1)
    rival("names", lambda other_warehouse: add_name(other_warehouse, "theirs"))
    with pytest.raises(ConcurrentUpdateError):
        add_name(warehouse, "ours")
    assert values(Ledger(warehouse, NAMES).read(), "name") == ["theirs"]


def test_no_lost_updates_across_threads(spark, warehouse):
    run_concurrently(
        spark, [lambda name=name: add_name(warehouse, name) for name in "abcde"]
    )
    assert values(Ledger(warehouse, NAMES).read(), "name") == list("abcde")


def test_claim_fails_cleanly_if_target_is_created_after_existence_check(
    warehouse, tmp_path, monkeypatch
):
    for name in ("draft", "target"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.txt").touch()
    stub_results = [False]
    exists = warehouse.storage.exists
    monkeypatch.setattr(
        warehouse.storage,
        "exists",
        lambda path: stub_results.pop() if stub_results else exists(path),
    )
    assert not warehouse.storage.claim(f"{tmp_path}/draft", f"{tmp_path}/target")
    assert [path.name for path in (tmp_path / "target").iterdir()] == ["target.txt"]


def test_journal_deduplicates_rows_from_concurrent_writers(spark, warehouse, rival):
    def append_names(target_warehouse, *names):
        journal = Journal(
            target_warehouse,
            Table("seen", "name string, batch bigint", "batch"),
            ["name"],
        )
        journal.add_unknown(
            spark.range(1).select(F.explode(F.lit(list(names))).alias("name"))
        )
        return journal.read()

    rival(
        "seen", lambda other_warehouse: append_names(other_warehouse, "both", "theirs")
    )
    assert values(append_names(warehouse, "both", "ours")) == [
        ("both", 1),
        ("ours", 2),
        ("theirs", 1),
    ]


def test_concurrently_written_periods_get_distinct_run_numbers(warehouse, rival):
    rival("runs_runs", lambda other_warehouse: book(other_warehouse, MARCH, 1))
    book(warehouse, APRIL, 2)
    assert values(warehouse.read(RUNS)) == [("000001", MARCH, 1), ("000002", APRIL, 2)]


@pytest.mark.parametrize(
    "moment",
    ["runs_runs", "runs"],
    ids=["before it is numbered", "before it is booked"],
)
def test_same_period_conflict_keeps_rows_and_attachments_of_first_commit(
    warehouse, rival, moment
):
    rival(moment, lambda other_warehouse: book(other_warehouse, APRIL, 1))
    book(warehouse, APRIL, 2)
    assert values(warehouse.read(RUNS)) == [("000001", APRIL, 1)]
    assert values(RunLedger(warehouse, RUNS).pinned(NOTES)) == [(APRIL, 1)]


def test_concurrent_requests_get_distinct_sequence_numbers(spark, warehouse, rival):
    def allocate(target_warehouse, request_id):
        request_df = spark.sql(
            f"SELECT '{request_id}' AS request_id, 'A' AS extract_name, '042026' AS extract_month"
        )
        return values(
            SequenceAllocator(target_warehouse).draw(request_df, [F.col("request_id")]),
            "seq_num",
        )

    rival("issued_numbers", lambda other_warehouse: allocate(other_warehouse, "theirs"))
    assert allocate(warehouse, "ours") == [2] and allocate(warehouse, "theirs") == [1]
