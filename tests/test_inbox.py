"""Tests for inbox file ingestion and archiving. All e-mails are synthetic."""

import gzip
import os
import time

import pytest

from dealertally import Run, Settings
from dealertally.approvals.ledger import ApprovalLedger
from dealertally.approvals.subjects import approval_subjects, approvals
from dealertally.payments.paid import PAYMENT_LEDGER
from dealertally.plans.payment_run import inbox_payment_run
from dealertally.sources import inbox as inbox_module
from dealertally.sources.inbox import Inbox, read_approval_emails
from dealertally.sources.storage import Storage
from dealertally.streaming.approvals import APPROVAL_INBOX
from tests.tables import APRIL, MARCH, SUBJECT, WEEK, mail_json, utc, values

ODD_NAMES = [
    ".dot.json",
    "09:30.json",
    "_b.json",
    "a b+c%41,é.json",
    "a*[x]{y}?\\.json",
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def land(inbox):
    def write_email(name, day, period=APRIL, content=None):
        (inbox / name).write_text(
            mail_json(f"{SUBJECT} 1 {period} 1", f"{day}T00:00Z")
            if content is None
            else content
        )
        os.utime(inbox / name, (0, utc(day).timestamp()))

    return write_email


@pytest.fixture
def run(spark, warehouse, inbox):
    return Run.open(spark, "", Settings(warehouse=warehouse.root, inbox=str(inbox)))


def test_ingests_old_files_and_reused_or_special_names_exactly_once_across_restarts(
    run, land
):
    land("a.json", "2026-05-06")
    APPROVAL_INBOX.catch_up(run, None)
    land("a.json", "2026-05-07")
    for name in ["old.json", *ODD_NAMES]:
        land(name, "2025-05-01")
    for _ in range(2):
        APPROVAL_INBOX.catch_up(run, None)
    expected = [("a.json", "2026-05-06"), ("a.json", "2026-05-07")]
    expected += [(name, "2025-05-01") for name in ["old.json", *ODD_NAMES]]
    actual = values(
        ApprovalLedger(run).entries(), "source_file", "landed_ts", "mail_received_time"
    )
    assert actual == sorted(
        (name, f"{day} 00:00:00", f"{day} 00:00:00") for name, day in expected
    )


def test_listing_is_paginated_and_ingestion_is_incremental(run, land, monkeypatch):
    def spy_with_files(self, landings, names, original=Inbox._with_files):
        opened_pages.append(sorted(names))
        return original(self, landings, names)

    opened_pages = []
    monkeypatch.setattr(inbox_module, "PAGE_FILES", 2)
    monkeypatch.setattr(Inbox, "_with_files", spy_with_files)
    for name in "abc":
        land(name, "2026-05-01", content=name)
    assert values(read_approval_emails(run), "content") == list("abc") and list(
        map(len, opened_pages)
    ) == [2, 1]

    opened_pages.clear()
    land("b", "2026-05-02", content="b again")
    assert values(read_approval_emails(run), "content") == [
        "a",
        "b",
        "b again",
        "c",
    ] and opened_pages == [["b"]]


def test_running_stream_detects_new_file(run, land, inbox):
    query = APPROVAL_INBOX.start(run, None, "1 second")
    try:
        land("a.json._COPYING_", "2020-01-01")
        (inbox / "a.json._COPYING_").rename(inbox / "a.json")
        deadline = time.time() + 120
        while (
            query.isActive
            and APPROVAL_INBOX.read(run.warehouse).isEmpty()
            and time.time() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert values(APPROVAL_INBOX.read(run.warehouse), "source_file", "processed") == [
        ("a.json", "N")
    ]


def test_archive_skips_file_overwritten_after_read(run, land, inbox):
    land("kept", "2026-05-01")
    land("moved", "2026-05-01")
    emails_df = read_approval_emails(run)
    land("kept", "2026-05-02")
    Inbox(run).archive(emails_df)
    assert sorted(
        str(file.relative_to(inbox)) for file in inbox.rglob("*") if file.is_file()
    ) == ["archive/1/moved", "kept"]


def test_close_marks_earlier_duplicate_processed_and_leaves_new_email_pending(
    spark, tables, settings
):
    subject = f"{SUBJECT} 1 {APRIL} 1"
    tables.mail("a", subject, landed="2026-05-06").mail(
        "a", subject, landed="2026-05-01"
    )
    tables.mail("a", subject, received="2026-05-09T08:00:00Z", landed="2026-05-09")
    run = Run.open(spark, tables.write(), settings)
    ledger = ApprovalLedger(run)
    approvals_df = approvals(run)
    ledger.take_in(approvals_df.where(approvals_df.landed_ts == utc("2026-05-06")))
    selected_approval = ledger.next_approval()
    ledger.take_in(approvals_df)
    ledger.close(selected_approval)
    assert values(ledger.mails(), "first_landed_ts", "processed") == [
        ("2026-05-01 00:00:00", "Y"),
        ("2026-05-09 00:00:00", "N"),
    ]


def test_payment_run_pays_each_period_once_across_failures_and_archives_files(
    tables, warehouse, run_job, stopped_at, inbox, land, tmp_path
):
    def run_payments():
        ledger_df = run_job(
            inbox_payment_run, inbox=str(inbox), archive=str(tmp_path / "done")
        )
        return values(
            ledger_df,
            "source_file",
            "period",
            "processed",
            "payment_run_number",
            "paid_amount",
        )

    tables.deposit(10).deposit(7, period=MARCH).deposit(3, period=WEEK).deposit(
        1, period="May 2026 M"
    )
    land("_april", "2026-05-02")
    land("09:30", "2026-05-01")
    land("march", "2026-05-03", MARCH)
    land("unknown", "2026-05-04", "May 2026 M")
    land("lunch", "2026-05-05", "no period")
    land("cut", "2026-05-05", content="{")
    with stopped_at("sources.outbox.Outbox.write_records"):
        run_payments()
    assert len(list(inbox.iterdir())) == 6

    land("march", "2026-05-06", "APR2026D")
    assert run_payments() == [
        ("09:30", APRIL, "Y", None, None),
        ("_april", APRIL, "Y", "000002", 10),
        ("lunch", None, "N", None, None),
        ("march", WEEK, "Y", "000003", 3),
        ("march", MARCH, "Y", "000001", 7),
        ("unknown", "May 2026 M", "Y", None, None),
    ]
    assert sorted(file.name for file in inbox.iterdir()) == ["cut", "lunch"]
    assert len(list((tmp_path / "done").glob("*/*"))) == 4
    assert (
        len(list((tmp_path / "warehouse").glob("outbox/*/AP_*.dat")))
        == warehouse.read(PAYMENT_LEDGER).count()
        == 3
    )
    assert run_job(approval_subjects, inbox=str(inbox)).count() == 6


def test_jvm_call_count_is_bounded_for_large_inbox(
    spark, run, land, inbox, monkeypatch
):
    def spy_send_command(
        *args,
        original=spark.sparkContext._gateway._gateway_client.send_command,
        **kwargs,
    ):
        calls.append(1)
        return original(*args, **kwargs)

    calls, num_files = [], 5_000
    for i in range(num_files):
        land(f"{i}.json", "2026-05-01", content=str(i))
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.sparkContext._gateway._gateway_client,
            "send_command",
            spy_send_command,
        )
        Inbox(run).archive(emails_df := read_approval_emails(run))
    assert len(calls) < 2 * num_files
    assert (
        emails_df.where("source_file = concat(content, '.json')").count() == num_files
    )
    assert [file.name for file in inbox.iterdir()] == ["archive"] and len(
        list(inbox.glob("archive/1/*"))
    ) == num_files


@pytest.mark.parametrize("mounted", [True, False])
def test_mounted_and_hadoop_access_give_same_results(
    run, land, inbox, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Storage, "mounted", lambda self, path: None)
    contents = {name: name.encode() for name in ODD_NAMES} | {
        "bytes": b"\xff\r\n",
        "mail.gz": b"packed",
        "empty": b"",
    }
    for name, content in contents.items():
        (inbox / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    emails_df = read_approval_emails(run)
    actual = dict(emails_df.selectExpr("source_file", "binary(content)").collect())
    assert actual == {name: content or None for name, content in contents.items()}
    Inbox(run).archive(emails_df)
    assert sorted(file.name for file in inbox.glob("archive/1/*")) == sorted(contents)
