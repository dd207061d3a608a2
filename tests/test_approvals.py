"""All emails in these tests, including the malformed ones, are synthetic."""

import os

from dealertally import Run
from dealertally.approvals.ledger import ApprovalLedger, record_approved_sequences
from dealertally.approvals.mails import (
    CORRUPT_FILES,
    approval_inbox_read,
    clean_email_bodies,
)
from dealertally.approvals.subjects import approval_subjects, approvals
from dealertally.approvals.turnaround import approval_turnaround
from tests.tables import APRIL, SUBJECT, mail_json, utc, values


def test_file_is_corrupt_unless_it_is_a_single_valid_json_object(
    tables, warehouse, run_job
):
    valid = [
        "{}",
        ' \n{"mail_subject": null, "other": [1, {"a": 2}]}\n',
        '{"mail_from": 5}',
    ]
    corrupt = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '{"a": "cut',
        '{"a": 1',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"mail_subject":"x"},{"_end":"reached"}] junk',
    ]
    for i, content in enumerate(valid + corrupt):
        tables.file(f"{i:02}", content)
    statuses = [
        status
        for _, status in values(run_job(approval_inbox_read), "source_file", "status")
    ]
    assert statuses == ["ok"] * len(valid) + ["corrupt"] * len(corrupt)
    assert set(values(warehouse.read(CORRUPT_FILES), "content")) == set(corrupt)


def test_received_time_requires_valid_timestamp_with_utc_offset(tables, run_job):
    expected_times = {
        "2026-05-06T09:30:00+01:00": "2026-05-06 08:30:00",
        "2026-05-06T09:30Z": "2026-05-06 09:30:00",
        "2026-05-06T09:30:15.25-0130": "2026-05-06 11:00:15",
        "2026-05-06T09:30:00": None,
        "2026-02-30T09:30:00Z": None,
        "now": None,
    }
    for text in expected_times:
        tables.mail(text, "any", received=text)
    assert (
        dict(values(run_job(approval_inbox_read), "source_file", "mail_received_time"))
        == expected_times
    )


def test_reads_inbox_from_directory(tmp_path, run_job):
    inbox = tmp_path / "in box"
    assert run_job(approval_inbox_read, inbox=str(inbox)).isEmpty()
    inbox.mkdir()
    assert run_job(approval_inbox_read, inbox=str(inbox)).isEmpty()
    files = {
        "_under.json": mail_json("Hidden"),
        "a b+c%.json": mail_json("Hello"),
        "cut.json": "{",
        "empty.json": "",
    }
    for day, (name, content) in enumerate(
        {**files, "half.json._COPYING_": "{"}.items(), start=1
    ):
        (inbox / name).write_text(content)
        os.utime(inbox / name, (0, utc(f"2026-05-0{day}").timestamp()))
    emails_df = run_job(approval_inbox_read, inbox=str(inbox))
    assert values(emails_df, "source_file", "landed_ts", "status", "mail_subject") == [
        ("_under.json", "2026-05-01 00:00:00", "ok", "Hidden"),
        ("a b+c%.json", "2026-05-02 00:00:00", "ok", "Hello"),
        ("cut.json", "2026-05-03 00:00:00", "corrupt", None),
        ("empty.json", "2026-05-04 00:00:00", "corrupt", None),
    ]


def test_parses_subjects_and_skips_replies_and_forwards(tables, run_job):
    subjects = {
        f"{SUBJECT} 06/08/2026 April 2026 M 0005": (
            "2026-08-06",
            APRIL,
            "0005",
            "MONTHLY",
        ),
        f"[External] {SUBJECT.upper()}\t2026-05-06  APR2026D  12 ": (
            "2026-05-06",
            "APR2026D",
            "12",
            "MID MONTHLY",
        ),
        f"{SUBJECT} 31-02-2026 april 2026 m 1": (None, "april 2026 m", "1", "MONTHLY"),
        f"{SUBJECT} 6/5/2026 April 2026 M 1": (None, APRIL, "1", "MONTHLY"),
        f"{SUBJECT} 2026/05/06 April 2026 M": ("2026-05-06", "", "", None),
        "Reminder: lunch": (None, "", "", None),
    }
    for subject in [
        *subjects,
        f" RE : {SUBJECT} 06/08/2026 April 2026 M 0005",
        "Fwd:x",
        None,
    ]:
        tables.mail(str(subject), subject)
    rows = values(
        run_job(approval_subjects),
        "mail_subject",
        "file_date",
        "period",
        "file_sequence",
        "run_period",
    )
    assert {row[0]: row[1:] for row in rows} == subjects


def test_removes_banners_before_detecting_sign_off(tables, run_job):
    bodies = {
        "<p>CAUTION</p><p>Approved</p><p>Regards</p><p>A</p>": ("Approved", 1),
        "This message is an External Email<br>Thanksgiving<br>Regardsé<br>thanks!<br>gone": (
            "Thanksgiving\nRegardsé",
            2,
        ),
        "Kind regards": ("", 0),
        None: ("", 0),
    }
    for i, body in enumerate(bodies):
        tables.mail(str(i), "any", body=body)
    assert [
        row[1:]
        for row in values(
            run_job(clean_email_bodies), "source_file", "clean_body", "line_count"
        )
    ] == list(bodies.values())


def test_cleans_long_body_without_truncation(tables, run_job):
    tables.mail(
        "long",
        "any",
        body=f"<img src={'x' * 300_000}>"
        + "<p>a &amp; b</p>" * 30_000
        + " " * 100_000
        + "end",
    )
    [(text, line_count)] = values(
        run_job(clean_email_bodies), "clean_body", "line_count"
    )
    assert line_count == 30_001 and text.endswith("a & b\nend")


def test_ledger_skips_unparsed_subjects_and_never_reopens_approvals(
    spark, tables, settings
):
    tables.mail("old", f"{SUBJECT} 01/05/2026 {APRIL} 1", received=None).mail(
        "new", f"{SUBJECT} 02/05/2026 {APRIL} 2"
    )
    tables.mail("newest", "Unrelated", received="2026-05-09T08:00:00Z")
    run = Run.open(spark, tables.write(), settings)
    ledger = ApprovalLedger(run)
    ledger.take_in(approvals(run))
    ledger.close(ledger.next_approval())
    ledger.take_in(approvals(run))
    assert values(
        ledger.overview(), "source_file", "processed", "is_next", "mail_body"
    ) == [
        ("new", "Y", False, "Approved"),
        ("newest", "N", False, "Approved"),
        ("old", "N", True, "Approved"),
    ]


def test_file_name_reused_after_close_creates_new_approval(spark, tables, settings):
    for day, expected in (("06", ["N"]), ("07", ["N", "Y"])):
        tables.mail(
            "reused",
            f"{SUBJECT} 1 {APRIL} {day}",
            f"2026-05-{day}T08:00:00Z",
            f"2026-05-{day}",
        )
        ledger = ApprovalLedger(Run.open(spark, tables.write(), settings))
        assert ledger.start_next().file_sequence == day
        assert values(ledger.entries(), "processed") == expected
        ledger.close(ledger.current())


def test_latest_approval_sets_sequence_even_if_lower(spark, tables, settings):
    tables.mail("a", f"{SUBJECT} 1 {APRIL} 7").mail("b", f"{SUBJECT} 1 APR2026D 4")
    tables.mail("c", f"{SUBJECT} 1 {APRIL} 3").mail(
        "d", f"{SUBJECT} 1 {APRIL} 1234567890"
    )
    run = Run.open(spark, tables.write(), settings)
    record_approved_sequences(run.warehouse, approvals(run).where("source_file < 'c'"))
    latest_df = record_approved_sequences(
        run.warehouse, approvals(run).where("source_file >= 'c'")
    )
    assert values(latest_df) == [
        ("MID_MONTHLY", "042026", 4, "b"),
        ("MONTHLY", "042026", 3, "c"),
    ]


def test_turnaround_counts_working_days_since_preceding_calculation_run(
    tables, run_job
):
    tables.days("N", "2026-05-01", "2026-05-05", "2026-05-05")
    for run_id, run_timestamp in (
        (1, "2026-04-30 08:00"),
        (2, "2026-05-01 08:00"),
        (3, "2026-05-01 08:00"),
        (4, "2026-05-07 08:00"),
    ):
        tables.trigger(run_id, f"{APRIL} ", run_timestamp)
    tables.mail("after", f"{SUBJECT} 1 {APRIL} 1").mail(
        "before", f"{SUBJECT} 1 {APRIL} 1", received="2026-04-01T00:00:00Z"
    )
    assert values(
        run_job(approval_turnaround),
        "source_file",
        "run_id",
        "elapsed_seconds",
        "working_days",
    ) == [
        ("after", 3, 5 * 86_400 + 1800, 1),
        ("before", None, None, None),
    ]
