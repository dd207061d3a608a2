"""Tests for each live table across multiple input batches, restarting the stream between batches."""

import itertools
import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dealertally import Run
from dealertally.streaming import monitors
from dealertally.streaming.live_table import LiveTable, stream_exports
from tests.tables import APRIL, SUBJECT, Tables, mail_json, values

STREAMED_TABLES = ("sales_activity", "credits", "approval_emails")


@pytest.fixture
def deliver(spark, tables, settings, tmp_path):
    """Return a helper that writes the rows from ``add_rows`` as new landing files and updates the live table."""
    landing_dir = tmp_path / "landing"
    file_ids = itertools.count()

    def ingest_batch(live_table, add_rows=lambda batch: batch, days_old=0, **overrides):
        batch = add_rows(Tables(landing_dir))
        for name in STREAMED_TABLES:
            (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            if batch.rows[name]:
                file = landing_dir / f"{name}.parquet" / f"{next(file_ids)}.parquet"
                pq.write_table(batch.arrow(name), file)
                os.utime(file, (0, time.time() - days_old * 86_400))
        run = Run.open(spark, tables.write(), replace(settings, **overrides))
        return live_table.catch_up(run, stream_exports(spark, str(landing_dir)))

    return ingest_batch


def test_accruals_deduplicate_credits_across_feeds_and_batches(deliver, warehouse):
    earlier_ts = "2026-05-01 00:00:00.000001"
    later_ts = "2026-05-01 00:00:00.000002"
    deliver(
        monitors.PARTNER_ACCRUALS,
        lambda batch: batch.credit(credit_generated_date=earlier_ts).credit(
            "CT_PAYG_ITU", 99
        ),
    )
    accruals_df = deliver(
        monitors.PARTNER_ACCRUALS,
        lambda batch: batch.credit(credit_generated_date=earlier_ts, feed="PAYG")
        .credit(credit_generated_date=later_ts)
        .credit(None, -3),
    )
    assert values(accruals_df, "credit_count", "earned", "clawed_back", "accrued") == [
        (3, 20, -3, 17)
    ]
    assert (
        "RocksDB"
        in Path(warehouse.root, "live/_progress/partner_accruals/offsets/0").read_text()
    )


@pytest.mark.parametrize("name", monitors.LIVE_TABLES)
def test_file_with_year_old_modification_time_is_processed(deliver, name):
    def add_row_per_source(batch, key):
        offer = {
            "service_type": "Voice",
            "contract_type": "SIMO",
            "commitment_type": "New Contract",
        }
        batch.sale(order_id=key, partner_code=key, **offer).credit(
            order_id=key, partner_code=key
        )
        return batch.mail(key, "any")

    deliver(monitors.LIVE_TABLES[name], lambda batch: add_row_per_source(batch, "new"))
    assert (
        deliver(
            monitors.LIVE_TABLES[name],
            lambda batch: add_row_per_source(batch, "old"),
            days_old=365,
        ).count()
        == 2
    )


def test_batch_replay_after_crash_is_idempotent(deliver, monkeypatch):
    original_store_batch = LiveTable._store_batch

    def store_then_crash(*args):
        original_store_batch(*args)
        raise RuntimeError("stopped by the test")

    deliver(monitors.PARTNER_ACCRUALS, lambda batch: batch.credit(amount=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "_store_batch", store_then_crash)
        deliver(monitors.PARTNER_ACCRUALS, lambda batch: batch.credit(amount=2))
    assert values(deliver(monitors.PARTNER_ACCRUALS), "credit_count", "accrued") == [
        (2, 3)
    ]


def test_late_sale_resolves_unmatched_credit_and_compaction_preserves_rows(
    deliver, warehouse
):
    table = replace(monitors.CREDIT_SALE_MATCH, compact_every=2)
    assert values(
        deliver(table, lambda batch: batch.credit().credit().credit(order_id=None)),
        "status",
    ) == ["NO_SALE"]
    deliver(table, lambda batch: batch.sale().sale(order_id="O2"))
    result_df = deliver(table, lambda batch: batch.sale())
    assert values(
        result_df, "order_id", "sale_rows", "credit_rows", "credit_total", "status"
    ) == [
        ("O1", 2, 2, 20, "MATCHED"),
        ("O2", 1, 0, None, "NO_CREDIT"),
    ]
    assert (
        len(
            {
                file.parent
                for file in Path(warehouse.root, "live", table.name).rglob("*.parquet")
            }
        )
        == 2
    )


def test_live_table_reuses_partitions_even_when_batches_are_replayed(spark, warehouse):
    table = LiveTable(
        "counts", "key bigint, value bigint", ["key"], query=None, compact_every=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        changes_df = spark.sql(
            f"VALUES ({batch_id + 1}, 0), (0, {batch_id}) AS changes (key, value)"
        )
        table._store_batch(warehouse, changes_df, batch_id)
    assert values(table.read(warehouse)) == [(0, 6), *[(key, 0) for key in range(1, 8)]]
    assert len(list(Path(warehouse.root, "live", "counts").glob("slot=*"))) == 5


def test_weekly_connections_deduplicate_restated_sales(deliver):
    deliver(
        monitors.WEEKLY_CONNECTIONS,
        lambda batch: batch.sale().sale(event_type="ET_PAYG_NONITU", line_number=2),
    )
    weekly_df = deliver(
        monitors.WEEKLY_CONNECTIONS,
        lambda batch: batch.sale(compensation_date="2026-04-12").sale(
            event_type="ET_Conn_Upfr_Back", compensation_date="2020-01-06"
        ),
    )
    assert values(weekly_df) == [
        ("2020-01-06", "IP_1", 0, 1, 0, -1),
        ("2026-04-06", "IP_1", 1, 0, 0, 1),
    ]


def test_pricebook_alert_is_raised_once(tables, deliver):
    sale = {
        "service_type": "Voice",
        "contract_type": "SIMO",
        "commitment_type": "New Contract",
    }
    tables.price("2026-01-01", "2027-01-01")
    for _ in range(2):
        alerts_df = deliver(
            monitors.PRICEBOOK_ALERTS,
            lambda batch: batch.sale(tariff_code="T1", **sale).sale(
                tariff_code="T2", **sale
            ),
        )
    assert values(alerts_df, "tariff_code", "missing") == [
        ("T2", "tariff,tariff_partner")
    ]


def test_inbox_keeps_earliest_landed_email_regardless_of_processing_order(deliver):
    for sequence, landed_ts in (
        (2, "2026-05-02"),
        (1, "2026-05-01"),
        (3, "2026-05-03"),
    ):
        mail = {
            "subject": f"{SUBJECT} 1 {APRIL} {sequence}",
            "received": None,
            "landed": landed_ts,
        }
        ledger_df = deliver(
            monitors.APPROVAL_INBOX,
            lambda batch, mail=mail: batch.mail("a.json", **mail).file("cut.json", "{"),
        )
    assert values(ledger_df, "source_file", "file_sequence", "mail_body") == [
        ("a.json", "1", "Approved")
    ]


def test_inbox_stream_reads_json_files_from_directory(deliver, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("a.json", "b.json"):
        (inbox / name).write_text(mail_json(f"{SUBJECT} 1 {APRIL} 1"))
        ledger_df = deliver(monitors.APPROVAL_INBOX, inbox=str(inbox))
    assert values(ledger_df, "source_file", "period") == [
        ("a.json", APRIL),
        ("b.json", APRIL),
    ]
