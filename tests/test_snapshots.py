"""Tests for the snapshots that a load writes and their use in reports."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from dealertally.reports.details import MAX_UNAGGREGATED_SALES
from dealertally.sources.snapshots import StagedTable
from dealertally.sources.warehouse import Table
from tests.tables import APRIL, MARCH, Tables, utc, values


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build source tables with many small April transactions and one March transaction with many sales."""
    tables = (
        Tables(tmp_path_factory.mktemp("exports"))
        .partner()
        .period(APRIL, "2026-04-01", "2026-05-01")
    )
    tables.mapping("CT_CVSA_TARIFF").deposit(1).deposit(
        2, period=MARCH, feed="PAYG"
    ).credit(period=MARCH)
    for i in range(MAX_UNAGGREGATED_SALES + 8):
        tables.sale(order_id=f"O{i}", feed="PAYG").credit(order_id=f"O{i}").sale(
            period=MARCH
        )
    for period in (None, "", "a/b=c"):
        tables.sale(period=period).credit(period=period)
    return tables


def test_snapshot_is_visible_only_when_complete_and_published(
    spark, warehouse, stopped_at
):
    table = StagedTable(warehouse, Table("units", "name string"))
    load_time = utc("2026-05-18 08:00")
    with pytest.raises(FileNotFoundError, match="never been published"):
        table.current()
    table.stage(spark.sql("SELECT 'old' AS name"), load_time)
    table.publish()
    with stopped_at("sources.storage.Storage.claim"):
        table.stage(spark.sql("SELECT 'lost' AS name"), load_time + timedelta(days=1))
    table.publish()
    table.stage(spark.sql("SELECT 'new' AS name"), load_time + timedelta(days=1))
    pre_publish_df = table.current()
    table.publish()
    assert values(pre_publish_df, "name") == ["old"] and values(
        table.current(), "name"
    ) == ["new"]
