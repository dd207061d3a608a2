import csv
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealertally import Run, Settings
from dealertally.sources.exports import Exports
from dealertally.sources.ledger import Ledger
from dealertally.sources.outbox import CSV_OPTIONS, Outbox, escaped_record
from dealertally.sources.scratch import ScratchFolder, shared_folder
from dealertally.sources.snapshots import StagedTable
from dealertally.sources.warehouse import Table
from tests.tables import utc, values

REPORT = Table("report", "period string, amount int", "period")
ODD_PERIODS = [None, "", " May ", "000001", "a/b=c%20*{", "é"]


@pytest.fixture
def rows(spark):
    def create_df(*pairs):
        return spark.createDataFrame(
            pa.table({"period": [p for p, _ in pairs], "amount": [a for _, a in pairs]})
        )

    return create_df


def _with_injected_failure(df):
    return df.repartition(2).withColumn(
        "amount", F.raise_error("stopped by the test").cast("int")
    )


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(REPORT).dtypes == [("period", "string"), ("amount", "int")]
    assert (
        warehouse.read(REPORT).isEmpty() and warehouse.read(REPORT, ["May"]).isEmpty()
    )


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, rows):
    warehouse.replace(REPORT, rows(("May", 1), ("June", 2), ("July", 3)))
    may_files = list(Path(warehouse.path(REPORT), "period=May").iterdir())
    warehouse.replace_partitions(
        REPORT, rows(("June", 4), ("August", 5)), ["June", "July", "August"]
    )
    assert values(warehouse.read(REPORT)) == [("August", 5), ("June", 4), ("May", 1)]
    assert warehouse.partitions(REPORT) == ["August", "June", "May"]
    assert all(file.exists() for file in may_files)


def test_arbitrary_partition_values_round_trip(warehouse, rows):
    expected = [(period, i) for i, period in enumerate(ODD_PERIODS)]
    assert values(warehouse.replace(REPORT, rows(*expected))) == expected
    assert [
        values(warehouse.read(REPORT, [period]))[0] for period in ODD_PERIODS
    ] == expected
    warehouse.append_partitions(
        REPORT, rows(*[(period, 9) for period in [*ODD_PERIODS, "new"]])
    )
    assert values(warehouse.read(REPORT).where("amount = 9")) == [("new", 9)]


@pytest.mark.parametrize("periods", [["May"], None], ids=["one period", "all periods"])
def test_failed_partition_overwrite_preserves_existing_rows(warehouse, rows, periods):
    warehouse.replace(REPORT, rows(("May", 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.replace_partitions(
            REPORT, _with_injected_failure(rows(("May", 2))), periods
        )
    assert values(warehouse.read(REPORT)) == [("May", 1)]


def test_full_refresh_preserves_rows_on_failure_and_truncates_on_empty_input(
    warehouse, rows
):
    table = Table("whole", REPORT.ddl)
    warehouse.replace(table, rows(("May", 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.replace(table, _with_injected_failure(rows(("May", 2))))
    assert values(warehouse.read(table)) == [("May", 1)]
    assert warehouse.replace(table, rows(("May", 2)).limit(0)).isEmpty()


def test_directory_with_unmanaged_files_is_not_overwritten(warehouse, rows):
    unmanaged_file = Path(warehouse.path(REPORT), "period=May", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        warehouse.replace(REPORT, rows(("May", 1)))
    with pytest.raises(FileExistsError):
        warehouse.clear_partitions(REPORT, ["May"])
    assert unmanaged_file.read_text() == "keep"


def test_failed_commit_leaves_ledger_unchanged(warehouse, rows):
    ledger = Ledger(warehouse, Table("ledger", REPORT.ddl))
    initial_df = ledger.commit(rows(("May", 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        ledger.commit(_with_injected_failure(initial_df))
    assert values(ledger.read()) == [("May", 1)]
    assert values(ledger.commit(initial_df.withColumn("amount", F.lit(2)))) == [
        ("May", 2)
    ]
    assert values(initial_df) == [("May", 1)]


def test_csv_text_round_trips_through_python_csv_reader(warehouse, rows):
    texts = [
        'say "hi", twice',
        "two\nlines",
        "cr\ronly",
        "crlf\r\nend",
        " padded ",
        "back\\slash\\",
        "Zoë",
        "#hash",
        None,
    ]
    outbox = Outbox(warehouse, "files")
    outbox.write_csv(
        rows(*[(text, i) for i, text in enumerate(texts)]).withColumn(
            "file_name", F.lit("A <1>.csv")
        ),
        {"period": "Free Text", "amount": "No.(#)"},
    )
    with open(Path(outbox.folder, "A <1>.csv"), newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["Free Text", "No.(#)"]
    assert [text for text, _ in sorted(records, key=lambda record: record[1])] == [
        text or "" for text in texts
    ]


def test_records_are_escaped_counted_and_written_once(warehouse, rows):
    outbox = Outbox(warehouse, "files")
    record_col = escaped_record(
        [F.col("amount"), F.lit(None), F.col("period")], "~"
    ).alias("record")
    for text in ("a~b\r\nc\\", "a second attempt"):
        outbox.write_records(
            rows((text, 1), (text, 1)).select(
                F.lit("run.dat").alias("file_name"), record_col
            )
        )
    assert Path(outbox.folder, "run.dat").read_bytes() == 2 * b"1~~a\\~b\\\r\\\nc\\\\\n"
    assert values(outbox.count_records()) == [("run.dat", 2)]


def test_current_returns_latest_complete_snapshot_per_feed(spark, warehouse):
    def create_df(keys, feeds):
        return spark.createDataFrame(pa.table({"key": keys, "feed": feeds}))

    table = StagedTable(warehouse, Table("facts", "key string, feed string"))
    load_time = utc("2026-05-18 08:00")
    table.stage(create_df(["a", "b", "c"], ["PAYM", "PAYM", "PAYG"]), load_time)
    table.stage(create_df(["a"], ["PAYM"]), load_time + timedelta(days=1))
    table.stage(create_df(["retried"], ["PAYM"]), load_time + timedelta(days=1))
    assert table.history().count() == 4
    table.publish()
    assert values(table.current(), "key", "insert_ts") == [
        ("a", "2026-05-19 08:00:00"),
        ("c", "2026-05-18 08:00:00"),
    ]


@pytest.mark.parametrize("source_format", ["orc", "json", "csv"])
def test_exports_support_non_parquet_formats(spark, tables, tmp_path, source_format):
    folder = tables.deposit(
        1.25, line_desc='a "b",\nc', deposit_generated_date="2026-05-01 10:00"
    ).write()
    deposits_df = Exports.in_folder(spark, folder).raw("deposits")
    deposits_df.write.save(
        str(tmp_path / f"deposits.{source_format}"), source_format, **CSV_OPTIONS
    )
    assert values(
        Exports.in_folder(spark, str(tmp_path), source_format).checked("deposits")
    ) == values(deposits_df)


def test_catalog_tables_are_unioned_across_feeds(spark, tables):
    deposits_df = (
        Exports.in_folder(spark, tables.deposit(1).write()).raw("deposits").drop("feed")
    )
    deposits_df.createOrReplaceGlobalTempView("deposits_paym")
    deposits_df.createOrReplaceGlobalTempView("deposits_payg")
    run = Run.open(spark, "global_temp", Settings(source_format="table"))
    assert values(run.exports["deposits"], "feed", "line_desc") == [
        ("PAYG", "Voice"),
        ("PAYM", "Voice"),
    ]


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with ScratchFolder(spark, str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_intermediate_tables_use_session_shared_storage():
    def make_session_stub(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(make_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    assert (
        shared_folder(make_session_stub({"spark.sql.warehouse.dir": "hdfs:///tables/"}))
        == "hdfs:///tables/checkpoints"
    )
