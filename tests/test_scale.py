"""Cluster scalability tests covering query plans and data skew."""

import re
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dealertally import Run, Settings
from dealertally.analytics.earnings import commission_rollup
from dealertally.approvals.subjects import approvals
from dealertally.audits import validation
from dealertally.audits.identities import subscriber_identity_groups
from dealertally.audits.pricing import price_variance_audit
from dealertally.control.working_days import compute_start_times
from dealertally.invoicing.lines import line_rows
from dealertally.operators import joins, sieve
from dealertally.operators.joins import fits_broadcast, lookup_join, skew_safe_left_join
from dealertally.operators.merge import insert_missing
from dealertally.payments.files import ap_payment_file
from dealertally.payments.lines import payment_line_rows
from dealertally.payments.outbound import outbound_rows
from dealertally.reports.details import detail_rows
from dealertally.session import apply_tuning
from dealertally.sources.outbox import Outbox
from dealertally.sources.warehouse import Table
from tests.shuffles import find_shuffles, written_rows
from tests.tables import APRIL, MARCH, values

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@contextmanager
def configured(spark, conf):
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def april(spark, data_dir):
    return Run.open(spark, str(data_dir / "sf0.001"), Settings(periods=(APRIL,)))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def _start_times(run):
    return compute_start_times(
        run.exports["approval_emails"], run.exports["holiday_calendar"]
    )


@pytest.mark.parametrize(
    "build",
    [
        detail_rows,
        line_rows,
        payment_line_rows,
        outbound_rows,
        approvals,
        _start_times,
    ],
)
def test_plans_require_no_broadcast_cross_join_or_python_udf(
    spark, april, plan_of, build
):
    with configured(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian|EvalPython|InPandas", plan_of(build(april))
        )


def test_initial_ledger_load_skips_join(spark, april, plan_of):
    triggers_df = april.exports["run_triggers"]
    assert "Join" not in plan_of(
        insert_missing(
            Table.like("ledger", triggers_df).empty(spark), triggers_df, ["run_id"]
        )
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, april):
    assert fits_broadcast(april.exports["participants"])
    assert not fits_broadcast(spark.range(10**12))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert not fits_broadcast(april.exports["participants"])


def test_lookup_join_splits_skewed_key_when_joining_an_aggregate(
    spark, skewed, plan_of
):
    with configured(spark, NO_BROADCAST | SMALL_TASKS):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
        hot_keys_df = (
            joined_df.groupBy("key")
            .agg(F.max("count").alias("size"), F.max("id"))
            .where("size > 1")
        )
        assert [tuple(row) for row in hot_keys_df.collect()] == [(0, 100_000, 299_997)]
        assert "skew=true" in plan_of(hot_keys_df)


def test_left_join_splits_skewed_key_on_right_side(spark, skewed, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 50_000)
    left_df = spark.sql("VALUES (0L), (0L), (1L), (3L), (NULL) AS rows (key)")
    with configured(spark, NO_BROADCAST | SMALL_TASKS):
        result_df = (
            skew_safe_left_join(left_df, skewed, ["key"])
            .groupBy("key")
            .agg(F.count("*"), F.max("id"))
        )
        assert set(map(tuple, result_df.collect())) == {
            (0, 200_000, 299_997),
            (1, 1, 1),
            (3, 1, None),
            (None, 1, None),
        }
        assert "skew=true" in plan_of(result_df)


def test_retried_write_task_does_not_duplicate_rows(spark, warehouse):
    def fail_after_last_row(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    df = spark.range(0, 100_000, numPartitions=2).mapInArrow(
        fail_after_last_row, "id bigint"
    )
    df = df.withColumn("period", F.lit(APRIL))
    table = Table.like("report", df, "period")
    warehouse.replace_partitions(table, df, [APRIL])
    assert values(
        warehouse.read(table).agg(
            F.count("*").alias("rows"), F.count_distinct("id").alias("ids")
        )
    ) == [(100_000, 100_000)]


def test_large_partition_is_written_by_multiple_tasks(spark, skewed, warehouse):
    df = skewed.selectExpr(
        "if(id = 1, 'small', 'large') AS period", "string(id) AS record"
    )
    table = Table.like("report", df, "period")
    with configured(spark, SMALL_TASKS):
        warehouse.replace(table, df)
    assert (
        len(warehouse.read(table, ["small"]).inputFiles())
        == 1
        < len(warehouse.read(table, ["large"]).inputFiles())
    )


@pytest.mark.parametrize(
    "relinks", [False, True], ids=["by a byte stream", "by the file system"]
)
def test_outbox_concatenates_part_files_into_one_sorted_file(
    spark, skewed, warehouse, monkeypatch, relinks
):
    def concatenate_spy(
        header, parts, target, original_concatenate=warehouse.storage.concatenate
    ):
        part_counts.append(len(parts))
        original_concatenate(header, parts, target)

    part_counts = []
    monkeypatch.setattr(warehouse.storage, "concatenate", concatenate_spy)
    if relinks:
        monkeypatch.setattr(
            warehouse.storage, "_files", warehouse.storage._files.getRawFileSystem()
        )
    df = skewed.selectExpr(
        "if(id = 1, 'small', 'large') AS file_name", "string(id) AS record"
    )
    record_outbox = Outbox(warehouse, "records")
    csv_outbox = Outbox(warehouse, "tables")
    with configured(spark, SMALL_TASKS):
        record_outbox.write_records(df)
        csv_outbox.write_csv(df, {"record": "The Record"})

    expected_lines = sorted(str(i) for i in range(300_000) if i != 1)
    assert sorted(part_counts)[1] == 1 < sorted(part_counts)[2]
    assert (
        Path(record_outbox.folder, "large").read_text().splitlines() == expected_lines
    )
    assert Path(csv_outbox.folder, "large").read_text().splitlines() == [
        "The Record",
        *expected_lines,
    ]
    assert values(record_outbox.count_records()) == [("large", 299_999), ("small", 1)]


def test_daily_price_changes_do_not_cause_join_explosion(tables, run_job):
    """A naive range join of 20,000 days to their prices would produce 200 million rows."""
    offer = {
        "service_type": "Voice",
        "contract_type": "SIMO",
        "commitment_type": "New Contract",
        "tariff_code": "T1",
    }
    for i in range(20_000):
        day = str(date(2000, 1, 1) + timedelta(i))
        tables.price(day, "2200-01-01", value=i).sale(
            line_number=i, accounting_date=day, **offer
        )
    audit_df = run_job(price_variance_audit)
    assert (
        audit_df.where(
            "book_value = line_number AND price_rows = line_number + 1"
        ).count()
        == 20_000
    )


def test_identifier_shared_by_many_contracts_does_not_cause_join_explosion(
    tables, run_job
):
    for i in range(50_000):
        tables.sale(line_number=i, imei1="123")
    groups_df = (
        run_job(subscriber_identity_groups)
        .groupBy("group_line_number", "group_size")
        .count()
    )
    assert values(groups_df) == [(0, 50_000, 50_000)]


def test_rollup_does_not_explode_transactions_or_join_participants(
    spark, tables, plan_of
):
    tables.mapping("CT_CVSA_TARIFF").sale().sale(partner_code="IP_2").sale(
        partner_code=None
    ).credit(amount=1)
    rollup_df = commission_rollup(
        spark, tables.sale(order_id="other").credit(amount=-2, order_id="other").write()
    )
    plan = plan_of(rollup_df)
    explode_nodes = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Generate", node) and "grain#" in node
    ]
    assert (
        explode_nodes
        and not any("order_id" in node for node in explode_nodes)
        and "participants" not in plan
    )
    assert values(rollup_df.where("grain IN ('ALL', 'PL')"), "net", "transactions") == [
        (1, 2),
        (1, 2),
    ]
    assert values(rollup_df.where("grain = 'D'"), "net", "transactions") == [
        (-1, 2),
        (1, 1),
        (1, 1),
    ]


@pytest.mark.parametrize(("months", "shuffled"), [(7, 0), (40, 1)])
def test_write_skips_shuffle_for_few_partitions(
    spark, warehouse, plan_of, months, shuffled
):
    table = Table("months", "id bigint, period string", "period")
    df = spark.range(100).selectExpr("id", f"string(id % {months}) AS period")
    with written_rows() as writes:
        warehouse.replace_partitions(table, df, list(map(str, range(months))))
    assert len(find_shuffles(plan_of(writes[warehouse.path(table)]))) == shuffled
    assert values(warehouse.read(table)) == values(df)


@pytest.mark.parametrize("words", [1, 2**19])
def test_duplicate_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr(
        "id", "nullif(if(id < 2000, id % 1000, id), 0) AS key"
    )
    candidates_df = sieve.sift(df, ["key"], sieve.find_duplicate_hashes(df, ["key"]))
    assert candidates_df.where("id < 2000").count() == 2_000
    assert (
        candidates_df.count() == 10_000 if words == 1 else candidates_df.count() < 2_020
    )


def test_validation_groups_only_candidate_rows_by_all_columns(
    tables, run_job, monkeypatch
):
    def sift_spy(*args):
        candidate_dfs.append(df := sieve.sift(*args))
        return df

    candidate_dfs = []
    monkeypatch.setattr(validation, "sift", sift_spy)
    for i in range(100):
        tables.sale(line_number=i, value=1)
    tables.sale(line_number=0, value=1).sale(
        line_number=100, value=1, partner_code=None
    )
    violations_df = run_job(validation.source_validation).where("bad_rows > 0")
    assert values(violations_df, "rule", "bad_rows") == [
        ("repeated_row", 1),
        ("unknown_partner", 1),
    ]
    assert sorted(df.count() for df in candidate_dfs if "imei1" in df.columns) == [1, 2]


def test_booking_aggregates_entries_once_and_snapshots_lines_without_shuffle(
    tables, run_job, plan_of
):
    tables.deposit(10).deposit(7, period=MARCH)
    with written_rows() as writes:
        assert values(run_job(ap_payment_file), "period", "line_amount") == [
            (APRIL, 10),
            (MARCH, 7),
        ]
    [runs_df] = [df for path, df in writes.items() if "payment_ledger_runs" in path]
    [snapshot_df] = [
        df for path, df in writes.items() if path.endswith("/invoice_lines")
    ]
    assert not any(
        "vendor_name" in shuffle for shuffle in find_shuffles(plan_of(runs_df))
    )
    assert not any(
        "address1" in shuffle for shuffle in find_shuffles(plan_of(snapshot_df))
    )


def test_tuning_limits_partition_size_unless_overridden(spark, april):
    size_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    assert [spark.conf.get(key) for key in size_keys] == ["16m", "16m"]
    with configured(spark, dict.fromkeys(size_keys, "1g")):
        apply_tuning(spark)
        assert [spark.conf.get(key) for key in size_keys] == ["1g", "1g"]
