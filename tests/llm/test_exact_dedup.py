import hashlib

import pyarrow.parquet as pq

from dealertally import Lifetime
from dealertally.llm.exact_dedup import DigestIndex
from tests.llm.rows import documents, sort_rows, lower_ascii, collect_tuples

LONG_TEXT = "Very long. " * 100_000
ROWS = [
    (1, "Same"),
    (7, "sAME"),
    (7, "sAME"),
    (None, "same"),
    (2, "same "),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (8, LONG_TEXT),
    (9, LONG_TEXT.lower()),
    (10, LONG_TEXT + "!"),
    (None, "nobody's"),
]
DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_largest_id_among_duplicates(spark, tmp_path):
    def build_expected_row(doc_id, text):
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        return (
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id,
            hashlib.sha256(lower_ascii(text).encode()).hexdigest(),
        )

    index = DigestIndex(spark, str(tmp_path))
    docs = documents(spark, ROWS)
    assert collect_tuples(index.add(docs), "*") == sort_rows(
        build_expected_row(*row) for row in ROWS
    )
    deduped_df = index.deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (7, 2, 3, 4, 6, 9, 10, None)
    )


def test_reopened_index_retains_earlier_batches_and_add_is_idempotent(spark, tmp_path):
    folder = tmp_path / "it's an index"
    DigestIndex(spark, str(folder), buckets=2).add(
        documents(spark, [(n, f"text {n}") for n in range(20)])
    )
    initial_files = set(folder.rglob("*.parquet"))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(folder), buckets=5)
    next_batch = [(30, "TEXT 3"), (31, "new"), (32, "new")]
    for _ in range(2):
        decisions = collect_tuples(
            index.add(documents(spark, next_batch)), *DECISION_COLUMNS
        )
        assert decisions == [(30, 3, 1, False), (31, 32, 2, False), (32, 32, 2, True)]
    assert index.buckets == 2 and index.entries().count() == 21
    assert len(initial_files) == 2 and initial_files < set(folder.rglob("*.parquet"))
    for file in initial_files:
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


def test_anti_join_does_not_shuffle_index(spark, tmp_path, capsys):
    batch_df = spark.range(10).selectExpr("binary(string(id)) AS digest")
    DigestIndex(spark, str(tmp_path)).unseen(batch_df).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_batch_reads_index_once_and_skips_sort_for_single_file_buckets(
    spark, tmp_path, monkeypatch, capsys
):
    def spy_on_entries():
        reads.append(DigestIndex.entries(index))
        return reads[-1]

    index = DigestIndex(spark, str(tmp_path), buckets=2)
    reads = []
    monkeypatch.setattr(index, "entries", spy_on_entries)
    index.add(documents(spark, [(n, f"text {n}") for n in range(20)]))
    assert len(reads) == 1
    matched_df = index.seen(
        spark.range(15, 30).selectExpr(
            "unhex(sha2(concat('text ', id), 256)) AS digest"
        )
    )
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert collect_tuples(matched_df, "keep_id") == [(n,) for n in range(15, 20)]


def test_compacted_index_has_one_file_per_bucket_and_persists_after_table_drop(
    spark, tmp_path
):
    tables_before = spark.catalog.listTables()
    with Lifetime(spark):
        index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
        for start in (0, 20):
            index.add(
                documents(spark, [(n, f"text {n}") for n in range(start, start + 20)])
            )
        assert collect_tuples(
            index.compacted(f"{tmp_path}/new").entries(), "*"
        ) == collect_tuples(index.entries(), "*")
    assert spark.catalog.listTables() == tables_before
    assert [
        len(list((tmp_path / name).rglob("*.parquet"))) for name in ("old", "new")
    ] == [4, 2]


def test_empty_batch_returns_no_decisions(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(documents(spark, [])).isEmpty()
