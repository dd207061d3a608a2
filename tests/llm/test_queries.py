"""Test the CLI and compare jobs that have a SQL definition against DuckDB."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

from dealertally.definitions import list_definition_names, load_sql_definition
from dealertally.llm.__main__ import JOBS, main
from tests.llm.rows import documents, collect_tuples
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__name__ in list_definition_names()]
)
def test_job_matches_sql_definition(spark, data_dir, job):
    sample_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir / name}.parquet'"
            )
        expected = connection.sql(load_sql_definition(job.__name__)).to_arrow_table()
    assert_same_rows(job(spark, str(sample_dir)).toArrow(), expected)


def test_missing_dependency_fails_only_dependent_job():
    script = """import sys
sys.modules.update(regex=None, xxhash=None, zstandard=None)
import corpus_pipeline
from dealertally.llm.queries import archived_pages
print("imported")
archived_pages(None, "")"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
    )
    assert (
        result.stdout == "imported\n" and "zstandard" in result.stderr.splitlines()[-1]
    )


def test_cli_deduplicates_batches_against_shared_index(spark, tmp_path):
    for doc_id in (1, 2):
        batch_dir = f"{tmp_path}/{doc_id}"
        documents(spark, [(doc_id, "same")]).write.parquet(
            f"{batch_dir}/documents.parquet"
        )
        main(
            [
                "exact_duplicates",
                "--source",
                batch_dir,
                "--output",
                f"{batch_dir}/result",
                "--index",
                f"{tmp_path}/index",
            ]
        )
    assert collect_tuples(
        spark.read.parquet(f"{batch_dir}/result"), "doc_id", "keep_id"
    ) == [(2, 1)]
