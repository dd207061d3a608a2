from pathlib import Path
from types import SimpleNamespace

import pytest

from dealertally import Lifetime
from dealertally.invoicing.lines import invoice_lines_monthly
from dealertally.session import run_concurrently
from dealertally.sources.scratch import truncate_lineage, new_table_name, shared_folder


def made(spark):
    return {path.name for path in Path(shared_folder(spark)).iterdir()}


def get_temp_folder(df, spark):
    return (
        Path(df.inputFiles()[0].removeprefix("file://"))
        .relative_to(shared_folder(spark))
        .parts[0]
    )


def test_lifetime_cleans_up_temp_folders_and_tables_on_exit(spark, tables, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/theirs")
    with Lifetime(spark):
        lines_df = invoice_lines_monthly(spark, tables.deposit(1).write())
        table_name = new_table_name("view")
        [thread_df] = run_concurrently(
            spark, [lambda: truncate_lineage(spark.range(3))]
        )
        assert spark.catalog.createTable(table_name, f"{tmp_path}/theirs").count() == 2
        folders = {get_temp_folder(df, spark) for df in (lines_df, thread_df)}
        assert len(folders) == 2 and folders <= made(spark)
    assert not folders & made(spark) and not spark.catalog.tableExists(table_name)
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 2


def test_nested_lifetime_cleans_up_only_its_own_resources_even_on_error(
    spark, tables, run_job
):
    tables.deposit(1)
    with Lifetime(spark):
        outer_df = truncate_lineage(spark.range(1))
        with pytest.raises(ZeroDivisionError), Lifetime(spark):
            inner_dir = get_temp_folder(truncate_lineage(spark.range(1)), spark)
            job_df = run_job(invoice_lines_monthly)
            raise ZeroDivisionError
        outer_dir = get_temp_folder(truncate_lineage(spark.range(1)), spark)
        assert inner_dir not in made(spark) and outer_df.count() == 1
    assert outer_dir not in made(spark) and job_df.count() == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_folder(master):
    def fake_session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "file:/home/tables", **conf},
            sparkContext=context,
        )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_session(master))
    assert (
        shared_folder(fake_session(master, **{"spark.checkpoint.dir": "/mounted"}))
        == "/mounted"
    )
    assert shared_folder(fake_session("local[4]")) == "file:/home/tables/checkpoints"
