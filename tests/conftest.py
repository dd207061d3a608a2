import os
import sys
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from dealertally import Settings, build_session
from dealertally.sources.warehouse import Warehouse
from tests.tables import APRIL, MARCH, WEEK, Tables

# Test tables are tiny, so tune the JVM for startup time over throughput. Hadoop also spawns a process per local file.
JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn600m",
]
JAVA_OPTIONS += ["-Djdk.lang.Process.launchMechanism=VFORK"] * (sys.platform == "linux")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",  # Retry a failed task once to mimic a cluster
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            # Far from both UTC and London, to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(warehouse):
    return Settings(warehouse=warehouse.root)


@pytest.fixture
def bare_tables(spark, tmp_path):
    return Tables(tmp_path / "exports")


@pytest.fixture
def tables(bare_tables):
    """Seed reference data (partner IP_1, two months, one week, one ledger code, one event type) with no fact rows."""
    return (
        bare_tables.partner()
        .period(MARCH, "2026-03-01", "2026-04-01")
        .period(APRIL, "2026-04-01", "2026-05-01")
        .period(WEEK, "2026-04-22", "2026-04-29")
        .ledger_code()
        .event_type("ET_CONN_UPFR")
    )


@pytest.fixture
def run_job(spark, bare_tables, settings):
    """Return a function that runs a job on the current test tables, reusing the same warehouse across calls."""
    return lambda job, **overrides: job(
        spark, bare_tables.write(), replace(settings, **overrides)
    )


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that simulates a crash in the named method and asserts that the block reaches it."""

    @contextmanager
    def inject_failure(method):
        def raise_failure(*args, **kwargs):
            raise SimulatedFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(f"dealertally.{method}", raise_failure)
            yield

    return inject_failure


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
