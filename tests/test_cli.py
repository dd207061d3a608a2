from datetime import datetime

import pytest

from dealertally import Settings, cli
from dealertally.jobs import JOBS
from tests.tables import APRIL, MARCH, values


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_run_merges_settings_from_file_and_command_line(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "site.toml").write_text(
        'currency = "EUR"\nperiods = ["March 2026 M"]\n'
    )
    path_args = [
        "--source",
        tables.deposit(1).deposit(2, period=MARCH).write(),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    options = [
        "--period",
        APRIL,
        "--run-time",
        "2026-06-01",
        "--settings",
        str(tmp_path / "site.toml"),
    ]
    cli.main(
        [
            "run",
            "ap_payment_file",
            *path_args,
            *options,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    [record] = values(spark.read.parquet(str(tmp_path / "result")), "record")
    assert (
        record.startswith("1010626~Standard~2026-06-01~")
        and f"~EUR~Commissions_{APRIL}~" in record
    )


def test_status_on_new_warehouse_writes_nothing(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["status", "--warehouse", str(tmp_path)])
    assert "Pending approvals" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_rejects_unknown_setting(tmp_path, capsys):
    (tmp_path / "site.toml").write_text('curency = "EUR"')
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "lob_mapping",
                "--source",
                "in",
                "--warehouse",
                "out",
                "--settings",
                str(tmp_path / "site.toml"),
            ]
        )
    assert "curency" in capsys.readouterr().err


def test_settings_reject_naive_run_time_and_string_periods():
    with pytest.raises(ValueError, match="time zone"):
        Settings(run_time=datetime(2026, 5, 20))
    with pytest.raises(TypeError, match="tuple"):
        Settings(periods=APRIL)
