"""Command line: list the jobs, run one, follow a stream, or see what is pending."""

from __future__ import annotations

import argparse
import sys
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from dealertally.functions.periods import is_period_label
from dealertally.jobs import JOBS
from dealertally.plans.status import ledger_status
from dealertally.run import Run
from dealertally.session import build_session
from dealertally.settings import Settings
from dealertally.sources.scratch import Lifetime
from dealertally.sources.warehouse import Warehouse
from dealertally.streaming.live_table import stream_exports
from dealertally.streaming.monitors import LIVE_TABLES


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder of the exports")
    common.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables, ledgers and outbound files",
    )
    common.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="ISO date or time of the run, UTC unless stated; default now",
    )
    common.add_argument(
        "--settings", type=Path, help="TOML file with further fields of Settings"
    )
    common.add_argument(
        "--output",
        help="new folder for the result as Parquet; default is to show its first rows",
    )

    parser = argparse.ArgumentParser(prog="dealertally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="say what each job does")
    status = commands.add_parser(
        "status", help="show pending triggers and approvals, and the payment runs"
    )
    status.add_argument("--warehouse", required=True, help="folder of the ledgers")
    run = commands.add_parser("run", parents=[common], help="run a batch job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--period",
        action="append",
        dest="periods",
        help="a label to rebuild; default all",
    )
    follow = commands.add_parser(
        "follow", parents=[common], help="keep a live table up to date"
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--every", help='interval such as "5 minutes"; default is to catch up and stop'
    )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    """Build the settings, with command-line arguments overriding the settings file."""
    values = {"run_time": datetime.now(UTC)}
    if args.settings:
        values |= tomllib.loads(args.settings.read_text(encoding="utf-8"))
    overrides = {
        name: getattr(args, name, None) for name in ("run_time", "warehouse", "periods")
    }
    values |= {name: value for name, value in overrides.items() if value}
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return

    if args.command == "status":
        run = Run.on_warehouse(Warehouse(build_session(), args.warehouse))
        for heading, df in ledger_status(run).items():
            print(heading)
            df.show(truncate=False)
        return

    try:
        settings = _settings(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"bad settings: {error}")

    for period in settings.periods or ():
        if not is_period_label(period):
            print(
                f"warning: {period!r} is spelled neither like 'April 2026 M' nor like 'APR26D'",
                file=sys.stderr,
            )

    spark = build_session()
    with Lifetime(spark):
        if args.command == "follow":
            run, table = Run.open(spark, args.source, settings), LIVE_TABLES[args.table]
            table.start(
                run, stream_exports(spark, args.source), args.every
            ).awaitTermination()
            result = table.read(run.warehouse)
        else:
            result = JOBS[args.job](spark, args.source, settings)

        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)
