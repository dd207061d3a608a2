"""Monthly close: process a calculation trigger and write reports, dealer files and dashboards."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.control.triggers import TriggerLedger
from dealertally.dashboards.publish import copy_dimensions, dashboards_of
from dealertally.dimensions.mapping import get_credit_mapping, publish_mapping
from dealertally.functions.money import TOTAL
from dealertally.functions.periods import MONTHLY
from dealertally.invoicing.lines import (
    LINE_REPORTS,
    MID_MONTHLY_INVOICE,
    MONTHLY_INVOICE,
)
from dealertally.plans.refresh import REFRESHED_REPORTS, control_totals
from dealertally.reports.commission import (
    COMMISSION_REPORTS,
    commission_rows,
    through_year_to_date,
)
from dealertally.reports.details import DEALER_DETAILS, DETAILS_REPORT
from dealertally.reports.economics import ECONOMICS_REPORT
from dealertally.reports.extracts import PAYG_EXTRACT, PAYM_EXTRACT, deliver_extracts
from dealertally.reports.report import ReportBuilder, Report
from dealertally.reports.statement import (
    DEALER_STATEMENT,
    STATEMENT_REPORT,
    statement_rows,
)
from dealertally.reports.summary import SUMMARY_REPORT
from dealertally.run import Run
from dealertally.session import run_concurrently
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.scratch import Lifetime
from dealertally.sources.staging import on_current_tables
from dealertally.sources.warehouse import Table

CLOSE_LOG = Table(
    "control/close_log",
    f"report string, run_id bigint, period string, row_count bigint, amount {TOTAL}",
    "run_id",
)

_EXTRACTS = (PAYM_EXTRACT, PAYG_EXTRACT)
_BUILT_FROM_DETAILS = (SUMMARY_REPORT, ECONOMICS_REPORT)
_BUILT_FROM_EXPORTS = (
    *[report for report in REFRESHED_REPORTS if report not in _BUILT_FROM_DETAILS],
    LINE_REPORTS[MONTHLY_INVOICE],
)
CLOSE_REPORTS = (
    DETAILS_REPORT,
    STATEMENT_REPORT,
    *[extract.report for extract in _EXTRACTS],
    *COMMISSION_REPORTS.values(),
    *_BUILT_FROM_DETAILS,
    *_BUILT_FROM_EXPORTS,
)


def _with_extra_periods(run: Run, periods: Iterable[str | None]) -> Run:
    return run.for_periods(dict.fromkeys([*run.settings.periods, *periods]))


def _find_stale_dashboard_periods(run: Run, report: Report) -> list[str | None]:
    """Return the periods on a report's dashboards that were never built or whose sources have changed."""
    return [
        period
        for dashboard in dashboards_of(run, report)[:1]
        for period in report.outdated(dashboard.shown(run))
    ]


def _refresh_and_publish(
    run: Run, report: Report, build: ReportBuilder | None = None
) -> None:
    """Overwrite the run's period and any stale periods in one pass, then publish the report's dashboards."""
    report.refresh(
        _with_extra_periods(run, _find_stale_dashboard_periods(run, report)),
        run.settings.periods,
        build,
    )
    run_concurrently(
        run.spark,
        [partial(dashboard.publish, run) for dashboard in dashboards_of(run, report)],
    )


def _publish_dashboards(run: Run, report: Report) -> None:
    for dashboard in dashboards_of(run, report):
        dashboard.refresh_report(run)
        dashboard.publish(run)


def _export_statement(run: Run, request_id: str) -> None:
    statement_df = run.stored(DEALER_STATEMENT)
    sender = run.settings.sender
    run_concurrently(
        run.spark,
        [
            partial(run.store, ext.table, ext.rows(statement_df, sender))
            for ext in _EXTRACTS
        ],
    )
    deliver_extracts(run, _EXTRACTS, request_id)


def _summarise_year(run: Run, service: str) -> None:
    def build_from_statement(scoped_run: Run) -> DataFrame:
        return commission_rows(scoped_run, scoped_run.stored(DEALER_STATEMENT), service)

    COMMISSION_REPORTS[service].refresh(
        through_year_to_date(run), run.settings.periods, build_from_statement
    )
    _publish_dashboards(run, COMMISSION_REPORTS[service])


def _store_dealer_reports(run: Run, request_id: str) -> None:
    """Join credits and sales once into the details table, then build the other dealer reports from it."""
    # Commission summaries are year-to-date, so stale statements since January must be refreshed too.
    statement_run = _with_extra_periods(
        run, STATEMENT_REPORT.outdated(through_year_to_date(run))
    )
    stale_periods = [
        period
        for report in _BUILT_FROM_DETAILS
        for period in _find_stale_dashboard_periods(run, report)
    ]
    DETAILS_REPORT.refresh(
        _with_extra_periods(statement_run, stale_periods), run.settings.periods
    )

    def make_builder(build: Callable[[Run, DataFrame], DataFrame]) -> ReportBuilder:
        return lambda scoped_run: build(scoped_run, scoped_run.stored(DEALER_DETAILS))

    def store_statement() -> None:
        STATEMENT_REPORT.refresh(
            statement_run, run.settings.periods, make_builder(statement_rows)
        )
        summary_tasks = [
            partial(_summarise_year, run, service) for service in COMMISSION_REPORTS
        ]
        run_concurrently(
            run.spark, [partial(_export_statement, run, request_id), *summary_tasks]
        )

    tasks = [
        partial(_refresh_and_publish, run, report, make_builder(report.build))
        for report in _BUILT_FROM_DETAILS
    ]
    run_concurrently(run.spark, [store_statement, *tasks])


def store_reports(run: Run, request_id: str) -> None:
    """Refresh the mapping, overwrite the run's period in every report, and write dealer files and dashboards."""
    run_concurrently(
        run.spark,
        [
            partial(_store_dealer_reports, run, request_id),
            *[
                partial(_refresh_and_publish, run, report)
                for report in _BUILT_FROM_EXPORTS
            ],
            partial(_publish_dashboards, run, LINE_REPORTS[MID_MONTHLY_INVOICE]),
            partial(
                publish_mapping,
                run.warehouse,
                get_credit_mapping(run.exports),
                run.settings.run_date,
            ),
            partial(copy_dimensions, run),
        ],
    )


def monthly_close_run(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Close the month of the oldest pending trigger and return the control totals of its reports.

    The trigger is completed last and all earlier steps are idempotent, so an interrupted close can be
    rerun at any time and reuses the run time of its first attempt. A new ledger treats triggers from
    earlier months as already completed. Dealer reports and exceptions include only registered events,
    and the invoice lines of paid periods are left unchanged.
    """
    run = Run.open(spark, source_dir, settings)
    ledger = TriggerLedger(run, MONTHLY)
    month_start = datetime.combine(settings.run_date.replace(day=1), time(), UTC)
    ledger.take_in(run.exports["run_triggers"], history_before=month_start)
    trigger_df = ledger.start_next()
    trigger = trigger_df.first()
    if trigger is None:
        return CLOSE_LOG.empty(spark).withColumn("status", F.lit(None).cast("string"))

    run = run.with_settings(
        run_time=datetime.fromisoformat(trigger.started), registered_events_only=True
    )
    run = run.for_periods([trigger.period_name])
    run_id = str(trigger.run_id)
    with Lifetime(spark):
        store_reports(on_current_tables(run), request_id=run_id)
    totals_df = control_totals(run, CLOSE_REPORTS).withColumn(
        "run_id", F.lit(trigger.run_id)
    )
    run.warehouse.replace_partitions(CLOSE_LOG, totals_df, [run_id])

    status_df = (
        TriggerLedger(run, MONTHLY)
        .complete(trigger_df)
        .select("run_id", "status")
        .distinct()
    )
    return (
        run.warehouse.read(CLOSE_LOG, [run_id])
        .join(status_df, "run_id")
        .select(*CLOSE_LOG.schema.names, "status")
    )
