"""Turnaround time from a period's calculation to its approval by finance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealertally.approvals.subjects import approvals, filter_valid_periods
from dealertally.control.working_days import OFFICE_TIMEZONE, with_calendar_position
from dealertally.functions.money import or_zero
from dealertally.functions.times import to_local_date, seconds_between
from dealertally.operators.joins import conditional_lookup_join
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings


def _get_calculation_intervals(triggers: DataFrame) -> DataFrame:
    """Return each calculation of a period with the time at which the next one superseded it."""
    period_window = Window.partitionBy("period").orderBy("run_timestamp")
    return (
        triggers.where(F.col("run_timestamp").isNotNull())
        .groupBy(F.trim("period_name").alias("period"), "run_timestamp")
        .agg(F.max("run_id").alias("run_id"))
        .withColumn("superseded", F.lead("run_timestamp").over(period_window))
    )


def approval_turnaround(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the seconds and working days from a period's latest preceding calculation to each approval email."""
    run = Run.open(spark, source_dir, settings)
    calendar = run.exports["holiday_calendar"]
    received_at = F.col("mail_received_time")
    triggered_at = F.col("run_timestamp")
    superseded_at = F.col("superseded")
    approvals_with_runs = conditional_lookup_join(
        filter_valid_periods(approvals(run)).where(received_at.isNotNull()),
        _get_calculation_intervals(run.exports["run_triggers"]),
        ["period"],
        where=(triggered_at <= received_at)
        & (superseded_at.isNull() | (received_at < superseded_at)),
    )
    working_days = or_zero(
        F.col("mail_day.working_days") - F.col("trigger_day.working_days")
    )
    return (
        approvals_with_runs.transform(
            with_calendar_position,
            calendar,
            to_local_date(triggered_at, OFFICE_TIMEZONE),
            "trigger_day",
        )
        .transform(
            with_calendar_position,
            calendar,
            to_local_date(received_at, OFFICE_TIMEZONE),
            "mail_day",
        )
        .select(
            "source_file",
            "landed_ts",
            "period",
            received_at,
            "run_id",
            triggered_at,
            seconds_between(triggered_at, received_at).alias("elapsed_seconds"),
            F.when(triggered_at.isNotNull(), working_days).alias("working_days"),
        )
    )
