"""Working-day calendar lookups and run start times."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.times import (
    to_local_date,
    local_time_to_timestamp,
    is_before_local_time,
    seconds_between,
)
from dealertally.operators.joins import lookup_join
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.inbox import read_approval_emails
from dealertally.sources.scratch import truncate_lineage

OFFICE_TIMEZONE = "Europe/London"
CUT_OFF = time(13, 30)
DAY_START = time(0, 1)


def _build_working_day_index(working_days: DataFrame, name: str) -> DataFrame:
    """Return the calendar position of each date from the day before the first working day through the last.

    The distinct dates are sorted in a single array, which holds only a few hundred values per calendar year.
    """
    sorted_days = working_days.agg(
        F.sort_array(F.collect_set("calendar_date")).alias("days")
    )
    lower_bound = F.date_sub(F.array_min("days"), 1)
    spans = F.arrays_zip(
        F.array_prepend("days", lower_bound).alias("start"),
        F.col("days").alias("next_working_day"),
    )
    start = F.col("span.start")
    next_working_day = F.col("span.next_working_day")
    return (
        sorted_days.select(F.posexplode(spans).alias("working_days", "span"))
        .withColumn(
            "_day",
            F.explode(
                F.sequence(start, F.coalesce(F.date_sub(next_working_day, 1), start))
            ),
        )
        .withColumn("last_working_day", F.when(F.col("working_days") > 0, start))
        .select(
            "_day",
            F.struct("working_days", "last_working_day", next_working_day).alias(name),
        )
    )


def with_calendar_position(
    rows: DataFrame, calendar: DataFrame, day: Column, name: str
) -> DataFrame:
    """Add a struct with the working-day position of ``day``, even if that date is missing from the calendar.

    The struct holds the number of ``working_days`` up to and including the date, the ``last_working_day`` on or
    before it and the ``next_working_day`` after it. A date is a working day if any row has ``holidayflag = 'N'``.
    """
    working_days = calendar.where(F.col("holidayflag") == "N")
    lower_bound = working_days.select(F.date_sub(F.min("calendar_date"), 1)).scalar()
    upper_bound = working_days.select(F.max("calendar_date")).scalar()
    clamped = rows.withColumn(
        "_day",
        F.when(day.isNotNull(), F.least(F.greatest(day, lower_bound), upper_bound)),
    )
    # Materialize the index first so Spark uses its actual size to decide whether to broadcast it.
    return lookup_join(
        clamped, truncate_lineage(_build_working_day_index(working_days, name)), "_day"
    ).drop("_day")


def compute_start_times(arrivals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Schedule each file immediately if it lands before a working day's cut-off, otherwise on the next working day."""
    dated_arrivals = arrivals.withColumn(
        "local_date", to_local_date("landed_ts", OFFICE_TIMEZONE)
    )
    starts_immediately = (
        F.col("today.last_working_day") == F.col("local_date")
    ) & is_before_local_time("landed_ts", CUT_OFF, OFFICE_TIMEZONE)
    deferred_start = local_time_to_timestamp(
        F.col("today.next_working_day"), DAY_START, OFFICE_TIMEZONE
    )
    return (
        with_calendar_position(dated_arrivals, calendar, F.col("local_date"), "today")
        .withColumn(
            "start_ts",
            F.when(starts_immediately, F.col("landed_ts")).otherwise(deferred_start),
        )
        .select("source_file", "landed_ts", "local_date", "start_ts")
        .withColumn("wait_seconds", seconds_between("landed_ts", "start_ts"))
    )


def next_working_time(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest run start time for each incoming approval; null if the calendar has no later working day."""
    run = Run.open(spark, source_dir, settings)
    return compute_start_times(
        read_approval_emails(run), run.exports["holiday_calendar"]
    )
