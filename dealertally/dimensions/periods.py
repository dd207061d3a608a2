"""Start and end dates of pay periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.operators.joins import lookup_join
from dealertally.operators.versions import latest_version


def get_latest_periods(pay_periods: DataFrame) -> DataFrame:
    """Return the latest record for each period label, including soft-deleted periods."""
    return latest_version(pay_periods, ["name"], ["removedate", "periodseq"])


def get_period_dates(pay_periods: DataFrame) -> DataFrame:
    """Return the inclusive start and end dates of each period. The source ``enddate`` is exclusive."""
    return pay_periods.select(
        F.col("name").alias("period"),
        F.col("startdate").alias("period_start_date"),
        F.date_sub("enddate", 1).alias("period_end_date"),
    )


def with_period_dates(
    rows: DataFrame, pay_periods: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the period start and end dates to each row. ``how="inner"`` drops rows with an unknown period."""
    return lookup_join(
        rows, get_period_dates(get_latest_periods(pay_periods)), "period", how
    )
