"""A calendar of the period labels in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealertally.approvals.subjects import approvals
from dealertally.functions.periods import with_period_parts
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings


def period_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distinct period label in deposits, pay periods and approvals, with its kind, month and file codes."""
    run = Run.open(spark, source_dir, settings)
    labels = (
        run.exports["deposits"]
        .select("period")
        .union(run.exports["pay_periods"].select("name"))
        .union(approvals(run).select("period"))
        .toDF("label")
        .dropna()
        .distinct()
    )
    return with_period_parts(labels, "label").select(
        "label",
        "kind",
        "period_name",
        "month_start",
        "month_code",
        "month_number",
        "week",
    )
