"""What an approval's subject says: ``<marker> 06/05/2026 April 2026 M 0005``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.approvals.mails import read_emails
from dealertally.functions.periods import MID_MONTHLY, MONTHLY, with_period_parts
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings

DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "yyyy/MM/dd", "dd/MM/yyyy")

_REPLY_PATTERN = r"(?i)^ *(re|fwd?)\s*:"


def latest_approval_order() -> list[Column]:
    """Return the sort order for approval precedence: latest first, null timestamps last."""
    return [
        F.desc_nulls_last(column)
        for column in ("mail_received_time", "source_file", "landed_ts")
    ]


def parse_subjects(emails: DataFrame, marker: str) -> DataFrame:
    """Drop replies and forwards, and add ``file_date``, ``period``, ``file_sequence`` and ``run_period``.

    Rows whose subject does not match the expected format are kept, with an empty period and sequence.
    """
    prefix_pattern = rf"(?is){re.escape(marker)}\s++"
    date_text = F.regexp_extract(
        "mail_subject", rf"{prefix_pattern}([\d/-]{{10}})(?!\d)", 1
    )
    subject_pattern = rf"{prefix_pattern}[\d/-]++\s++(.*\S)\s++(\d++)\s*+\z"
    period = F.col("period")
    return (
        emails.where(~F.col("mail_subject").rlike(_REPLY_PATTERN))
        .withColumns(
            {
                "file_date": F.coalesce(
                    *[
                        F.try_to_date(date_text, date_format)
                        for date_format in DATE_FORMATS
                    ]
                ),
                "period": F.regexp_extract("mail_subject", subject_pattern, 1),
                "file_sequence": F.regexp_extract("mail_subject", subject_pattern, 2),
            }
        )
        .withColumn(
            "run_period",
            F.when(period.ilike("%m"), MONTHLY).when(period != "", MID_MONTHLY),
        )
    )


def approvals(run: Run) -> DataFrame:
    """Return the run's emails with parsed subjects, excluding corrupt files, replies and forwards."""
    return parse_subjects(read_emails(run), run.settings.approval_subject)


def filter_valid_periods(subjects: DataFrame) -> DataFrame:
    """Keep approvals with a valid period label, add its components and normalize ``period``."""
    valid_subjects = with_period_parts(subjects, "period").where(
        F.col("kind").isNotNull()
    )
    return valid_subjects.drop("period").withColumnRenamed("period_name", "period")


def approval_subjects(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the date, period and sequence number from each email subject, excluding replies and forwards."""
    return approvals(Run.open(spark, source_dir, settings)).select(
        "source_file",
        "landed_ts",
        "mail_received_time",
        "mail_subject",
        "file_date",
        "period",
        "file_sequence",
        "run_period",
    )
