"""Parse and format period labels: monthly (``April 2026 M``) and mid-monthly (``APR26D``, weeks A to E)."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.functions.text import normalize_code

MONTHLY = "MONTHLY"
MID_MONTHLY = "MID MONTHLY"

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH_ABBREVIATIONS = [name[:3].upper() for name in MONTH_NAMES]
_MONTH_NAME_PATTERN = "|".join(MONTH_NAMES)
_MONTH_ABBREVIATION_PATTERN = "|".join(_MONTH_ABBREVIATIONS)
_MONTHLY_LABEL_PATTERN = f"({_MONTH_NAME_PATTERN}) ([0-9]{{4}}) M"
_MID_MONTHLY_LABEL_PATTERN = f"({_MONTH_ABBREVIATION_PATTERN})[0-9]{{2}}[A-E]"


def is_period_label(text: str) -> bool:
    return bool(
        re.fullmatch(f"{_MONTHLY_LABEL_PATTERN}|{_MID_MONTHLY_LABEL_PATTERN}", text)
    )


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def format_monthly_label(day: date) -> str:
    return f"{MONTH_NAMES[day.month - 1]} {day.year} M"


def parse_monthly_label(label: str | None) -> date | None:
    """Parse a monthly label into the first day of its month. Return ``None`` for any other label."""
    match = re.fullmatch(_MONTHLY_LABEL_PATTERN, label or "")
    return date(int(match[2]), MONTH_NAMES.index(match[1]) + 1, 1) if match else None


def get_previous_month_labels(day: date, count: int) -> list[str]:
    """Return labels for the ``count`` full months before the month of ``day``, oldest first."""
    return [
        format_monthly_label(shift_month(day, offset)) for offset in range(-count, 0)
    ]


def get_year_to_date_labels(day: date) -> list[str]:
    """Return monthly labels from January through the month of ``day``."""
    return [
        format_monthly_label(date(day.year, month, 1))
        for month in range(1, day.month + 1)
    ]


def get_lookback_labels(label: str | None, count: int) -> list[str | None]:
    """Return ``label`` and, if it is monthly, the previous ``count`` labels and all earlier ones in its year."""
    if not (match := re.fullmatch(_MONTHLY_LABEL_PATTERN, label or "")):
        return [label]
    month = MONTH_NAMES.index(match[1])
    end = int(match[2]) * 12 + month
    return [
        f"{MONTH_NAMES[index % 12]} {index // 12:04} M"
        for index in range(end - max(count, month), end + 1)
    ]


def is_monthly(label: Column) -> Column:
    """Check whether the label exactly matches the monthly format, e.g. ``April 2026 M``."""
    return label.rlike(rf"^{_MONTHLY_LABEL_PATTERN}\z")


def is_mid_monthly(label: Column) -> Column:
    """Check whether the label exactly matches the mid-monthly format, e.g. ``APR26D``."""
    return label.rlike(rf"^{_MID_MONTHLY_LABEL_PATTERN}\z")


def month_start(label: Column) -> Column:
    """Return the first day of the month for a monthly or mid-monthly label."""
    month = F.find_in_set(
        F.upper(F.substring(label, 1, 3)), F.lit(",".join(_MONTH_ABBREVIATIONS))
    )
    year = F.lpad(F.regexp_extract(label, r"\d+", 0), 4, "20").try_cast("int")
    return F.when(month > 0, F.make_date(year, month, F.lit(1)))


def month_number(month: Column) -> Column:
    """Format a month for counters and extract files, e.g. ``042026``."""
    return F.date_format(month, "MMyyyy")


def month_code(month: Column) -> Column:
    """Format a month for documents, e.g. ``APR2026``."""
    return F.upper(F.date_format(month, "MMMyyyy"))


def document_code(label: Column) -> Column:
    """Return a label's document code: ``APR2026`` for ``April 2026 M``, ``APR2026D`` for ``APR26D``."""
    week = F.when(is_mid_monthly(label), F.substring(label, -1, 1))
    return F.concat_ws("", month_code(month_start(label)), week)


def with_period_parts(df: DataFrame, label: str) -> DataFrame:
    """Parse a label column leniently, accepting surrounding spaces, any case and the ``APR2026D`` format.

    Adds ``kind``, the canonical ``period_name``, ``month_start``, ``month_code``, ``month_number`` and
    ``week``. All are null if the label is neither monthly nor mid-monthly.
    """
    normalized_label = normalize_code(label)
    kind = F.when(
        normalized_label.rlike(rf"^(?:{_MONTH_NAME_PATTERN.upper()}) \d{{4}} M\z"),
        MONTHLY,
    ).when(
        normalized_label.rlike(
            rf"^(?:{_MONTH_ABBREVIATION_PATTERN})(?:20)?\d\d[A-E]\z"
        ),
        MID_MONTHLY,
    )
    month, week = F.col("month_start"), F.col("week")
    canonical_name = F.when(
        week.isNull(), F.date_format(month, "MMMM yyyy 'M'")
    ).otherwise(F.concat(F.upper(F.date_format(month, "MMMyy")), week))
    return (
        df.withColumn("kind", kind)
        .withColumn(
            "month_start",
            F.when(F.col("kind").isNotNull(), month_start(normalized_label)),
        )
        .withColumn(
            "week",
            F.when(F.col("kind") == MID_MONTHLY, F.substring(normalized_label, -1, 1)),
        )
        .withColumns(
            {
                "period_name": canonical_name,
                "month_code": month_code(month),
                "month_number": month_number(month),
            }
        )
    )
