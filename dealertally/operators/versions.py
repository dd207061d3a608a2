"""Select row versions from slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel removal date for rows that have not been removed.
END_OF_TIME = datetime(2200, 1, 1, tzinfo=UTC)


def is_live() -> Column:
    return F.col("removedate") == F.lit(END_OF_TIME)


def is_current_as_of(timestamp: datetime) -> Column:
    return (F.col("createdate") <= F.lit(timestamp)) & (
        F.col("removedate") > F.lit(timestamp)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key. Spark keeps only each task's top row per key before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_version(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``newest_by`` values for each key, whether or not it is still live."""
    return first_per_key(
        rows, keys, [F.desc_nulls_last(column) for column in newest_by]
    )
