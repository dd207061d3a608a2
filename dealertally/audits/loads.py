"""Change detection between staged fact table snapshots, to identify periods that need a rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.money import sum_or_zero
from dealertally.functions.text import row_digest
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.exports import with_business_names
from dealertally.sources.schemas import FACT_AMOUNTS
from dealertally.sources.staging import StagedTable, stage_exports


def _changes(table: StagedTable, load_time: datetime) -> DataFrame:
    """Diff consecutive snapshots by counting row hashes in one aggregation, without shuffling or joining full rows."""
    earlier_load_times = [time for time in table.load_times() if time < load_time]
    current = table.copy(load_time)
    previous = (
        table.copy(earlier_load_times[-1]) if earlier_load_times else current.limit(0)
    )
    combined = previous.withColumn("is_new", F.lit(False)).unionByName(
        current.withColumn("is_new", F.lit(True))
    )
    count_delta = F.col("now") - F.col("before")
    return (
        with_business_names(
            table.name, combined.withColumn("digest", row_digest(current.columns))
        )
        .groupBy(
            "digest",
            "period",
            "partner_code",
            F.col(FACT_AMOUNTS[table.name]).alias("amount"),
        )
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("now"),
        )
        .groupBy(F.lit(table.name).alias("table_name"), "period")
        .agg(
            F.sum(F.least("before", "now")).alias("unchanged_rows"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added_rows"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed_rows"),
            sum_or_zero(F.col("amount") * count_delta).alias("amount_change"),
            F.count_distinct(F.when(count_delta != 0, F.col("partner_code"))).alias(
                "partners_changed"
            ),
            F.bool_or(count_delta != 0).alias("needs_rerun"),
        )
    )


def compare_loads(
    staged_tables: Sequence[StagedTable], load_time: datetime
) -> DataFrame:
    """Compare the ``load_time`` snapshot with the previous one across all columns, per fact table and period.

    A row that occurs m times in the previous snapshot and n times in the current one counts as min(m, n)
    unchanged rows. If there is no previous snapshot, every row counts as added.
    """
    return reduce(
        DataFrame.unionByName, [_changes(table, load_time) for table in staged_tables]
    )


def load_changes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the fact exports and report which periods changed since the previous load."""
    staged_tables = stage_exports(
        Run.open(spark, source_dir, settings), list(FACT_AMOUNTS)
    )
    return compare_loads(staged_tables, settings.run_time)
