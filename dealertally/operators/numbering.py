"""Per-group row numbers and totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.operators.joins import conditional_lookup_join
from dealertally.sources.scratch import truncate_lineage

# Maximum number of rows of one group to sort in a single task.
MAX_WINDOW_ROWS = 1_000_000


def with_row_number_and_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    number: str,
    totals: Mapping[str, Column],
    max_group_size: int,
) -> DataFrame:
    """Add a 1-based row ``number`` within each group, sorted by ``order_by``, and the group sums of ``totals``.

    ``max_group_size`` is an upper bound on the rows per group. Up to ``MAX_WINDOW_ROWS``, a single window is
    used. Above that, the rows are evenly range-partitioned and each partition is numbered independently,
    so only the per-partition counts and sums are combined in one task.
    """
    group_window = Window.partitionBy(*keys)
    if max_group_size <= MAX_WINDOW_ROWS:
        sums = {name: F.sum(value).over(group_window) for name, value in totals.items()}
        return df.withColumn(
            number, F.row_number().over(group_window.orderBy(*order_by))
        ).withColumns(sums)

    # Range boundaries are sampled, so materialize the partitions before the rows are read twice.
    partitioned = truncate_lineage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_stats = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_rows"),
            *[F.sum(value).alias(name) for name, value in totals.items()],
        )
        .withColumn(
            "_before", F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
        )
        .withColumns({name: F.sum(name).over(group_window) for name in totals})
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        conditional_lookup_join(
            partitioned, partition_stats, [*keys, "_slice"], nulls_equal=True
        )
        .withColumn(number, (F.col("_before") + local_row_number).cast("int"))
        .select(*df.columns, number, *totals)
    )


def estimate_cardinality(df: DataFrame, column: str) -> int:
    """Return the approximate distinct count of a column, which bounds the size of any group where it is unique."""
    return df.agg(F.approx_count_distinct(column)).first()[0]
