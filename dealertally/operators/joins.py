"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate ratio of in-memory size to compressed columnar file size.
_SIZE_EXPANSION_FACTOR = 8
_NO_PARTITION_LIMIT = 2**31 - 1
# The size that Spark assumes for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Limits for a single task: this many rows of one key, or an input of this size regardless of key distribution.
MAX_ROWS_PER_KEY = 1_000_000
MAX_TASK_BYTES = 128 * 2**20


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def input_bytes(rows: DataFrame) -> float:
    """Return the total input size of ``rows``, or infinity if it is not backed by files of known size.

    Uses the statistics that Spark computed when listing the inputs, so no further file access is needed.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = [leaves.apply(i) for i in range(leaves.size())]
    if not any(source.nodeName() == "LogicalRelation" for source in inputs):
        return math.inf
    size = sum(source.stats().sizeInBytes() for source in inputs)
    return size if size < _UNKNOWN_BYTES else math.inf


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the input files of ``table``, once in memory, would fit the session's broadcast threshold."""
    return (
        input_bytes(table)
        <= _broadcast_limit(table.sparkSession) / _SIZE_EXPANSION_FACTOR
    )


def _force_shuffle(df: DataFrame) -> DataFrame:
    """Prevent a join from reusing the partitioning of ``df`` from an upstream aggregation, window or join.

    Adaptive query execution (AQE) splits a skewed key only if the join itself shuffles both sides. This
    ``coalesce`` moves no rows; it only hides their partitioning from the planner.
    """
    return df.coalesce(_NO_PARTITION_LIMIT)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table that has few rows per key.

    The table is broadcast only if its measured size allows. Otherwise both sides are shuffled and
    adaptive query execution splits the skewed partitions.
    """
    lookup_df = F.broadcast(table) if fits_broadcast(table) else _force_shuffle(table)
    return rows.join(lookup_df, on if isinstance(on, (str, Column)) else list(on), how)


def conditional_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a ``lookup_join`` on same-named join keys, optionally with an extra condition or null-safe equality."""
    aliases = {key: f"_their_{key}" for key in keys}
    operator = "<=>" if nulls_equal else "="
    on = F.expr(
        " AND ".join(f"`{key}` {operator} `{alias}`" for key, alias in aliases.items())
    )
    joined = lookup_join(
        rows,
        table.withColumnsRenamed(aliases),
        on if where is None else on & where,
        how,
    )
    return joined.drop(*aliases.values())


def skew_safe_left_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two large tables, either of which may have a skewed key.

    Adaptive query execution (AQE) never splits the right side of a left join. If that side is skewed,
    the result is built as the union of an inner join, which AQE can split on both sides, and an anti join.
    """
    key_counts = right_df.groupBy(*keys).count()
    if (
        input_bytes(right_df) <= MAX_TASK_BYTES
        or key_counts.where(F.col("count") > MAX_ROWS_PER_KEY).isEmpty()
    ):
        return rows.join(right_df, list(keys), "left")
    unmatched_df = lookup_join(rows, key_counts, keys, "left_anti")
    return (
        _force_shuffle(rows)
        .join(right_df, list(keys))
        .unionByName(unmatched_df, allowMissingColumns=True)
    )
