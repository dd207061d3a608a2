"""Profile source tables to detect changed periods and skewed transaction keys."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.sources.schemas import TRANSACTION_KEY

Period = str | None


class SliceProfile(NamedTuple):
    """Row count and sum of 64-bit row hashes for one feed and period.

    Together they form a fingerprint that is sensitive to duplicates but independent of row order.
    """

    feed: str
    period: Period
    rows: int
    checksum: int


def feed_column(df: DataFrame) -> Column:
    return F.col("feed") if "feed" in df.columns else F.lit("ALL")


def profile_slices(df: DataFrame) -> list[SliceProfile]:
    """Profile each feed and period in one scan, shuffling only aggregates. A missing ``period`` defaults to null."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (f"isnull(`{name}`)", f"`{name}`")
    ]
    checksum = F.expr(f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28,0)))")
    period = F.col("period") if "period" in df.columns else F.lit(None)
    profiles_df = df.groupBy(feed_column(df), period.cast("string")).agg(
        F.count("*"), checksum
    )
    return [
        SliceProfile(feed, period, count, int(hash_sum))
        for feed, period, count, hash_sum in profiles_df.collect()
    ]


def fingerprints(profiles: Iterable[SliceProfile]) -> dict[Period, tuple[int, int]]:
    """Return the row count and checksum per period, summed across feeds."""
    totals = {}
    for profile in profiles:
        row_count, checksum = totals.get(profile.period, (0, 0))
        totals[profile.period] = row_count + profile.rows, checksum + profile.checksum
    return totals


def largest_transactions(facts_df: DataFrame) -> dict[Period, int]:
    """Return an upper bound on rows per transaction key for each period. Keys are shuffled as 8-byte hashes."""
    key_counts_df = facts_df.groupBy("period", F.xxhash64(*TRANSACTION_KEY)).count()
    return dict(key_counts_df.groupBy("period").agg(F.max("count")).collect())
