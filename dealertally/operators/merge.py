"""MERGE operations (insert, upsert, update) as DataFrame transformations. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.operators.joins import conditional_lookup_join


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``others``."""
    return conditional_lookup_join(
        rows, others.select(*keys).distinct(), keys, "left_anti", nulls_equal=True
    )


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the ``source`` rows whose key is not in ``target``, without deduplicating them."""
    return target.unionByName(anti_join(source, target, keys).select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``target`` rows with the ``source`` rows of the same key, and insert rows with new keys."""
    return anti_join(target, source, keys).unionByName(source.select(*target.columns))


def flag_matched(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's key exists in ``others``."""
    flagged_keys = others.select(*keys).distinct().withColumn(flag, F.lit(True))
    return conditional_lookup_join(rows, flagged_keys, keys, nulls_equal=True).fillna(
        {flag: False}
    )


def update_matched(
    target: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Set ``values`` on the rows whose key exists in ``others``."""
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return (
        flag_matched(target, others, keys, "_matched")
        .withColumns(updates)
        .drop("_matched")
    )
