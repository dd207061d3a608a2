"""Bloom-style prefiltering that selects a few candidate rows from a wide table without shuffling the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast bitmap. The false positive rate rises as more bits are set.
SIEVE_WORDS = 2**19


def hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the 64-bit ``hash`` of each row's key."""
    return rows.select(F.xxhash64(*keys).alias("hash"))


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes shared by multiple rows, covering every duplicate key plus any hash collisions."""
    return (
        hash_keys(rows, keys).groupBy("hash").count().where("count > 1").select("hash")
    )


def sift(
    rows: DataFrame, keys: Sequence[str], wanted: DataFrame, also: Column | None = None
) -> DataFrame:
    """Return all rows whose key hash is in ``wanted`` or that satisfy ``also``, plus possible false positives.

    The hashes are broadcast as a bitmap of bounded size, so callers must follow up with an exact check.
    """

    def get_word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(SIEVE_WORDS))

    def get_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
        )

    bitmap = wanted.groupBy(get_word_index(F.col("hash")).alias("_word")).agg(
        F.bit_or(get_mask(F.col("hash"))).alias("_bits")
    )
    key_hash = F.xxhash64(*keys)
    is_set = F.col("_bits").bitwiseAND(get_mask(key_hash)) != 0
    joined = rows.join(
        F.broadcast(bitmap), get_word_index(key_hash) == F.col("_word"), "left"
    )
    return joined.where(is_set if also is None else is_set | also).select(*rows.columns)
