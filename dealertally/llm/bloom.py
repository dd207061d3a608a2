"""A Bloom filter built from native Spark expressions, for prefiltering a large table at scan time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.sources.scratch import ScratchFolder

# The filter uses one 64-bit word per key. This cap bounds the size of the bitmap sent to tasks.
MAX_WORDS = 2**22
_BITS_PER_KEY = 6
_WORDS_PER_ROW = 1024


def _place(key: Column, words: int) -> tuple[Column, Column]:
    """Map a 64-bit hash to a word index and a bitmask within that word."""
    bit_positions = (
        F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    single_bits = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    return F.pmod(F.shiftright(key, 6 * _BITS_PER_KEY), F.lit(words)).cast("int"), mask


def bloom_might_contain(key: Column, keys: DataFrame, scratch: ScratchFolder) -> Column:
    """Return a predicate that tests whether the hash ``key`` is in the single-column DataFrame ``keys``.

    Occasional false positives are possible. The predicate is only valid while ``scratch`` is open.
    """
    key_column = F.col(keys.columns[0])
    n_words = min(
        max(keys.agg(F.approx_count_distinct(key_column)).first()[0], 1), MAX_WORDS
    )
    empty_bitmap = keys.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    bitmap = (
        empty_bitmap.union(keys.select(*_place(key_column, n_words)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word div {_WORDS_PER_ROW} AS row"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
        .agg(
            F.expr("flatten(sort_array(collect_list(struct(row, bits))).bits) AS bits")
        )
    )
    word_index, mask = _place(key, n_words)
    return F.get(scratch.keep(bitmap).scalar(), word_index).bitwiseAND(mask) == mask
