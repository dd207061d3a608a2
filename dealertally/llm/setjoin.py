"""Building blocks for an exact Jaccard join on token sets, shared by line and document deduplication.

With tokens sorted in a global order, rarest first, two similar sets must share a token in their prefixes
(Xiao et al., Efficient Similarity Joins for Near Duplicate Detection, 2008). A posting represents one
prefix token: ``token``, its ``position``, and the ``node``, ``size`` and ``bitmap`` of its set. Postings
are joined on ``token``, filters prune pairs that provably cannot match, and the remaining candidates are
verified against the texts. The filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.llm.batches import (
    Tokens,
    to_list_array,
    deduplicate_tokens,
    exact_shingles,
    reduce_segments,
    mix_hash_bits,
    split_batches,
)
from dealertally.operators.joins import lookup_join

BITMAP_WORDS = 8

Numbers = TypeVar("Numbers", Column, np.ndarray)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that rounding never drops pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold lies above 0 and is at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def compute_set_digests(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute an order-independent 128-bit digest of each set's token ``hashes``."""
    sums = np.column_stack(
        [
            reduce_segments(np.add, values, sizes)
            for values in (hashes, mix_hash_bits(hashes))
        ]
    )
    return pa.Array.from_buffers(
        pa.binary(16), len(sizes), [None, pa.py_buffer(sums)]
    ).cast(pa.binary())


def build_bitmaps(
    row_indices: np.ndarray, hashes: np.ndarray, num_words: np.ndarray
) -> pa.ListArray:
    """Build a bitmap per set in which each token flips one bit (Sandes et al., Bitmap Filter, 2020).

    ``num_words`` gives each bitmap's length in 64-bit words. Word k covers the tokens in hash bucket k and
    word 0 covers all buckets, so bitmaps of different lengths can be compared.
    """
    bitmaps = np.zeros(len(num_words) * BITMAP_WORDS, np.uint64)
    word_indices = (
        row_indices * BITMAP_WORDS + (hashes >> 40).astype(np.int64) % BITMAP_WORDS
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (hashes >> 58))
    bitmaps = bitmaps.reshape(-1, BITMAP_WORDS)
    bitmaps[:, 0] = np.bitwise_xor.reduce(bitmaps, axis=1)
    return to_list_array(
        bitmaps[np.arange(BITMAP_WORDS) < num_words[:, None]].view(np.int64), num_words
    )


def with_other_prefix(postings: DataFrame) -> DataFrame:
    """Prefix every column except the join key ``token`` with ``other_``, for use in a self-join."""
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "token"}
    )


def meets_overlap_threshold(
    twice_overlap: Numbers, total_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether two sets with the given overlap and combined size meet the Jaccard threshold."""
    return twice_overlap * (
        threshold.denominator + threshold.numerator
    ) >= total_size * (2 * threshold.numerator)


def may_match(threshold: Fraction) -> Column:
    """Build a predicate applying the length, positional and bitmap filters to postings joined on ``token``."""
    size = F.col("size")
    other_size = F.col("other_size")
    total_size = size + other_size
    # Upper bound on the overlap. Valid at a pair's first common token, since no earlier tokens overlap.
    max_overlap = F.least(
        size - F.col("position"), other_size - F.col("other_position")
    )
    xor_words = [
        F.get("bitmap", index).bitwiseXOR(F.get("other_bitmap", index))
        for index in range(BITMAP_WORDS)
    ]
    xor_words = [F.coalesce(word, F.lit(0)) for word in xor_words]
    hamming_distance = sum(
        F.bit_count(word)
        for word in [
            reduce(lambda acc, x: acc.bitwiseXOR(x), xor_words),
            *xor_words[1:],
        ]
    )
    # The first word gives a looser bound than the full bitmap, but prunes most pairs at a much lower cost.
    bounds = (
        2 * F.least(size, other_size),
        2 * max_overlap,
        total_size - F.bit_count(xor_words[0]),
        total_size - hamming_distance,
    )
    length_ok, position_ok, first_word_ok, bitmap_ok = (
        meets_overlap_threshold(bound, total_size, threshold) for bound in bounds
    )
    return length_ok & position_ok & first_word_ok & bitmap_ok


def turn(probe_count: Column, initial_sample_size: int, growth_factor: int) -> Column:
    """Return the zero-based pass in which a posting becomes a candidate for the probes on its token.

    The first pass samples a fraction ``initial_sample_size / probe_count`` of the postings, and the sample
    grows by ``growth_factor`` on each later pass. Sets stop probing once matched, which avoids generating all
    pairs within a large group of similar sets.
    """
    rank = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * probe_count
    return F.ceil(
        F.log(float(growth_factor), F.greatest(rank / initial_sample_size, F.lit(1)))
    )


def verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Deduplicate (``node``, ``other_node``) pairs and add ``similar``, using exact Jaccard on the full texts."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", "other_text"):
            num_pairs = batch.num_rows
            rows, ids, values = deduplicate_tokens(
                exact_shingles(
                    pa.concat_arrays([batch["text"], batch["other_text"]]), shingle_size
                )
            )
            union_size = np.bincount(
                deduplicate_tokens(Tokens(rows % num_pairs, ids, values)).rows,
                minlength=num_pairs,
            )
            intersection_size = (
                np.bincount(rows % num_pairs, minlength=num_pairs) - union_size
            )
            is_similar = (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            )
            yield batch.select(["node", "other_node"]).append_column(
                "similar", pa.array(is_similar)
            )

    pairs = pairs.select("node", "other_node").distinct()
    texts = texts.select("node", "text")
    text_pairs = lookup_join(
        lookup_join(pairs, texts, "node", "inner"),
        with_other_prefix(texts),
        "other_node",
        "inner",
    )
    return text_pairs.mapInArrow(
        verify_batches, pairs.withColumn("similar", F.lit(True)).schema
    )
