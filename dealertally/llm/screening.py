"""Find the postings of a prefix-filtered join that have a candidate match, without materializing pairs.

A corpus has about ten postings per line, and almost none of them match. Postings are packed for the shuffle
into one row per batch and token bucket, and each bucket is then filtered with vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.llm.batches import to_list_array
from dealertally.llm.setjoin import BITMAP_WORDS, meets_overlap_threshold
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder

POSTINGS_PER_BUCKET = 200_000
# Tokens with more postings than this, and buckets over four times the target size, pass through unfiltered.
CROWDED = 2_000

_POSTING_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("size", "i4"),
        ("position", "i4"),
        ("words", "i4"),
        ("node", "i8"),
        ("bitmap", "u8", BITMAP_WORDS),
    ]
)


def _pack_postings(sets: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    bitmap_lengths = pc.list_value_length(sets["bitmap"]).to_numpy()
    headers = np.zeros(sets.num_rows, _POSTING_DTYPE)
    headers["node"], headers["size"], headers["words"] = (
        sets["node"],
        sets["size"],
        bitmap_lengths,
    )
    headers["bitmap"][np.arange(BITMAP_WORDS) < bitmap_lengths[:, None]] = (
        sets["bitmap"].flatten().to_numpy().view(np.uint64)
    )

    tokens = sets["prefix"].flatten().to_numpy()
    set_indices = pc.list_parent_indices(sets["prefix"]).to_numpy()
    order = np.argsort(tokens % buckets, kind="stable")
    postings = headers.take(set_indices[order])
    postings["token"], postings["position"] = (
        tokens[order],
        order - sets["prefix"].offsets.to_numpy()[set_indices[order]],
    )
    bucket_ids, starts = np.unique(postings["token"] % buckets, return_index=True)
    offsets = (
        np.append(starts, len(postings)).astype(np.int32) * _POSTING_DTYPE.itemsize
    )
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(bucket_ids),
        [None, pa.py_buffer(offsets), pa.py_buffer(postings)],
    )
    return pa.record_batch({"bucket": bucket_ids, "pack": packed})


def _screen_postings(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the postings that may have a match.

    After sorting by token and size, the candidates that pass a posting's length filter immediately follow it.
    """
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    postings = postings.take(np.argsort(keys))
    keys = np.sort(keys)
    sizes = keys & 0xFFFFFFFF
    suffix_lengths = sizes - postings["position"]
    max_sizes = sizes * threshold.denominator // threshold.numerator
    ends = np.searchsorted(
        keys, keys - sizes + np.minimum(max_sizes, 0xFFFFFFFF), side="right"
    )
    counts = np.unique(keys >> 32, return_counts=True)[1]
    is_candidate = np.repeat(counts > CROWDED, counts)

    active, step = np.flatnonzero(~is_candidate), 1
    while len(active := active[active + step < ends[active]]):
        size_sums = sizes[active] + sizes[active + step]
        position_mask = meets_overlap_threshold(
            2 * np.minimum(suffix_lengths[active], suffix_lengths[active + step]),
            size_sums,
            threshold,
        )
        left_indices = active[position_mask]
        size_sums = size_sums[position_mask]
        diff_bits = (
            postings["bitmap"][left_indices] ^ postings["bitmap"][left_indices + step]
        )
        diff_bits *= np.arange(BITMAP_WORDS) < postings["words"][left_indices, None]
        diff_bits[:, 0] = np.bitwise_xor.reduce(diff_bits, axis=1)
        hits = left_indices[
            meets_overlap_threshold(
                size_sums - np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64),
                size_sums,
                threshold,
            )
        ]
        is_candidate[hits] = is_candidate[hits + step] = True
        step += 1
    return postings[is_candidate]


def find_candidate_postings(
    sets: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return a superset of the postings in ``sets`` that may match another posting.

    ``sets`` must have a numeric ``node`` ID and ``size``, ``bitmap`` and ``prefix`` columns.
    """
    num_postings = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0
    buckets = max(
        num_postings // POSTINGS_PER_BUCKET,
        4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    by_bucket = sets.select(F.explode("prefix").alias("token")).groupBy(
        F.pmod("token", F.lit(buckets)).alias("bucket")
    )
    skewed_buckets = scratch.keep(
        by_bucket.count().where(F.col("count") > 4 * POSTINGS_PER_BUCKET)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_postings(batch, buckets) for batch in batches)

    def screen_bucket(packed: pa.Table) -> pa.Table:
        postings = np.frombuffer(b"".join(packed["pack"].to_numpy()), _POSTING_DTYPE)
        if packed["part"].null_count:
            postings = _screen_postings(postings, threshold)
        bitmap = postings["bitmap"][
            np.arange(BITMAP_WORDS) < postings["words"][:, None]
        ].view(np.int64)
        columns = {
            name: postings[name].astype(np.int64)
            for name in ("node", "token", "position", "size")
        }
        return pa.table({**columns, "bitmap": to_list_array(bitmap, postings["words"])})

    packed = sets.select("node", "size", "bitmap", "prefix").mapInArrow(
        pack_batches, "bucket int, pack binary"
    )
    # Salt skewed buckets so each of their packed rows forms its own group.
    salted = lookup_join(packed, skewed_buckets, "bucket").withColumn(
        "part", F.when(F.col("count") > 0, F.xxhash64("pack"))
    )
    schema = "node long, token long, position long, size long, bitmap array<long>"
    return salted.groupBy("bucket", "part").applyInArrow(screen_bucket, schema)
