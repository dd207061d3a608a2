"""Find terms with high document frequency by iteratively refining their byte prefixes.

A term's document frequency is at most that of any of its prefixes. Prefixes are therefore counted level by level,
doubling in width each time, and a prefix below the threshold is pruned along with every term that starts with it
(an iceberg query: Fang et al., Computing Iceberg Queries Efficiently, 1998). A prefix shorter than its level's
width is a complete term.

The texts are scanned once into per-slice partial counts, which are stored serialized and never shuffled. Within
a document, each prefix is attributed to the first term in sort order that has it, so a prefix's document frequency
is a simple sum over its terms. The prefixes that pass a level are broadcast as a size-bounded Bloom filter. False
positives are counted again and pruned at the next level, so the result is exact.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.llm.batches import (
    Tokens,
    to_list_array,
    reduce_segments,
    mix_hash_bits,
    slices,
)
from dealertally.llm.corpus import broadcast
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder

FIRST_PREFIX_BYTES = 4
# A Bloom filter has one 64-bit word per prefix, up to this limit.
MAX_SIEVE_WORDS = 2**22
# Number of rows a task buffers before emitting partial aggregates.
_ROWS_PER_SUM = 2_000_000
# Buffered rows are aggregated in this many hash buckets, since a hash table takes far more memory than its rows.
_PARTIALS_PER_MERGE = 16
# Bytes of text per slice. Smaller slices use less memory, but store common terms more often.
_TALLY_BYTES = 2**21

# Translation table: lowercases ASCII letters, keeps non-ASCII bytes and maps the rest to 0, the term delimiter.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0
    for byte in range(256)
).lower()

# Filters partial count entries. False positives are allowed; false negatives are not.
EntryFilter = Callable[[pa.Table], pa.Table]


def _extract_terms(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts into terms; ``values`` holds the distinct terms in byte order."""
    delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    offsets = np.frombuffer(delimited.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(
        delimited.buffers()[2][: offsets[-1]].to_pybytes().translate(_TERM_BYTES),
        np.uint8,
    )
    in_term = data != 0
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    term_offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(data[in_term])]
    encoded = pc.dictionary_encode(
        pa.Array.from_buffers(pa.binary(), len(term_offsets) - 1, buffers)
    )
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries[::2], offsets))
    )
    return Tokens(
        rows,
        np.argsort(order)[encoded.indices.to_numpy()],
        encoded.dictionary.take(order),
    )


def _count_documents_by_level(
    doc_terms: Tokens, entries: np.ndarray, entry_term_ids: np.ndarray
) -> pa.ListArray:
    """Count each entry's contribution to its prefix's document frequency, per level until its term is complete.

    ``doc_terms`` holds each document's distinct terms in sort order, and ``entries`` maps each one to its entry.
    """
    lengths = pc.binary_length(doc_terms.values).to_numpy()
    num_levels = np.frexp(lengths // FIRST_PREFIX_BYTES)[1][entry_term_ids] + 1
    doc_counts = np.repeat(np.bincount(entries).astype(np.int32), num_levels)
    entry_offsets = np.cumsum(num_levels) - num_levels
    duplicates = np.flatnonzero(doc_terms.rows[1:] == doc_terms.rows[:-1]) + 1
    for level in range(num_levels.max()):
        prefixes = pc.binary_slice(doc_terms.values, 0, FIRST_PREFIX_BYTES << level)
        is_new_prefix = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        prefix_ids = np.append(0, np.cumsum(is_new_prefix))
        duplicates = duplicates[
            prefix_ids[doc_terms.ids[duplicates]]
            == prefix_ids[doc_terms.ids[duplicates - 1]]
        ]
        np.subtract.at(
            doc_counts, entry_offsets[entries[duplicates]] + level, np.int32(1)
        )
    return to_list_array(doc_counts, num_levels)


def _serialize_entries(entries: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, entries.schema, options=options) as writer:
        writer.write_table(entries)
    return pa.array([sink.getvalue().to_pybytes()])


def _deserialize_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of entries per input row, combining the columns of its Arrow IPC payloads."""
    for payloads in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
        ]
        yield pa.table(
            {name: table[name] for table in tables for name in table.column_names}
        )


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's entries, one per language and term, with ``docs`` by level and ``counts`` by ``sources``."""
    # Each word occupies a slot in several arrays, so short words need many times the memory of their text.
    for batch in (
        full_batch[part]
        for full_batch in batches
        for part in slices(full_batch["text"], size=_TALLY_BYTES)
    ):
        rows, ids, unique_terms = _extract_terms(batch["text"])
        if not len(unique_terms):
            continue
        langs, sources = (
            pc.dictionary_encode(batch[name]) for name in ("lang", "source")
        )
        keys, term_freqs = np.unique(rows << 32 | ids, return_counts=True)
        doc_terms = Tokens(keys >> 32, keys & 0xFFFFFFFF, unique_terms)
        entries, entry_keys = pd.factorize(
            langs.indices.to_numpy().astype(np.int64)[doc_terms.rows] << 32
            | doc_terms.ids
        )
        entry_source_keys = entries << 32 | sources.indices.to_numpy()[doc_terms.rows]
        entry_source_keys, counts = np.unique(
            np.repeat(entry_source_keys, term_freqs), return_counts=True
        )
        sources_per_entry = np.bincount(entry_source_keys >> 32)
        terms = {
            "lang": langs.dictionary.take(entry_keys >> 32),
            "term": unique_terms.take(entry_keys & 0xFFFFFFFF),
            "docs": _count_documents_by_level(
                doc_terms, entries, entry_keys & 0xFFFFFFFF
            ),
        }
        usage = {
            "sources": to_list_array(
                sources.dictionary.take(entry_source_keys & 0xFFFFFFFF),
                sources_per_entry,
            ),
            "counts": to_list_array(counts, sources_per_entry),
        }
        yield pa.record_batch(
            {
                "terms": _serialize_entries(pa.table(terms)),
                "usage": _serialize_entries(pa.table(usage)),
            }
        )


def _get_bloom_positions(
    langs: pa.Array, prefixes: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and two-bit mask for each (language, prefix) pair."""
    keys = pc.binary_join_element_wise(langs.cast(pa.binary()), prefixes, b" ")
    offsets = np.frombuffer(keys.buffers()[1], np.int32, len(keys) + 1)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    indexed_bytes = (
        positions << 8 | np.frombuffer(keys.buffers()[2], np.uint8, offsets[-1])
    ).view(np.uint64)
    hashes = mix_hash_bits(
        reduce_segments(np.add, mix_hash_bits(indexed_bytes), np.diff(offsets))
    )
    return ((hashes >> 12) % words).view(np.int64), (
        1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
    ).view(np.int64)


def _build_prefix_filter(
    frequent_prefixes: DataFrame, width: int | None = None
) -> EntryFilter:
    """Build a Bloom filter that tests each term's first ``width`` bytes (by default all) against ``prefix``."""
    words = min(max(frequent_prefixes.count(), 1), MAX_SIEVE_WORDS)

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*_get_bloom_positions(batch["lang"], batch["prefix"], words)],
                ["word", "bits"],
            )

    positions = frequent_prefixes.select("lang", "prefix").mapInArrow(
        hash_prefixes, "word long, bits long"
    )
    word_masks = positions.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(words, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_bitmap = broadcast(frequent_prefixes.sparkSession, bitmap)

    def apply_filter(entries: pa.Table) -> pa.Table:
        entries = entries.filter(
            pc.greater_equal(pc.binary_length(entries["term"]), width or 0)
        )
        langs, terms = (entries[name].combine_chunks() for name in ("lang", "term"))
        word_indices, masks = _get_bloom_positions(
            langs, pc.binary_slice(terms, 0, width) if width else terms, words
        )
        return entries.filter(broadcast_bitmap.value[word_indices] & masks == masks)

    return apply_filter


def _aggregate_partial_counts(
    partial_counts: DataFrame,
    to_rows: Callable[[pa.Table], pa.Table],
    key_schema: str,
    *measures: str,
) -> DataFrame:
    """Apply ``to_rows`` to each slice's entries and sum ``measures`` by key, pre-aggregating within each task.

    ``key_schema`` is a DDL string whose first two columns must be the language and the term or prefix.
    """
    key_cols = [field.split()[0] for field in key_schema.split(",")]

    def assign_buckets(rows: pa.Table) -> np.ndarray:
        return _get_bloom_positions(
            *(rows[name].combine_chunks() for name in key_cols[:2]), _PARTIALS_PER_MERGE
        )[0].astype(np.int8)

    def aggregate_tables(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(tables)
        buckets = np.concatenate([assign_buckets(table) for table in tables])
        for bucket in np.unique(buckets):
            groups = rows.filter(buckets == bucket).group_by(
                key_cols, use_threads=False
            )
            sums = groups.aggregate([(measure, "sum") for measure in measures])
            yield from sums.rename_columns([*key_cols, *measures]).to_batches(2**16)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for entries in _deserialize_entries(batches):
            buffered.append(to_rows(entries))
            if sum(map(len, buffered)) >= _ROWS_PER_SUM:
                yield from aggregate_tables(buffered)
                buffered = []
        yield from aggregate_tables(buffered) if buffered else ()
        # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
        buffered.clear()
        pa.default_memory_pool().release_unused()

    partial_sums = partial_counts.mapInArrow(
        aggregate_partition,
        ", ".join([key_schema, *[f"{measure} long" for measure in measures]]),
    )
    # Rows are already combined map-side, so repartition first to skip Spark's partial aggregation before the shuffle.
    return (
        partial_sums.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )


def _count_prefixes_at_level(
    terms: DataFrame, level: int, entry_filter: EntryFilter
) -> DataFrame:
    """Count the distinct ``docs`` and the ``entries`` per prefix at ``level``, after applying ``entry_filter``."""

    def extract_prefixes(entries: pa.Table) -> pa.Table:
        entries = entry_filter(entries)
        return pa.table(
            {
                "lang": entries["lang"],
                "prefix": pc.binary_slice(
                    entries["term"], 0, FIRST_PREFIX_BYTES << level
                ),
                "docs": pc.list_element(entries["docs"], level),
                "entries": np.ones(len(entries), np.int8),
            }
        )

    return _aggregate_partial_counts(
        terms, extract_prefixes, "lang string, prefix binary", "docs", "entries"
    )


def _filter_entries(terms: DataFrame, entry_filter: EntryFilter) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"terms": _serialize_entries(matched)})
            for matched in map(entry_filter, _deserialize_entries(batches))
            if len(matched)
        )

    return terms.mapInArrow(filter_partition, terms.schema)


def build_partial_term_counts(texts: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Materialize per-slice term counts from ``text``, ``lang`` and ``source``, which must all be non-null."""
    return scratch.keep(
        texts.select("text", "lang", "source").mapInArrow(
            _count_batch_terms, "terms binary, usage binary"
        )
    )


def refine_prefixes(
    partial_counts: DataFrame, min_docs: int, scratch: ScratchFolder
) -> Iterator[DataFrame]:
    """Yield, per level, each ``lang`` and ``prefix`` with ``docs >= min_docs`` and whether it is ``complete``."""
    terms = partial_counts.select("terms")
    entry_filter = lambda entries: entries
    stored_count = None
    for level in itertools.count():
        width = FIRST_PREFIX_BYTES << level
        frequent_prefixes = _count_prefixes_at_level(terms, level, entry_filter).where(
            F.col("docs") >= min_docs
        )
        frequent_prefixes = scratch.keep(
            frequent_prefixes.withColumn("complete", F.length("prefix") < width)
        )
        yield frequent_prefixes.drop("entries")

        incomplete_prefixes = frequent_prefixes.where("NOT complete")
        remaining_count = incomplete_prefixes.agg(F.sum("entries")).first()[0]
        if not remaining_count:
            return
        entry_filter = _build_prefix_filter(incomplete_prefixes, width)
        stored_count = stored_count or remaining_count
        # Once few entries remain, materialize them so that later levels do not rescan the pruned ones.
        if 8 * remaining_count < stored_count:
            terms = scratch.keep(_filter_entries(terms, entry_filter))
            stored_count = remaining_count


def count_frequent_terms(
    texts: DataFrame, min_docs: int, scratch: ScratchFolder
) -> DataFrame:
    """Count by ``lang``, ``source`` and ``term``, for terms in at least ``min_docs`` texts of their language."""
    partial_counts = build_partial_term_counts(texts, scratch)
    frequent_terms = reduce(
        DataFrame.union, refine_prefixes(partial_counts, min_docs, scratch)
    ).where("complete")
    entry_filter = _build_prefix_filter(frequent_terms)

    def explode_source_counts(entries: pa.Table) -> pa.Table:
        entries = entry_filter(entries)
        term_keys = entries.select(["lang", "term"]).take(
            pc.list_parent_indices(entries["counts"])
        )
        sources, counts = (
            pc.list_flatten(entries[name]) for name in ("sources", "counts")
        )
        return term_keys.append_column("source", sources).append_column("count", counts)

    counts = _aggregate_partial_counts(
        partial_counts,
        explode_source_counts,
        "lang string, term binary, source string",
        "count",
    )
    counts = lookup_join(
        counts,
        frequent_terms.selectExpr("lang", "prefix AS term"),
        ["lang", "term"],
        "inner",
    )
    return counts.selectExpr("lang", "source", "string(term) AS term", "count")
