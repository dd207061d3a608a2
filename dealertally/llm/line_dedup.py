"""Corpus-wide near-duplicate line removal using an exact set similarity join.

1. Count all words and sort each line's words by ascending frequency.
2. Deduplicate lines with identical word sets, keeping the first occurrence.
3. Self-join the remaining lines on their prefix tokens, applying length, positional and bitmap filters.
4. Verify candidate pairs on their full word sets and remove the later line of each match.

One earlier match is enough to remove a line, so a large group of similar lines is never expanded into all
pairs: each line is compared with a few candidates first, and with more only while it remains unmatched. Skewed
tokens that still have many unmatched lines after the first pass are split into multi-word chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.llm.batches import (
    Tokens,
    to_list_array,
    deduplicate_tokens,
    shingles,
    split_batches,
    hash_words,
)
from dealertally.llm.bloom import bloom_might_contain
from dealertally.llm.corpus import (
    broadcast,
    document_key,
    text_or_empty,
    with_lookup_columns,
    with_struct_fields,
    workspace,
)
from dealertally.llm.crowds import MAX_CHAIN_LENGTH, split_skewed_tokens
from dealertally.llm.screening import CROWDED, find_candidate_postings
from dealertally.llm.setjoin import (
    BITMAP_WORDS,
    with_other_prefix,
    build_bitmaps,
    threshold_to_fraction,
    may_match,
    compute_set_digests,
    turn,
    verify_candidate_pairs,
)
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# Approximate number of candidates per token in the first pass, and the growth factor for each later pass.
_FIRST_PARTNERS, _GROWTH = 8, 64
# Bitmaps grow by one word per this many tokens, so the filter stays selective for unrelated lines.
_TOKENS_PER_BITMAP_WORD = 56
# Number of packed chunks the word counters are split into for the shuffle.
_COUNTER_PARTITIONS = 512
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_LINE_SCHEMA = (
    "line_no int, digest binary, size long, bitmap array<long>, prefix array<int>"
)


def _broadcast_word_counts(texts: DataFrame, num_counters: int) -> Broadcast:
    """Count words in a fixed number of hashed counters and broadcast them. Collisions only slow down the join."""

    def pack_counts(chunks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows = [(chunk_id, chunk.tobytes()) for chunk_id, chunk in chunks]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct({"part": pa.int32(), "counts": pa.binary()}))
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(
                counts, (hash_words(batch["text"])[1] % num_counters).view(np.int64), 1
            )
        yield pack_counts(
            enumerate(np.array_split(counts.astype(np.float32), _COUNTER_PARTITIONS))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["part"]] = sums.get(row["part"], 0) + np.frombuffer(
                row["counts"], np.float32
            )
        yield pack_counts(sums.items())

    partial_counts = texts.select("text").mapInArrow(
        count_words, "part int, counts binary"
    )
    totals = sorted(
        partial_counts.repartition("part")
        .mapInArrow(merge_counts, partial_counts.schema)
        .collect()
    )
    return broadcast(
        texts.sparkSession,
        np.frombuffer(b"".join(row.counts for row in totals), np.float32),
    )


def _sort_words_by_frequency(
    lines: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index and hash of each line's distinct words, rarest first, and each line's set size."""
    rows, ids, hashes = shingles(lines, 1)
    frequency_order = np.lexsort((hashes, counts[hashes % len(counts)]))
    rows, ranks, hashes = deduplicate_tokens(
        Tokens(rows, np.argsort(frequency_order)[ids], hashes[frequency_order])
    )
    return rows, hashes[ranks], np.bincount(rows, minlength=len(lines))


def _build_prefixes(
    hashes: np.ndarray, sizes: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return the first ``lengths[i]`` word hashes of each line ``i`` as 32-bit tokens."""
    in_prefix = np.arange(len(hashes)) < np.repeat(
        np.cumsum(sizes) - sizes + lengths, sizes
    )
    return to_list_array(hashes[in_prefix].astype(np.int32), lengths)


def _build_line_signatures(
    batch: pa.RecordBatch, counts: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Build one signature row per non-blank line, using its rarest words as the prefix."""
    doc_lines = pc.split_pattern(batch["text"], "\n")
    doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
    rows, hashes, sizes = _sort_words_by_frequency(doc_lines.flatten(), counts)

    numer = threshold.numerator
    denom = threshold.denominator
    # If one extra word drops the similarity below the threshold, the set only matches exact duplicates.
    prefix_sizes = np.where(
        sizes * denom < (sizes + 1) * numer, 0, sizes * (denom - numer) // denom + 1
    )
    columns = {
        "doc": batch["doc"].take(doc_indices),
        "line_no": (
            np.arange(len(doc_indices)) - doc_lines.offsets.to_numpy()[doc_indices]
        ).astype(np.int32),
        "digest": compute_set_digests(hashes, sizes),
        "size": sizes,
        "bitmap": build_bitmaps(
            rows, hashes, np.minimum(sizes // _TOKENS_PER_BITMAP_WORD + 1, BITMAP_WORDS)
        ),
        "prefix": _build_prefixes(hashes, sizes, prefix_sizes),
    }
    return pa.record_batch(columns).filter(sizes > 0)


def _get_distinct_lines(
    texts: DataFrame, counts: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return the first line for each distinct word set, with its location (``place``) and a compact ``node`` ID."""

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_line_signatures(batch, counts.value, threshold)
            for batch in split_batches(batches, "text")
        )

    lines = texts.mapInArrow(
        build_signatures,
        f"doc {texts.schema['doc'].dataType.simpleString()}, {_LINE_SCHEMA}",
    )
    first_line = F.min(
        F.struct(F.struct("doc", "line_no").alias("place"), "size", "bitmap", "prefix")
    ).alias("first")
    return (
        lines.groupBy("digest")
        .agg(first_line)
        .select("first.*", F.monotonically_increasing_id().alias("node"))
    )


def _fetch_line_texts(
    texts: DataFrame, lines: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Look up the ``text`` of each row in ``lines``. A Bloom filter avoids shuffling unrelated documents."""
    lines_by_doc = scratch.keep(
        lines.groupBy("place.doc").agg(
            F.collect_list(F.struct("node", "place")).alias("wanted")
        )
    )
    filtered_texts = texts.where(
        bloom_might_contain(
            F.xxhash64("doc"),
            lines_by_doc.select(F.xxhash64("doc").alias("doc")),
            scratch,
        )
    )
    joined = filtered_texts.join(lines_by_doc, "doc").select(
        "wanted", F.split("text", "\n").alias("lines")
    )
    joined = joined.select("lines", F.inline("wanted"))
    return joined.select(
        "node", "place", F.get("lines", "place.line_no").alias("text")
    ).distinct()


def _build_extended_prefixes(
    texts: DataFrame, counts: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return the prefix of each ``node`` as ``rarest``, extended to cover every word a token chain can use."""

    def extend_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numer = threshold.numerator
        denom = threshold.denominator
        for batch in split_batches(batches, "text"):
            _, hashes, sizes = _sort_words_by_frequency(batch["text"], counts.value)
            lengths = np.minimum(
                sizes * (denom - numer) // denom + MAX_CHAIN_LENGTH, sizes
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "rarest": _build_prefixes(hashes, sizes, lengths),
                }
            )

    return texts.select("node", "text").mapInArrow(
        extend_prefixes, "node long, rarest array<int>"
    )


def _find_duplicate_nodes(
    postings: DataFrame,
    texts: DataFrame,
    counts: Broadcast,
    threshold: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the nodes that match an earlier node. Together, the passes cover every posting of a node's tokens."""

    def find_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = probes.join(with_other_prefix(targets), "token").where(
            may_match(threshold) & F.expr("other_place < place")
        )
        return scratch.keep(
            verify_candidate_pairs(pairs, texts, 1, threshold)
            .where("similar")
            .select("node")
            .distinct()
        )

    assigned_pass = turn(F.col("partners"), _FIRST_PARTNERS, _GROWTH)
    with_counts = lookup_join(
        postings, postings.groupBy("token").agg(F.count("*").alias("partners")), "token"
    )
    candidates = scratch.keep(
        lookup_join(
            with_counts.withColumn("turn", assigned_pass),
            texts.select("node", "place"),
            "node",
        )
    )
    matched = find_matches(candidates, candidates.where("turn = 0"))
    # Tokens with few postings were fully covered by the first pass.
    unmatched = candidates.where(F.col("partners") > _FIRST_PARTNERS)
    unmatched = scratch.keep(lookup_join(unmatched, matched, "node", "left_anti"))

    skewed_tokens = (
        unmatched.groupBy("token")
        .count()
        .where(F.col("count") > CROWDED)
        .select("token")
    )
    if not skewed_tokens.isEmpty():
        skewed_tokens = scratch.keep(skewed_tokens)
        skewed_postings = lookup_join(
            candidates, skewed_tokens, "token", "left_semi"
        ).drop("partners", "turn")
        skewed_postings = lookup_join(
            skewed_postings, matched.withColumn("asks", F.lit(False)), "node"
        ).fillna({"asks": True})
        skewed_texts = lookup_join(
            texts, skewed_postings.select("node").distinct(), "node", "left_semi"
        )
        chains = split_skewed_tokens(
            skewed_postings,
            scratch.keep(_build_extended_prefixes(skewed_texts, counts, threshold)),
            threshold,
            scratch,
        )
        chains = scratch.keep(
            chains.withColumn("turn", F.greatest(assigned_pass, F.lit(1)))
        )
        candidates = lookup_join(
            candidates, skewed_tokens, "token", "left_anti"
        ).unionByName(chains.drop("asks"))
        unmatched = lookup_join(
            unmatched, skewed_tokens, "token", "left_anti"
        ).unionByName(chains.where("asks").drop("asks"))

    for pass_no in range(1, (candidates.agg(F.max("turn")).first()[0] or 0) + 1):
        if pass_no > 1:
            unmatched = scratch.keep(
                lookup_join(unmatched, matched, "node", "left_anti")
            )
        matched = matched.union(
            find_matches(unmatched, candidates.where(F.col("turn") == pass_no))
        )
    return matched


def _rebuild_text(kept_line_nos: Column) -> Column:
    """Build the cleaned ``text``, ``n_lines`` and ``removed_lines`` from the non-blank line numbers to keep."""

    def rewrite(lines: Column) -> Column:
        blank_line_nos = F.transform(
            lines,
            lambda line, line_no: F.when(
                F.btrim(line, F.lit(_WHITE_SPACE)) == "", line_no
            ),
        )
        output_line_nos = F.sort_array(
            F.concat(F.array_compact(blank_line_nos), kept_line_nos)
        )
        text = F.array_join(
            F.transform(output_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return F.struct(
            F.when(F.col("text").isNotNull(), text).alias("text"),
            F.size(lines).alias("n_lines"),
            F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), output_line_nos
            ).alias("removed_lines"),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text_or_empty(), "\n")), rewrite)[0]


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, num_counters: int = 2**20
) -> DataFrame:
    """Remove lines from ``text`` whose word set has Jaccard similarity >= ``threshold`` with an earlier line's.

    Lines are split on line feeds. Words are split on ASCII whitespace, with A-Z lowercased. Lines are ordered
    by document and then by line number, and a removed line still counts as an earlier match. Adds ``n_lines``
    and ``removed_lines`` (zero-based), both referring to the original text. ``num_counters`` limits the size
    of the broadcast word count table and only affects performance.

    Every row is kept, even if all its lines are removed. Blank lines are kept; null or empty text counts as one
    blank line and is left unchanged. Duplicate rows are treated as one document and get the same result. Long
    texts and lines are compared without truncation.
    """
    exact_threshold = threshold_to_fraction(threshold)
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        counts = _broadcast_word_counts(texts, num_counters)
        lines = scratch.keep(_get_distinct_lines(texts, counts, exact_threshold))
        postings = scratch.keep(
            find_candidate_postings(lines, exact_threshold, scratch)
        )
        candidates = lookup_join(
            lines, postings.select("node").distinct(), "node", "left_semi"
        )
        duplicates = _find_duplicate_nodes(
            postings,
            scratch.keep(_fetch_line_texts(texts, candidates, scratch)),
            counts,
            exact_threshold,
            scratch,
        )
        unique_lines = lookup_join(lines, duplicates, "node", "left_anti")
        line_nos_by_doc = truncate_lineage(
            unique_lines.groupBy("place.doc").agg(
                F.collect_list("place.line_no").alias("numbers")
            )
        )

    # removed_lines temporarily holds the kept line numbers and is then overwritten with the removed ones.
    annotated_docs = with_lookup_columns(
        docs,
        line_nos_by_doc,
        document_key(),
        lambda row: {"removed_lines": F.coalesce(row.numbers, F.array())},
    )
    return with_struct_fields(annotated_docs, _rebuild_text(F.col("removed_lines")))
