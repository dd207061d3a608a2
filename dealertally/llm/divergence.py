"""Audit how the distribution of frequent terms diverges between the sources of each language.

Each source and each language gets a smoothed distribution over the language's vocabulary. Frequencies are stored as
fixed-point integers (billionths), so results are exact and independent of task order. The representation is sparse:
only terms that a source uses have rows, and all other terms share that source's baseline frequency.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.corpus import text_or_empty, workspace
from dealertally.llm.iceberg import count_frequent_terms
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import truncate_lineage

SCALE = 10**9
# Approximate tile size and maximum block size. Each task compares two tiles of sources on one block of terms.
SOURCES_PER_TILE, TERMS_PER_BLOCK = 128, 4_096
# Blocks may shrink by up to this factor to increase parallelism.
_MAX_SPLITS = 64

_GROUP_KEY = ["lang", "source"]


def _smoothed_frequency(count: Column, total_column: str, smoothing: int) -> Column:
    """Compute the relative frequency with additive smoothing over ``n_terms`` terms, using decimals to avoid overflow."""
    scaled = (count + smoothing).cast("decimal(20,0)") * SCALE
    return (
        F.call_function(
            "div",
            scaled,
            F.greatest(F.col(total_column) + smoothing * F.col("n_terms"), F.lit(1)),
        )
        + 1
    )


def _compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the L1 distances between the sources of two tiles.

    Rows with a null term list the sources and their baseline frequencies. Block 0 initializes each distance as if
    neither source used any term, and every block adds a correction for its own terms.
    """
    lang, block, low_tile, high_tile = (scalar.as_py() for scalar in key)
    source_rows = rows.filter(rows["term"].is_null())
    term_rows = rows.filter(rows["term"].is_valid())
    sources = source_rows["source"].combine_chunks()
    baselines = source_rows["share"].to_numpy()
    tiles = source_rows["tile"].to_numpy()
    terms = pc.dictionary_encode(term_rows["term"].combine_chunks())
    freqs = np.repeat(baselines[:, None], len(terms.dictionary), axis=1)
    freqs[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["share"].to_numpy()

    left_indices = np.flatnonzero(tiles == low_tile)
    right_indices = np.flatnonzero(tiles == high_tile)
    baseline_weight = (0 if block else source_rows["n_terms"][0].as_py()) - freqs.shape[
        1
    ]
    distances = (
        np.abs(baselines[left_indices, None] - baselines[right_indices])
        * baseline_weight
    )
    right_freqs = freqs[right_indices]
    for distance_row, left_index in zip(distances, left_indices, strict=True):
        distance_row += np.abs(right_freqs - freqs[left_index]).sum(axis=1)
    source_names = sources.take(
        np.repeat(left_indices, len(right_indices))
    ), sources.take(np.tile(right_indices, len(left_indices)))
    columns = [pa.repeat(lang, distances.size), *source_names, distances.ravel()]
    pairs = pa.table(columns, names=["lang", "source", "item", "value"])
    return pairs.filter(pc.less(*source_names)) if low_tile == high_tile else pairs


def _compute_pairwise_distances(
    source_stats: DataFrame, term_freqs: DataFrame
) -> DataFrame:
    """Compute the L1 distance between every pair of sources in a language as a block matrix operation."""
    n_tiles = F.ceil(F.col("n_sources") / SOURCES_PER_TILE)
    n_partitions = F.lit(
        int(source_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    full_blocks = F.col("n_terms") / TERMS_PER_BLOCK
    n_blocks = F.ceil(
        F.greatest(
            full_blocks, F.least(full_blocks * _MAX_SPLITS, n_partitions), F.lit(1)
        )
    )
    columns = [*_GROUP_KEY, "n_sources", "n_terms", "share"]
    source_rows = source_stats.select(
        *columns, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    )
    term_rows = term_freqs.select(
        *columns, F.pmod(F.xxhash64("term"), n_blocks).alias("block"), "term"
    )
    symmetric_pairs = F.expr(
        "inline(array(struct(source, item), struct(item AS source, source AS item)))"
    )
    return (
        term_rows.unionByName(source_rows, allowMissingColumns=True)
        .withColumn("tile", F.pmod(F.xxhash64("source"), n_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .drop("n_sources", "other_tile")
        .groupBy("lang", "block", "low_tile", "high_tile")
        .applyInArrow(
            _compare_tiles, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", symmetric_pairs, "value")
    )


def _rank_items(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return rows.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Report each source's divergence as rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are sequences of ASCII letters (case-insensitive) and non-ASCII characters. A language's vocabulary is the
    V terms found in at least ``min_docs`` of its documents. Given N occurrences of them in total, a term that occurs
    c times has the smoothed frequency ``1 + floor(SCALE * (c + smoothing) / (N + smoothing * V))``.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the L1 distance between
    the two distributions, or 0 if the vocabulary is empty. Where it is ``term``, the items are the ``top_terms``
    terms used by the source whose frequency most exceeds the language-wide frequency. Items are ranked by
    descending value, with ties broken by the item's byte order.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and sources without terms are still compared.
    Every row counts as a document, including duplicates; IDs are ignored. Long texts and terms are not truncated.
    """
    if min_docs < 1 or smoothing < 1:
        raise ValueError("min_docs and smoothing are at least 1")
    texts = docs.select(
        *[text_or_empty(name).alias(name) for name in ("text", *_GROUP_KEY)]
    )
    with workspace(docs.sparkSession) as scratch:
        term_counts = scratch.keep(count_frequent_terms(texts, min_docs, scratch))
        vocabulary = scratch.keep(
            term_counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
        )
        source_counts = term_counts.drop("term").union(
            texts.select(*_GROUP_KEY, F.lit(0))
        )
        source_totals = scratch.keep(
            source_counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total"))
        )
        lang_stats = source_totals.groupBy("lang").agg(
            F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
        )
        lang_stats = lang_stats.join(
            vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms")),
            "lang",
            "left",
        )
        source_stats = scratch.keep(
            lookup_join(source_totals, lang_stats, "lang").fillna({"n_terms": 0})
        )

        term_freqs = lookup_join(term_counts, source_stats, _GROUP_KEY, "inner")
        term_freqs = scratch.keep(
            term_freqs.withColumn(
                "share", _smoothed_frequency(F.col("count"), "total", smoothing)
            )
        )
        distances = _compute_pairwise_distances(
            source_stats.withColumn(
                "share", _smoothed_frequency(F.lit(0), "total", smoothing)
            ),
            term_freqs,
        )

        lang_totals = source_stats.select("lang", "lang_total", "n_terms").distinct()
        lang_freqs = _smoothed_frequency(
            F.col("lang_count"), "lang_total", smoothing
        ).alias("usual")
        lang_freqs = lookup_join(vocabulary, lang_totals, "lang", "inner").select(
            "lang", "term", lang_freqs
        )
        overrepresented = lookup_join(
            term_freqs, lang_freqs, ["lang", "term"], "inner"
        ).where("share > usual")
        ranked_terms = _rank_items(
            overrepresented.selectExpr(
                *_GROUP_KEY, "term AS item", "share - usual AS value"
            ),
            "term",
        )
        return truncate_lineage(
            _rank_items(distances, "pair").union(
                ranked_terms.where(F.col("rank") <= top_terms)
            )
        )
