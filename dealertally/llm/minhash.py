"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, each key built from a few minhashes. Every pair of a left
and a right half is the key of one hash table, so m * m tables cost only as many minhashes as m (Christiani, Fast
Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search, 2019).

Buckets are never expanded into all pairs. Members are verified against one leader, and the bucket is resolved if
they all match. Documents in unresolved buckets go through an exact prefix-filtered join that only looks for
edges between different connected components and merges components between passes. Every edge between different
sets is verified on the actual words; identical sets are detected by a keyed 128-bit digest.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.batches import (
    to_list_array,
    deduplicate_tokens,
    reduce_segments,
    mix_hash_bits,
    shingles,
    slices,
)
from dealertally.llm.bloom import bloom_might_contain
from dealertally.llm.corpus import (
    document_key,
    select_documents_by_key,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from dealertally.llm.setjoin import (
    BITMAP_WORDS,
    with_other_prefix,
    build_bitmaps,
    threshold_to_fraction,
    may_match,
    meets_overlap_threshold,
    compute_set_digests,
    turn,
    verify_candidate_pairs,
)
from dealertally.operators.components import connected_components
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# Approximate comparisons per posting in the exact join's first pass, and the growth factor for each later pass.
FIRST_PARTNERS, _GROWTH = 512, 8
_PROBES_PER_SALT = 256

_SKETCH_SCHEMA = "size long, digest binary, bitmap array<long>, halves array<long>"


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: two collections of ``halves`` half keys, with ``rows`` minhashes per half key."""

    halves: int
    rows: int = 3

    @classmethod
    def reaching(cls, similarity: float, max_miss_rate: float) -> Banding:
        """Return the smallest banding whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        if not 0 < max_miss_rate < 1:
            raise ValueError("max_miss lies between 0 and 1")
        mismatch_prob = 1 - similarity**cls.rows
        return cls(
            math.ceil(math.log(max_miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def half_keys(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row per set of shingle ``hashes``: the left half keys followed by the right half keys."""
        seeds = mix_hash_bits(
            np.arange(1, 2 * self.halves * self.rows + 1, dtype=np.uint64)
        ).reshape(-1, self.rows)
        hashes32 = hashes.astype(np.uint32)
        keys = np.tile(seeds[:, 0], (len(sizes), 1))
        for half, factors in enumerate(seeds.astype(np.uint32) | 1):
            for factor in factors:
                keys[:, half] = mix_hash_bits(
                    keys[:, half]
                    + reduce_segments(np.minimum, hashes32 * factor, sizes)
                )
        return keys.view(np.int64)


def _compute_sketches(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        rows, ids, values = deduplicate_tokens(shingles(batch, width))
        hashes = mix_hash_bits(values)[ids]
        sizes = np.bincount(rows, minlength=len(batch))
        bitmap = build_bitmaps(rows, hashes, np.full(len(batch), BITMAP_WORDS))
        halves = to_list_array(
            banding.half_keys(hashes, sizes).ravel(),
            np.full(len(batch), 2 * banding.halves),
        )
        columns = [pa.array(sizes), compute_set_digests(hashes, sizes), bitmap, halves]
        return pa.StructArray.from_arrays(
            columns, ["size", "digest", "bitmap", "halves"]
        )

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_batch(batch[chunk]) for chunk in slices(batch)])

    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _find_shared_half_keys(sets: DataFrame, banding: Banding) -> DataFrame:
    """Return the half keys each node shares with another node. Table keys with an unshared half cannot collide."""
    halves = sets.select("node", F.posexplode("halves").alias("number", "half"))
    shared = lookup_join(
        halves, halves.groupBy("half").count().where("count > 1"), "half", "inner"
    )
    is_left = F.col("number") < banding.halves
    half_keys = shared.groupBy("node").agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        F.sum("count").alias("popularity"),
    )
    return half_keys.where("size(lefts) > 0 AND size(rights) > 0")


def _pair_with_bucket_leaders(half_keys: DataFrame) -> DataFrame:
    """Pair each bucket member with its leader: the member with the most frequent half keys, hence a central one."""
    buckets = (
        half_keys.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "popularity", F.xxhash64("left", "right").alias("bucket"))
    )
    leaders = buckets.groupBy("bucket").agg(
        F.max(F.struct("popularity", "node"))["node"].alias("other_node")
    )
    return lookup_join(buckets, leaders, "bucket", "inner").where("node <> other_node")


def _build_prefix_postings(
    nodes: DataFrame, width: int, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Build postings for each node's rarest shingles. Shingles unique to one node sort first and are omitted."""

    @F.arrow_udf("array<long>")
    def shingle_set_udf(batch: pa.Array) -> pa.Array:
        rows, ids, values = deduplicate_tokens(shingles(batch, width))
        return to_list_array(
            values[ids].view(np.int64), np.bincount(rows, minlength=len(batch))
        )

    indexed_nodes = nodes.withColumns(
        {"tokens": shingle_set_udf("text"), "number": F.monotonically_increasing_id()}
    )
    indexed_nodes = scratch.keep(indexed_nodes.drop("text"))
    tokens = indexed_nodes.select("number", "size", F.explode("tokens").alias("token"))
    shared = lookup_join(
        tokens, tokens.groupBy("token").count().where("count > 1"), "token", "inner"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("count"), F.desc("token"))
    )
    prefixes = (
        shared.withColumn("tail", suffix_length)
        .where(
            F.col("tail").cast("long") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .selectExpr("number", "token", "size - tail AS position")
    )
    return scratch.keep(
        lookup_join(prefixes, indexed_nodes.drop("tokens"), "number", "inner").drop(
            "number"
        )
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_postings(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the postings that may still connect different components.

    Adds each token's ``largest`` component and the number of its postings inside and outside that component.
    """
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.min("size").alias("least_size"),
    )
    can_match = meets_overlap_threshold(
        F.expr("2 * (size - position)"), F.expr("size + least_size"), threshold
    )
    return (
        lookup_join(postings, token_stats.where("outsiders > 0"), "token", "inner")
        .where(can_match)
        .drop("least_size")
    )


def _salted_token_join(
    probes: DataFrame, candidates: DataFrame, probe_count_col: str
) -> DataFrame:
    """Join on token, salting in proportion to ``probe_count_col`` because few rows can produce many comparisons."""
    num_salts = F.ceil(F.col(probe_count_col) / _PROBES_PER_SALT)
    probes = probes.withColumn("share", F.pmod(F.hash("node"), num_salts))
    candidates = with_other_prefix(
        candidates.withColumn("share", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return probes.join(
        candidates.withColumnRenamed("other_share", "share").hint("merge"),
        ["token", "share"],
    )


def _resolve_components(
    edges: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Compute connected components from ``edges`` and all additional edges among the nodes in ``postings``."""

    def find_edges(pairs: DataFrame) -> DataFrame:
        return (
            verify_candidate_pairs(
                pairs.where(may_match(threshold)), texts, width, threshold
            )
            .where("similar")
            .drop("similar")
        )

    # Near duplicates all match their original, which has the fewest rarer shingles (the lowest position).
    original = F.min(F.struct("position", "node", "size", "bitmap")).alias("original")
    originals = with_other_prefix(
        postings.groupBy("token").agg(original).select("token", "original.*")
    )
    edges = edges.unionByName(
        find_edges(
            lookup_join(postings, originals, "token", "inner").where(
                "node <> other_node"
            )
        )
    )
    components = connected_components(edges, scratch)

    for pass_no in itertools.count():
        candidates = _find_cross_component_postings(
            scratch.keep(_with_components(postings, components)), threshold
        )
        if pass_no == 0:
            candidates = candidates.withColumn(
                "turn", turn(F.col("outsiders"), FIRST_PARTNERS, _GROWTH)
            )
        candidates = scratch.keep(candidates)
        # Compare each pair in the earlier of its two passes, unless both nodes are in the token's largest component.
        in_largest = F.expr("component = largest")
        in_pass = F.col("turn") == pass_no
        pairs = _salted_token_join(
            candidates.where(~in_largest), candidates.where(in_pass), "outsiders"
        )
        postings = candidates.where(~in_pass).drop(
            "component", "largest", "insiders", "outsiders"
        )
        if has_more := not postings.isEmpty():
            pairs = pairs.union(
                _salted_token_join(
                    candidates.where(in_largest & ~in_pass),
                    candidates.where(~in_largest & in_pass),
                    "insiders",
                )
            )
        new_edges = scratch.keep(
            find_edges(pairs.where("component <> other_component"))
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges), scratch)
        if not has_more:
            return components


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, max_miss_rate: float
) -> DataFrame:
    """Return each input row's key (``node``), shingle count (``size``) and smallest cluster key (``component``)."""
    if width < 1:
        raise ValueError("a shingle has at least one word")
    exact_threshold = threshold_to_fraction(threshold)
    banding = Banding.reaching(threshold, max_miss_rate)
    all_texts = docs.select(document_key().alias("node"), text_or_empty().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(all_texts, width, banding))
        # Deduplicate documents with identical shingle sets into one node, keyed by the first document.
        first_doc = F.min(F.struct("node", "size", "bitmap", "halves")).alias("first")
        sets = scratch.keep(
            sketches.where("size > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        half_keys = scratch.keep(_find_shared_half_keys(sets, banding))
        candidates = sets.select("node", "size", "bitmap").join(
            half_keys, "node", "left_semi"
        )
        filtered_texts = all_texts.where(
            bloom_might_contain(
                F.col("node.text_hash"), half_keys.select("node.text_hash"), scratch
            )
        )
        texts = scratch.keep(
            lookup_join(filtered_texts, candidates, "node", "inner").dropDuplicates(
                ["node"]
            )
        )

        checked_pairs = scratch.keep(
            verify_candidate_pairs(
                _pair_with_bucket_leaders(half_keys), texts, width, exact_threshold
            )
        )
        edges, unresolved_leaders = checked_pairs.where("similar").drop(
            "similar"
        ), checked_pairs.where("NOT similar").select("other_node")
        if unresolved_leaders.isEmpty():
            components = connected_components(edges, scratch)
        else:
            unresolved_leaders = unresolved_leaders.distinct()
            unresolved_nodes = (
                lookup_join(
                    checked_pairs, unresolved_leaders, "other_node", "left_semi"
                )
                .select("node")
                .union(unresolved_leaders)
                .distinct()
            )
            postings = _build_prefix_postings(
                texts.join(unresolved_nodes, "node", "left_semi"),
                width,
                exact_threshold,
                scratch,
            )
            components = _resolve_components(
                edges, postings, texts, width, exact_threshold, scratch
            )

        labels = _with_components(sets.select("digest", "node"), components).select(
            "digest", "component"
        )
        labelled = lookup_join(sketches, labels, "digest")
        return truncate_lineage(
            labelled.select(
                "node", "size", F.coalesce("component", "node").alias("component")
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, max_miss_rate: float = 1e-6
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the group) and ``kept`` for each row.

    Each document is represented by its set of ``width``-word shingles; a shorter text is a single shingle. Words
    are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if their sets have a Jaccard
    similarity of at least ``threshold``. There are no false positives, and a pair exactly at the threshold is
    missed with probability at most ``max_miss_rate``.

    Null or blank text has an empty set and forms its own group. Long texts are not truncated. Duplicate rows get
    the same result. Null IDs sort last, so ``component_id`` is null only if the group has no other ID.
    """
    return _cluster_documents(docs, width, threshold, max_miss_rate).selectExpr(
        "node.doc_id",
        "size AS n_shingles",
        "component.doc_id AS component_id",
        "node = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, max_miss_rate: float = 1e-6
) -> DataFrame:
    """Return one row per group from ``find_near_duplicate_groups``: the first document, with all its columns."""
    return select_documents_by_key(
        docs,
        _cluster_documents(docs, width, threshold, max_miss_rate).select("component"),
    )
