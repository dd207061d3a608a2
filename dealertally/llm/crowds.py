"""Skew handling for prefix-filtered joins: splits hot tokens shared by many unmatched sets.

Logs and tables have small vocabularies, so even their rarest tokens are hot keys. However, two similar sets
share more than their first common token: the second falls in prefixes one token longer, and so on (Wang et al.,
Can We Beat the Prefix Filtering?, 2012). A skewed token is therefore replaced by token chains, one for each
possible next common token. The chain's hash replaces ``token`` as the join key, and ``position`` still
counts skipped tokens, so all filters remain valid and no matches are lost.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.llm.setjoin import meets_overlap_threshold
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder

MAX_CHAIN_LENGTH = 6
# A chain is extended only while more than this many sets probe it for a match.
FEW_ASKERS = 2_000
# Target number of comparisons per task for a single chain.
PAIRS_PER_TASK = 10**7
# Approximate cost of storing and shuffling one posting, measured in comparisons.
POSTING_COST = 10


def _max_prefix_position(threshold: Fraction) -> Column:
    """Return the maximum number of tokens a set can skip and still match."""
    return F.expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _with_token_load(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Add per-token load statistics. Drop postings that no other set probes or whose smallest candidate is too large."""
    token_stats = postings.groupBy("token").agg(
        F.count_if("asks").alias("askers"),
        F.count("*").alias("partners"),
        F.min("size").alias("smallest"),
        F.sum(_max_prefix_position(threshold) - F.col("position") + 1).alias(
            "extensions"
        ),
    )
    with_stats = lookup_join(
        postings, token_stats.where("askers > 0 AND partners > 1"), "token", "inner"
    )
    return with_stats.where(
        meets_overlap_threshold(
            F.expr("2 * (size - position)"), F.expr("size + smallest"), threshold
        )
    )


def _extend_chains(
    chains: DataFrame, rarest: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Extend each chain of ``length`` tokens with every possible next token, using null past the end of a set."""
    extended = lookup_join(chains, rarest, "node", "inner").withColumn(
        "parent", F.col("token")
    )
    extended = extended.withColumn(
        "position", F.explode(F.sequence("position", _max_prefix_position(threshold)))
    )
    next_token = F.get("rarest", (F.col("position") + length).cast("int"))
    return extended.withColumn("token", F.xxhash64("parent", next_token))


def _salt_heavy_chains(chains: DataFrame) -> DataFrame:
    """Salt chains that are still skewed, splitting probes across tasks and replicating all candidates to each."""
    n_partitions = int(chains.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(
        F.ceil(F.col("askers") / PAIRS_PER_TASK * F.col("partners")),
        F.lit(n_partitions),
    )
    replicated = chains.withColumn("part", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    is_assigned_salt = F.pmod(F.hash("node"), n_salts) == F.col("part")
    return replicated.withColumns(
        {"token": F.xxhash64("token", "part"), "asks": F.col("asks") & is_assigned_salt}
    )


def split_skewed_tokens(
    postings: DataFrame, rarest: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Rekey ``postings`` with more selective tokens and add ``partners``, the approximate posting count per token.

    ``asks`` marks the probe side: postings of sets that still need a match. If such a set and a similar one had
    their first common token in ``postings``, they also share a token in the output. ``rarest`` lists the tokens
    of each ``node`` in order, up to ``MAX_CHAIN_LENGTH - 1`` beyond its prefix. A chain is extended only if
    that saves comparisons.
    """
    columns, finalized = postings.columns, []
    n_pairs = F.col("askers").cast("double") * F.col("partners")
    is_skewed = (F.col("askers") > FEW_ASKERS) & (
        n_pairs > POSTING_COST * F.col("extensions")
    )
    chains = scratch.keep(_with_token_load(postings, threshold))
    for length in range(1, MAX_CHAIN_LENGTH):
        if (skewed := chains.where(is_skewed)).isEmpty():
            break
        extended = _extend_chains(skewed, rarest, length, threshold).select(
            *columns, "parent", n_pairs.alias("before")
        )
        extended = scratch.keep(_with_token_load(extended, threshold))
        costs = extended.groupBy("parent", "before").agg(
            F.sum(F.col("askers") + float(POSTING_COST)).alias("after")
        )
        unimproved = scratch.keep(costs.where("after >= before").select("parent"))
        finalized += [
            chains.where(~is_skewed),
            lookup_join(skewed, unimproved.toDF("token"), "token", "left_semi"),
        ]
        chains = lookup_join(extended, unimproved, "parent", "left_anti")
    all_chains = reduce(
        DataFrame.union,
        [df.select(*columns, "askers", "partners") for df in (*finalized, chains)],
    )
    return _salt_heavy_chains(all_chains).select(*columns, "partners")
