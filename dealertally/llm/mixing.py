"""Mix sources to target weights by allocating token budgets down a tree and sampling each leaf in seeded order.

Budgets are allocated by water-filling. Each child gets its weighted share, capped at its subtree's capacity,
and the excess is redistributed to its siblings by weight. Tokens are only returned to ancestors when a whole
subtree lacks capacity. Texts are never shuffled or sorted: each leaf's sample is a prefix of the seeded order,
and its cutoff is found by summing tokens over key ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    with_lookup_columns,
    workspace,
)
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

# Weights are fixed-point with nine decimal places, so budgets can be computed with integer arithmetic.
_WEIGHT_UNITS = 10**9


@dataclass(frozen=True)
class Level:
    """One level of the mixing tree: the column holding its node names, and their weights relative to siblings.

    Each key in ``weights`` is a node name or, to target one specific node, its path from the root as a tuple.
    Unlisted nodes, including null, use the ``default`` weight. A node with weight 0 gets no tokens.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight <= 10**6 for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights lie between 0 and a million")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` (one-based) in the ``path`` column."""
        weight = F.lit(round(self.default * _WEIGHT_UNITS))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            names = list(key) if isinstance(key, tuple) else [key]
            matches_key = F.slice("path", depth - len(names) + 1, len(names)) == F.lit(
                names
            )
            weight = F.when(
                matches_key, round(self.weights[key] * _WEIGHT_UNITS)
            ).otherwise(weight)
        return weight.cast("decimal(16,0)")


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``allotted`` tokens among its children by ``weight``, up to their ``capacity``."""
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight").cast("double"), "path"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_weight = F.sum("weight").over(sibling_window) - F.sum("weight").over(
        running_window
    )
    remaining_tokens = F.col("allotted") - F.sum("capacity").over(running_window)
    uncapped_weight = F.expr("if(short, 0, weight)")
    total_uncapped_weight = F.sum(uncapped_weight).over(sibling_window)
    return (
        children.where("capacity > 0")
        .withColumn(
            "short",
            F.col("capacity") * remaining_weight <= remaining_tokens * F.col("weight"),
        )
        .withColumn(
            "rest",
            F.col("allotted")
            - F.sum(F.expr("if(short, capacity, 0)")).over(sibling_window),
        )
        .withColumns(
            {
                "reached": F.sum(uncapped_weight).over(running_window),
                "whole": F.greatest(total_uncapped_weight, F.lit(1)),
            }
        )
        # Round the cumulative share so the children's budgets sum exactly to the parent's.
        .withColumn(
            "share",
            F.expr("rest * reached div whole - rest * (reached - weight) div whole"),
        )
        .selectExpr("path", "available", "if(short, capacity, share) AS budget")
    )


def compute_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` of node names and its ``available`` tokens.

    Leaves with no capacity are omitted. Window partitions hold one row per child node, never one per document.
    """
    weights = [level.weight(depth) for depth, level in enumerate(levels, start=1)]
    capacity = F.floor(F.col("available") * F.lit(Decimal(str(max_epochs)))).cast(
        "long"
    )
    leaves = leaves.withColumn(
        "capacity", F.when(F.array_min(F.array(*weights)) > 0, capacity).otherwise(0)
    )
    budgets = None
    for depth, weight in enumerate(weights, start=1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(
                F.sum("available").alias("available"),
                F.sum("capacity").alias("capacity"),
            )
            .withColumns({"parent": F.slice("path", 1, depth - 1), "weight": weight})
        )
        if budgets is not None:
            nodes = lookup_join(
                nodes,
                budgets.selectExpr("path AS parent", "budget AS allotted"),
                "parent",
                "inner",
            )
        elif total_tokens is None:
            nodes = nodes.withColumn(
                "allotted", F.sum("available").over(Window.partitionBy("parent"))
            )
        else:
            nodes = nodes.withColumn("allotted", F.lit(total_tokens).cast("long"))
        budgets = _allocate_to_children(nodes)
    return budgets


def _order_key(seed: int, epoch: Column, doc_hash: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), doc_hash)


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, plans: DataFrame, seed: int, scratch: ScratchFolder
) -> DataFrame:
    """Find the order key at which each leaf's final epoch reaches ``wanted`` tokens.

    Each pass sums tokens by the next byte of the key within the range containing the cutoff, so a task handles
    at most 256 sums per leaf regardless of the leaf's size.
    """
    ranges = plans.where("wanted > 0").withColumns(
        {"low": F.lit(-(2**63)), "high": F.lit(2**63 - 1)}
    )
    key = _order_key(seed, F.col("epochs"), F.col("identity"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("low")
    ) - F.col("tokens")
    for shift in range(56, -1, -8):
        ranges = scratch.keep(
            lookup_join(doc_sizes, ranges, "path", "inner")
            .where(key.between(F.col("low"), F.col("high")))
            .groupBy("path", "epochs", "wanted", F.shiftright(key, shift))
            .agg(
                F.sum("tokens").alias("tokens"),
                F.min(key).alias("low"),
                F.max(key).alias("high"),
            )
            .withColumn("wanted", F.col("wanted") - preceding_tokens)
            .where("wanted BETWEEN 1 AND tokens")
            .select("path", "epochs", "wanted", "low", "high")
        )
        if ranges.where("low < high").isEmpty():
            break
    return ranges.selectExpr("path", "high AS last_key")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 4,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``n_tokens``, ``epoch`` and ``order_key``.

    ``total_tokens`` defaults to the corpus total, and ``tokens`` to the word count. No leaf is used for more
    than ``max_epochs``, so a corpus with too few tokens yields a smaller mixture. Each leaf contributes full
    epochs, numbered from 0, followed by the shortest prefix of the next epoch that meets its budget. Each epoch
    has its own ordering, by ascending ``order_key``, which depends only on the seed, epoch, ID and text.

    A null name is treated as a regular node. Documents with no tokens are excluded, and documents are never
    truncated. Duplicate rows all count towards the budget and share an order key, so they are sampled together.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, a positive max_epochs and a total that is not negative"
        )
    path = F.array(*[docs[level.column].cast("string") for level in levels])
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    ).cast("long")
    doc_hash = F.xxhash64(document_key())

    with workspace(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            docs.select(
                path.alias("path"), doc_hash.alias("identity"), tokens.alias("tokens")
            )
        )
        doc_sizes = doc_sizes.where("tokens > 0")
        leaves = scratch.keep(
            doc_sizes.groupBy("path").agg(F.sum("tokens").alias("available"))
        )
        budgets = compute_leaf_budgets(leaves, levels, total_tokens, max_epochs)
        plans = budgets.selectExpr(
            "path", "budget div available AS epochs", "budget % available AS wanted"
        )
        plans = scratch.keep(plans)
        plans = truncate_lineage(
            plans.join(
                _find_epoch_cutoffs(doc_sizes, plans, seed, scratch), "path", "left"
            )
        )

    def build_sampling_columns(plan: Column) -> dict[str, Column]:
        in_prefix = _order_key(seed, plan.epochs, doc_hash) <= plan.last_key
        return {
            "n_tokens": tokens,
            "epoch": F.when(in_prefix, plan.epochs)
            .otherwise(plan.epochs - 1)
            .cast("int"),
        }

    return (
        with_lookup_columns(docs, plans, path, build_sampling_columns)
        .withColumn(
            "epoch",
            F.explode(
                F.expr("if(n_tokens > 0 AND epoch >= 0, sequence(0, epoch), NULL)")
            ),
        )
        .withColumn("order_key", _order_key(seed, F.col("epoch"), doc_hash))
    )
