"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on the URLs the rules allow and another on those they block. Each predicts a
character from the longest sufficiently frequent context, interpolated with shorter contexts using
Witten-Bell smoothing. A URL's score is its log-likelihood ratio per character. A holdout set of
rule-labelled URLs is used to calibrate the score into a probability.

The models are count tables over all distinct URLs and are applied with joins, so they have no size limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    lower_ascii,
    text_or_empty,
    with_lookup_columns,
    workspace,
)
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder, truncate_lineage

VERDICTS = ("allow", "block")

# URLs are read as UTF-8 bytes, padded with sentinels just outside the byte range.
# The alphabet is the 256 byte values plus the end sentinel.
_START, _END, _ALPHABET = chr(256), chr(257), 257
# Log ratios are summed as integer multiples of this unit so that row order cannot change a verdict.
_UNIT = 1e-9
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the longest matching ``rule`` and its ``verdict``.

    Block rules take precedence on ties. ``rule`` and ``verdict`` are null when no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    rule_col = verdict_col = F.when(F.lit(False), "")
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict, rule.host),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_col = rule_col.when(is_match, rule.host + rule.path)
        verdict_col = verdict_col.when(is_match, rule.verdict)
    url_parts = [
        F.regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    parsed_df = pages.withColumns(
        {"host": lower_ascii(url_parts[0]), "path": url_parts[1]}
    )
    return parsed_df.withColumns({"rule": rule_col, "verdict": verdict_col})


def _extract_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into one ``gram`` per character and end sentinel, with ``order`` characters of context."""
    padded_url = F.concat(
        F.lit(_START * order),
        F.decode(F.col("url").cast("binary"), "ISO-8859-1"),
        F.lit(_END),
    )
    return (
        urls.withColumn("characters", F.split(padded_url, ""))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("characters") - order - 1))
        )
        .withColumn(
            "gram",
            F.concat(
                *[
                    F.get("characters", F.col("start") + offset)
                    for offset in range(order + 1)
                ]
            ),
        )
    )


def _compute_log_ratios(counts: DataFrame, order: int, min_context: int) -> DataFrame:
    """Compute the allow/block log-probability ratio of each n-gram's last character from per-verdict counts."""
    suffixes = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    suffixes = suffixes.withColumn("tail", F.right("gram", "length"))
    # There is one row per character following a context, so the alphabet size bounds each window partition.
    context_window = Window.partitionBy(F.left("tail", F.length("tail") - 1))

    def compute_smoothing_terms(verdict: str) -> Column:
        """Return the Witten-Bell terms, where probability = ``own`` + ``shorter`` * lower-order probability."""
        total = F.sum(verdict).over(context_window)
        num_successors = F.count_if(F.col(verdict) > 0).over(context_window)
        discounted_prob = F.when(
            total >= min_context, F.col(verdict) / (total + num_successors)
        ).otherwise(0.0)
        backoff_weight = F.when(
            total >= min_context, num_successors / (total + num_successors)
        ).otherwise(1.0)
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("shorter")
        ).alias(verdict)

    def log_probability(verdict: str) -> Column:
        steps = F.col("steps")[verdict]
        return F.log(
            F.aggregate(
                steps,
                F.lit(1 / _ALPHABET),
                lambda acc, step: step.own + step.shorter * acc,
            )
        )

    suffix_counts = suffixes.groupBy("tail").agg(
        *[F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    )
    return (
        lookup_join(
            suffixes.select("gram", "length", "tail"),
            suffix_counts.select("tail", *map(compute_smoothing_terms, VERDICTS)),
            "tail",
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("length", *VERDICTS))).alias("steps"))
        .select(
            "gram",
            ((log_probability("allow") - log_probability("block")) / _UNIT)
            .cast("long")
            .alias("ratio"),
        )
    )


def _score_urls(
    urls: DataFrame, order: int, min_context: int, scratch: ScratchFolder
) -> DataFrame:
    """Add ``score`` to distinct URLs, training on those that have a ``verdict`` and are not ``held_out``."""
    urls = scratch.keep(urls.withColumn("number", F.monotonically_increasing_id()))
    ngrams = _extract_ngrams(urls, order)
    train_counts = [
        F.count_if((F.col("verdict") == verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    ]
    log_ratios = scratch.keep(
        _compute_log_ratios(
            scratch.keep(ngrams.groupBy("gram").agg(*train_counts)), order, min_context
        )
    )
    scores = (
        lookup_join(ngrams.select("number", "gram"), log_ratios, "gram")
        .groupBy("number")
        .agg((F.sum("ratio") * _UNIT / F.count("*")).alias("score"))
    )
    return urls.join(scores, "number").select("url", "verdict", "held_out", "score")


def _fit_calibration(scored_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the ``allow`` log-odds by linear discriminant analysis of held-out scores."""
    groups = scored_df.where("verdict IS NOT NULL").groupBy("held_out", "verdict")
    stats_df = groups.agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
        F.var_pop("score").alias("variance"),
    )
    stats_by_group = {(row.held_out, row.verdict): row for row in stats_df.collect()}
    if not all((False, verdict) in stats_by_group for verdict in VERDICTS):
        return 0.0, 0.0
    allow, block = (stats_by_group.get((True, verdict)) for verdict in VERDICTS)
    if not allow or not block or allow.mean <= block.mean:
        return 1.0, 0.0
    pooled_variance = (allow.n * allow.variance + block.n * block.variance) / (
        allow.n + block.n
    )
    slope = (allow.mean - block.mean) / max(pooled_variance, 1e-6)
    return round(slope, 6), round(
        math.log(allow.n / block.n) - slope * (allow.mean + block.mean) / 2, 6
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    min_context: int = 2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``allow_probability`` for each full ``url``.

    A matching rule determines the verdict. Otherwise, the URL is allowed if its probability is at least
    ``min_probability``. Contexts have up to ``order`` characters and are used only if they occur at least
    ``min_context`` times in a model's training data.

    A URL that is null or lacks ``://`` has an empty host and path. Null or empty URLs have no score and are
    blocked. URLs are deduplicated for training, but all input rows are preserved. If either model has no
    training URLs, every probability is 0.5. If the holdout set does not separate the two classes, the raw
    score is used as the log-odds.
    """
    if order < 0 or min_context < 1:
        raise ValueError("order is at least 0 and min_context at least 1")
    labelled_df = apply_rules(pages, rules)
    urls = (
        labelled_df.select(text_or_empty("url").alias("url"), "verdict")
        .where("url <> ''")
        .distinct()
    )
    urls = urls.withColumn("held_out", F.crc32("url") % _HOLDOUT_MODULUS == 0)
    with workspace(pages.sparkSession) as scratch:
        scored_df = truncate_lineage(_score_urls(urls, order, min_context, scratch))
    slope, intercept = _fit_calibration(scored_df)

    def build_output_columns(row: Column) -> dict[str, Column]:
        probability = 1 / (1 + F.exp(-slope * row.score - intercept))
        prediction = F.when(probability >= min_probability, "allow").otherwise("block")
        return {
            "verdict": F.coalesce("verdict", prediction),
            "score": row.score,
            "allow_probability": probability,
        }

    return with_lookup_columns(
        labelled_df,
        scored_df.select("url", "score"),
        text_or_empty("url"),
        build_output_columns,
    )
