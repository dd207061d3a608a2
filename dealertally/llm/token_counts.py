"""Compute exact corpus token statistics from a histogram of document lengths in tokens.

Each text is tokenized once, and only the counts per length are shuffled. A corpus of T tokens has fewer than
sqrt(2T) + 1 distinct lengths, so the histogram is small. Its suffix sums give totals, quantiles and the
effect of any context limit without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from importlib import import_module

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    configure_corpus_session,
    text_or_empty,
    with_struct_fields,
)
from dealertally.llm.vocabulary import read_ranks, resolve_vocabulary_path
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import truncate_lineage

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenization pattern. Possessive quantifiers avoid backtracking on long runs.
_PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# A token always ends before the last whitespace character preceding a word. Splitting long whitespace
# runs there avoids overflowing the regex engine's stack.
_LONG_WHITESPACE_PATTERN = regex.compile(
    r"\p{White_Space}{10000,}(?=\p{White_Space}\P{White_Space}|\Z)\K"
)
_LENGTHS_PER_BLOCK = 256


def _build_token_counter(suffix: str, content: bytes) -> Callable[[str], int]:
    """Build a token-counting function from the contents of a tokenizer file.

    No special tokens are added, and any in the input are treated as ordinary text. Only the library for the
    given file format needs to be installed.
    """
    if suffix == ".json":
        tokenizer = import_module("tokenizers").Tokenizer.from_buffer(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if suffix == ".model":
        processor = import_module("sentencepiece").SentencePieceProcessor(
            model_proto=content
        )
        return lambda text: len(processor.encode(text))
    ranks = read_ranks(content)
    encoding = import_module("tiktoken").Encoding(
        "ranks", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(part))
        for part in _LONG_WHITESPACE_PATTERN.split(text)
    )


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count using a ``.tiktoken``, ``.json`` or ``.model`` tokenizer.

    Null and empty texts have 0 tokens. All rows are preserved, including duplicates.
    """
    configure_corpus_session(docs.sparkSession)
    vocab_path = resolve_vocabulary_path(tokenizer, DEFAULT_TOKENIZER)
    suffix = vocab_path.suffix
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocab_path.read_bytes())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = _build_token_counter(suffix, vocab_broadcast.value)
        for texts in batches:
            yield pa.array(map(token_counter, texts.to_pylist()), pa.int64())

    return with_struct_fields(
        docs, F.struct(count_tokens_udf(text_or_empty()).alias("n_tokens"))
    )


def compute_length_histogram(
    docs: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Return one row per distinct token count. All rows of ``docs`` are counted, with null texts as length 0.

    Columns:
        n_tokens, n_docs: The length in tokens and the number of documents with that length.
        docs_at_least, tokens_at_least: Document and token counts for documents of at least this length.
        truncated_tokens: The corpus token count if every document is truncated to this length.
        quantile: The fraction of documents of at most this length.
        total_docs, total_tokens: Corpus-wide totals.
    """
    counts = (
        count_tokens(docs.select("text"), tokenizer)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    counts = truncate_lineage(counts).withColumn(
        "block", F.expr(f"n_tokens div {_LENGTHS_PER_BLOCK}")
    )
    tokens = F.col("n_tokens") * F.col("n_docs")

    later_blocks_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = counts.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")
    )
    block_totals = block_totals.select(
        "block",
        *[
            F.coalesce(F.sum(name).over(later_blocks_window), F.lit(0)).alias(
                f"later_{name}"
            )
            for name in ("docs", "tokens")
        ],
        *[
            F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ],
    )

    suffix_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        lookup_join(counts, block_totals, "block")
        .withColumn(
            "docs_at_least", F.col("later_docs") + F.sum("n_docs").over(suffix_window)
        )
        .withColumn(
            "tokens_at_least", F.col("later_tokens") + F.sum(tokens).over(suffix_window)
        )
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
            "total_docs",
            "total_tokens",
        )
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the retained and dropped tokens for each ``context_limit``."""
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    totals_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut"),
        F.expr(
            "max(if(n_tokens > context_limit, tokens_at_least - context_limit * docs_at_least, 0)) AS tokens_lost"
        ),
    )
    return totals_df.selectExpr(
        "context_limit",
        "docs_cut",
        "total_tokens - tokens_lost AS tokens_kept",
        "tokens_lost",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    exploded_df = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates_df = exploded_df.where(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    return candidates_df.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
