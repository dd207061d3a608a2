import math
from fractions import Fraction

import pytest
import sentencepiece
import tokenizers

from dealertally.llm.token_counts import (
    count_tokens,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from dealertally.llm.vocabulary import resolve_vocabulary_path
from tests.llm.rows import TextGenerator, documents, sort_rows, collect_tuples

TEXT_GENERATOR = TextGenerator(5)
TEXTS = [
    *(
        TEXT_GENERATOR.text(TEXT_GENERATOR.dice.choice([1, 2, 3, 40, 200, 400]))
        for _ in range(60)
    ),
    *[
        None,
        "",
        "",
        "<|endoftext|>",
        "Zoë's 😀\r\n\n  x \n",
        "a" + " " * 12_000 + "b\n" * 3,
        TEXT_GENERATOR.text(30_000),
    ],
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]


@pytest.fixture(scope="module")
def lengths():
    """Return sorted reference token counts, computed independently by `tokenizers` with the same vocabulary."""
    tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in ROWS
    )


@pytest.fixture(scope="module")
def histogram(spark):
    return compute_length_histogram(documents(spark, ROWS))


def test_histogram_matches_reference_counts(histogram, lengths):
    def build_expected_row(length):
        tail_lengths = [n for n in lengths if n >= length]
        truncated_total = sum(min(n, length) for n in lengths)
        cumulative_fraction = sum(n <= length for n in lengths) / len(lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            truncated_total,
            cumulative_fraction,
            len(lengths),
            sum(lengths),
        )

    assert collect_tuples(histogram, "*") == sort_rows(
        map(build_expected_row, set(lengths))
    )


def test_truncation_totals_and_quantiles_match_reference(histogram, lengths):
    limits = [0, 1, 7, lengths[40], 1024, 10**9]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert collect_tuples(
        compute_truncation_totals(histogram, limits), "*"
    ) == sort_rows(
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    )
    assert collect_tuples(
        compute_length_quantiles(histogram, quantiles), "*"
    ) == sort_rows(
        (
            quantile,
            lengths[max(math.ceil(Fraction(str(quantile)) * len(lengths)) - 1, 0)],
        )
        for quantile in quantiles
    )


def test_counts_match_sentencepiece_and_huggingface_tokenizers(spark, lengths):
    docs = documents(spark, ROWS)
    sentencepiece_path = str(resolve_vocabulary_path(None, "piece_bpe_32k.model"))
    processor = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_path)
    sentencepiece_lengths = sorted(
        len(processor.encode(text or "")) for _, text in ROWS
    )
    for path, expected in {
        sentencepiece_path: sentencepiece_lengths,
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json")): lengths,
    }.items():
        assert (
            sorted(
                length
                for (length,) in collect_tuples(count_tokens(docs, path), "n_tokens")
            )
            == expected
        )


def test_counts_tokens_in_long_runs_of_repeated_characters(spark):
    docs = documents(spark, [(1, "\t" * 1_100_000 + "x"), (2, "\x01" * 1_100_000)])
    assert collect_tuples(count_tokens(docs), "doc_id", "n_tokens") == [
        (1, 1_100_001),
        (2, 1_100_000),
    ]


def test_empty_corpus_returns_empty_histogram_and_totals(spark):
    histogram = compute_length_histogram(documents(spark, []))
    assert histogram.isEmpty() and compute_truncation_totals(histogram, [8]).isEmpty()
