"""Language identification with one unigram model per language over a fixed public vocabulary.

A model assigns each subword piece a probability, and a text's likelihood is the sum over all its segmentations,
computed with the forward algorithm. The probabilities are fitted by expectation maximisation (Kudo, Subword
Regularization, 2018); the vocabulary itself never changes. Text is split into lowercased words, each prefixed
with a space. Pieces never cross word boundaries, so each distinct word is scored only once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.llm.batches import reduce_segments, words
from dealertally.llm.corpus import (
    WORD_PATTERN,
    broadcast,
    configure_corpus_session,
    text_or_empty,
    with_struct_fields,
    workspace,
)
from dealertally.llm.lattice import Lattice, VocabularyTrie
from dealertally.llm.vocabulary import read_ranks, resolve_vocabulary_path

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# Limit on pieces times languages. Bounds the size of the broadcast model, at four bytes per cell.
MAX_MODEL_CELLS = 2**25
_LATTICE_CELLS = 2**20
# Probability mass that each language distributes uniformly over all pieces.
_SMOOTHING = 1e-3
# Expected counts are summed as integer multiples of this, so that the model does not depend on task order.
_COUNT_UNIT = 1e-4
_LETTER_PATTERN = r"\p{L}"
# Numbers, addresses and markup carry no language signal, so the goodness-of-fit test ignores them.
_PLAIN_WORD_PATTERN = r"^[A-Za-z\x{80}-\x{10FFFF}]+[.,;:!?]?$"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models: ``log_probabilities`` is (pieces, languages) and ``log_priors`` is (languages,)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    pieces: VocabularyTrie
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array, test_fit: bool = False) -> pa.StructArray:
        """Predict ``lang_pred`` and ``score``. With ``test_fit``, texts that fail the fit test are undetermined.

        To pass, a text's plain words must be at least as likely under its best language as under a uniform model.
        """
        rows, ids, unique_words = words(texts)
        words_per_text = np.bincount(rows, minlength=len(texts))
        models = self.log_probabilities
        if test_fit:
            models = np.column_stack(
                [models, np.full(len(models), -np.log(len(models)), models.dtype)]
            )
        word_scores = np.zeros((models.shape[1], len(unique_words)))
        for chunk, lattice in _iter_lattices(
            self.pieces, unique_words, models.shape[1]
        ):
            word_scores[:, chunk] = lattice.log_likelihoods(models).T
        text_scores = [
            reduce_segments(np.add, scores[ids], words_per_text)
            for scores in word_scores[: len(self.languages)]
        ]
        log_joint = np.column_stack(text_scores) + self.log_priors
        best = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        is_determined = pc.match_substring_regex(texts, _LETTER_PATTERN)
        if test_fit:
            is_plain = pc.match_substring_regex(
                unique_words, _PLAIN_WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
            log_ratios = (word_scores - word_scores[-1]) * is_plain
            is_determined = pc.and_(
                is_determined,
                reduce_segments(np.add, log_ratios[best[rows], ids], words_per_text)
                >= 0,
            )
        language = pc.if_else(
            is_determined, pa.array(self.languages).take(best), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [language, pc.if_else(is_determined, posterior, 0.0)],
            ["lang_pred", "score"],
        )


def _iter_lattices(
    trie: VocabularyTrie, unique_words: pa.Array, num_models: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a slice and lattice per chunk of consecutive words, sized to limit memory for ``num_models`` models."""
    prefixed_words = b" " + pc.utf8_lower(unique_words).cast(
        pa.large_binary()
    ).to_numpy(zero_copy_only=False)
    chunk_ids = (
        np.cumsum(pc.binary_length(unique_words).to_numpy() + 1)
        * max(num_models, 4)
        // _LATTICE_CELLS
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(prefixed_words)], strict=False):
        yield slice(start, end), Lattice(trie, prefixed_words[start:end])


def _compute_expected_counts(
    word_counts: DataFrame, broadcast_trie: Broadcast, log_probabilities: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one E-step; return the expected counts per piece and language, and the total log-likelihood."""
    broadcast_models = broadcast(word_counts.sparkSession, log_probabilities)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                model, weights = (
                    broadcast_models.value[:, language],
                    language_batch["count"].to_numpy(),
                )
                lattices = _iter_lattices(
                    broadcast_trie.value, language_batch["word"], 1
                )
                sums = sum(
                    np.append(*lattice.expected_counts(model, weights[chunk]))
                    for chunk, lattice in lattices
                )
                units = np.rint(sums / _COUNT_UNIT).astype(np.int64)
                rows = np.flatnonzero(units)
                yield pa.record_batch(
                    {
                        "row": rows,
                        "language": np.full(len(rows), language),
                        "units": units[rows],
                    }
                )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "row long, language long, units long"
    )
    totals = (
        partial_counts.groupBy("row", "language")
        .agg(F.sum("units").alias("units"))
        .toArrow()
    )
    broadcast_models.destroy()
    # The row after the last piece holds each language's log-likelihood.
    sums = np.zeros((len(log_probabilities) + 1, log_probabilities.shape[1]))
    sums[totals["row"].to_numpy(), totals["language"].to_numpy()] = (
        totals["units"].to_numpy() * _COUNT_UNIT
    )
    return sums[:-1], sums[-1].sum()


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: str | None = None,
    texts_per_language: int = 5_000,
    tolerance: float = 2e-3,
) -> LanguageModel:
    """Fit a model to the rows with a non-null ``lang`` and at least one letter in ``text``.

    Priors come from all such rows. Piece probabilities come from a sample of about ``texts_per_language``
    distinct texts per language, selected by text hash. Fitting stops once an iteration's relative improvement
    in log-likelihood no longer exceeds ``tolerance``. ``vocabulary`` is a ``.tiktoken`` file.
    """
    trie = VocabularyTrie(
        list(
            read_ranks(
                resolve_vocabulary_path(vocabulary, DEFAULT_VOCABULARY).read_bytes()
            )
        )
    )
    training_docs = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    training_docs = training_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    lang_stats = training_docs.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    lang_stats = sorted(lang_stats.limit(MAX_MODEL_CELLS // len(trie) + 1).collect())
    if len(lang_stats) * len(trie) > MAX_MODEL_CELLS:
        raise ValueError(
            f"lang has more than {len(lang_stats) - 1} values, too many for one model"
        )
    languages = tuple(stats.lang for stats in lang_stats)
    row_counts = np.array([stats.rows for stats in lang_stats])
    log_probabilities = np.full(
        (len(trie), len(lang_stats)), -np.log(len(trie)), np.float32
    )
    if not languages:
        return LanguageModel((), row_counts, trie, log_probabilities)

    sample_fractions = F.lit([texts_per_language / stats.texts for stats in lang_stats])
    sample = (
        training_docs.select(
            (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).alias(
                "language"
            ),
            "text",
        )
        .where(
            F.pmod(F.xxhash64("text"), F.lit(2**40))
            < sample_fractions[F.col("language")] * 2**40
        )
        .distinct()
        .select(
            "language",
            F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias(
                "word"
            ),
        )
    )
    with workspace(labelled_docs.sparkSession) as scratch:
        word_counts = scratch.keep(sample.groupBy("language", "word").count())
        broadcast_trie = broadcast(labelled_docs.sparkSession, trie)
        prev_log_likelihood, gain = -np.inf, np.inf
        while gain > tolerance:
            counts, log_likelihood = _compute_expected_counts(
                word_counts, broadcast_trie, log_probabilities
            )
            smoothed = (1 - _SMOOTHING) * counts / np.maximum(
                counts.sum(axis=0), 1
            ) + _SMOOTHING / len(trie)
            log_probabilities = np.log(smoothed).astype(np.float32)
            prev_log_likelihood, gain = log_likelihood, (
                log_likelihood - prev_log_likelihood
            ) / (1 - log_likelihood)
    return LanguageModel(
        languages, np.log(row_counts / row_counts.sum()), trie, log_probabilities
    )


def _with_predictions(
    docs: DataFrame, model: LanguageModel, test_fit: bool
) -> DataFrame:
    configure_corpus_session(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (broadcast_model.value.predict(texts, test_fit) for texts in batches)
        # Release pooled memory, since this worker may stay idle while other workers run later stages.
        pa.default_memory_pool().release_unused()

    return with_struct_fields(docs, predict(text_or_empty()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of each full text, and its posterior as ``score``.

    Only ``text`` is used. Null texts, texts without letters, and all texts if the model has no languages
    get ``und`` and 0. Ties go to the first language by name. No rows are dropped.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return _with_predictions(docs, model, test_fit=False)


def filter_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose predicted language scores at least ``min_score``, and write that language to ``lang``.

    The posterior only compares the trained languages, so the best one must also beat a uniform baseline, which
    rejects other scripts and noise. Null texts and texts without letters are dropped; long texts are scored in full.
    A model with no languages rejects only texts without letters.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(_LETTER_PATTERN))
    predictions = _with_predictions(
        docs.select(F.struct("*").alias("row"), "text"), model, test_fit=True
    )
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return accepted.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")
