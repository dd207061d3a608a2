import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealertally.llm import lattice
from dealertally.llm.language_id import (
    filter_languages,
    fit_language_model,
    identify_languages,
)
from dealertally.llm.lattice import Lattice, VocabularyTrie
from dealertally.llm.queries import predicted_languages, read_table
from tests.llm.rows import (
    TextGenerator,
    sort_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)

PIECES = VocabularyTrie(
    [b"ab", b"abc", b"bc", b"ca", b"aa", b"aaaa", b"cabc", "é".encode()]
)
MODELS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T)
WORDS = st.lists(
    st.text("abcdé", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
)

# Three synthetic languages.
TEXT_GENERATORS = {
    "aa": TextGenerator(1),
    "bb": TextGenerator(2, "sch ung ei ch ber keit ö zu"),
    "cc": TextGenerator(3, "да не ли ко ра ст"),
}
SCHEMA = "doc_id long, text string, lang string"


def segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PIECES.spellings:
            yield from (
                [PIECES.spellings.index(word[:end]), *rest]
                for rest in segmentations(word[end:])
            )


@given(WORDS)
def test_forward_pass_sums_over_all_segmentations(words):
    expected = [
        np.log(
            sum(
                np.exp(MODELS[piece_ids].sum(axis=0))
                for piece_ids in segmentations(word)
            )
        )
        for word in words
    ]
    np.testing.assert_allclose(Lattice(PIECES, words).log_likelihoods(MODELS), expected)


@given(WORDS)
def test_expected_counts_weight_segmentations_by_posterior(words):
    model = MODELS[:, 0]
    expected = np.zeros(len(PIECES))
    expected_log_likelihood = 0
    for weight, word in enumerate(words, start=1):
        total = sum(
            math.exp(model[piece_ids].sum()) for piece_ids in segmentations(word)
        )
        expected_log_likelihood += weight * math.log(total)
        for piece_ids in segmentations(word):
            np.add.at(
                expected, piece_ids, weight * math.exp(model[piece_ids].sum()) / total
            )
    counts, log_likelihood = Lattice(PIECES, words).expected_counts(
        model, np.arange(1, len(words) + 1)
    )
    np.testing.assert_allclose(counts, expected)
    assert log_likelihood == pytest.approx(expected_log_likelihood)


@given(
    st.lists(
        st.text("aaabcé", min_size=1, max_size=60).map(str.encode),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 9),
)
def test_blockwise_summation_matches_baseline(words, length_threshold):
    baseline = Lattice(PIECES, words)
    weights = np.arange(1, len(words) + 1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lattice, "LONG_STRETCH", length_threshold)
        blockwise = Lattice(PIECES, words)
    np.testing.assert_allclose(
        blockwise.log_likelihoods(MODELS), baseline.log_likelihoods(MODELS)
    )
    np.testing.assert_allclose(
        *(
            np.append(*variant.expected_counts(MODELS[:, 0], weights))
            for variant in (blockwise, baseline)
        )
    )


def test_long_word_log_likelihood_matches_forward_recurrence():
    size, model = 200_003, MODELS[:, 0]
    log_probs = {n: model[PIECES.spellings.index(b"a" * n)] for n in (1, 2, 4)}
    log_sums = [0.0]
    for end in range(1, size + 1):
        terms = (
            math.exp(log_sums[-n] + log_prob - log_sums[-1])
            for n, log_prob in log_probs.items()
            if n <= end
        )
        log_sums.append(log_sums[-1] + math.log(sum(terms)))
    counts, log_likelihood = Lattice(PIECES, [b"a" * size]).expected_counts(
        model, np.ones(1)
    )
    assert log_likelihood == pytest.approx(log_sums[-1], rel=1e-9)
    assert counts @ list(map(len, PIECES.spellings)) == pytest.approx(size)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generator.text(40), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for n in range(30)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, "no label", None),
        rows[0],
    ]
    return fit_language_model(
        with_colliding_columns(table(spark, SCHEMA, rows + edge_case_rows)),
        texts_per_language=20,
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    cases = [
        (generator.text(6), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(20)
    ]
    mostly_cc = (
        TEXT_GENERATORS["aa"].text(5_000) + " " + TEXT_GENERATORS["cc"].text(60_000)
    )
    cases += [
        (mostly_cc, "cc"),
        (TEXT_GENERATORS["bb"].text(9).upper(), "bb"),
        ("keit" * 20_000, "bb"),
        cases[0],
    ]
    cases += [(None, "und"), ("", "und"), (" \n", "und"), ("12 + 3 = 😀", "und")]
    docs = with_colliding_columns(
        table(spark, SCHEMA, [(None, text, lang) for text, lang in cases])
    )
    actual = collect_tuples(
        identify_languages(docs, model), "lang", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb", "cc") and len(actual) == len(cases)
    for lang, predicted, score in actual:
        assert predicted == lang and (score == 0 if lang == "und" else 0.9 < score <= 1)


def test_filter_relabels_retained_documents(spark, model):
    docs = with_colliding_columns(
        table(
            spark,
            SCHEMA,
            [(1, "keitung zuber", "aa"), (2, "...", "aa"), (3, "кора", None)],
        )
    )
    filtered = filter_languages(docs, model)
    assert filtered.columns == docs.columns
    assert collect_tuples(filtered, "doc_id", "lang", "score") == [
        (1, "bb", "theirs"),
        (3, "cc", "theirs"),
    ]


def test_filter_rejects_unknown_scripts_and_noise_regardless_of_posterior(spark, model):
    # The noise and the token are synthetic test data.
    unknown = [
        "مرحبا بالعالم كيف حالك",
        "Καλημέρα σε όλο τον κόσμο",
        "今天天气很好。",
        "qwjxz fhgqp zxqvw jjqkx",
    ]
    known = [
        "kato mira token=0f9e8d7c6b5a49382716f5e4d3c2b1a0 +44 20 7946 0000",
        "Kato.",
    ]
    docs = table(spark, SCHEMA, [(0, text, None) for text in unknown + known])
    assert collect_tuples(filter_languages(docs, model), "text") == sort_rows(
        (text,) for text in known
    )


def test_predictions_match_brute_force_marginalization(model):
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(model.pieces.spellings)
    }
    probabilities = np.exp(model.log_probabilities.astype(float))

    def compute_likelihood(word):
        prefix_ends = (
            end for end in range(1, len(word) + 1) if word[:end] in piece_to_id
        )
        return (
            sum(
                probabilities[piece_to_id[word[:end]]] * compute_likelihood(word[end:])
                for end in prefix_ends
            )
            if word
            else 1
        )

    texts = ["ka", "De zu\nde", "ne не ei", "x", "Keit  to да."]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        joint = np.exp(model.log_priors) * math.prod(
            compute_likelihood(f" {word}".encode()) for word in text.lower().split()
        )
        assert prediction["lang_pred"] == model.languages[joint.argmax()]
        assert prediction["score"] == pytest.approx(joint.max() / joint.sum())


def test_breaks_language_ties_alphabetically(spark):
    docs = table(spark, SCHEMA, [(1, "kato mira", "zz"), (2, "kato mira", "yy")])
    assert (
        collect_tuples(
            identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )


def test_untrained_model_predicts_undetermined_and_keeps_non_empty_texts(spark, model):
    empty = table(spark, SCHEMA, [])
    docs = table(spark, SCHEMA, [(1, "kato", None), (2, "", None)])
    untrained = fit_language_model(empty)
    assert (
        collect_tuples(identify_languages(docs, untrained), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_tuples(filter_languages(docs, untrained), "doc_id") == [(1,)]
    assert identify_languages(empty, model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    labelled = predicted_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = sort_rows(
        collect_tuples(labelled.where("held_out"), "lang", "lang_pred")
    )
    assert len(held_out) > 100 and sum(
        lang == predicted for lang, predicted in held_out
    ) >= 0.99 * len(held_out)
