import itertools
from fractions import Fraction

import numpy as np
import pytest

from dealertally.llm import minhash
from dealertally.llm.minhash import (
    Banding,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.rows import TextGenerator, documents, sort_rows, collect_tuples, words_of


def brute_force(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= Fraction(
            str(threshold)
        ) * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    )


def edge_cases():
    generator = TextGenerator(3)
    original = generator.text(120)
    shared_prefix = generator.text(70)
    edit_chain = [generator.text(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    distinct_words = [f"w{i}" for i in range(22)]
    long_text = generator.text(30_000)
    texts = [
        *(generator.edited(original, generator.dice.randint(0, 7)) for _ in range(150)),
        *(
            f"{shared_prefix} {generator.text(generator.dice.randint(1, 25))}"
            for _ in range(80)
        ),
        *edit_chain,
        *(generator.text(generator.dice.randint(1, 60)) for _ in range(40)),
        *(" ".join(distinct_words[:length]) for length in (22, 19, 16)),
        *[
            None,
            "",
            " \t",
            "One",
            "one",
            "one two",
            "ONE\r\ntwo",
            "É",
            "é",
            "a a a a",
            "a a a a a a a a",
        ],
        *[long_text, generator.edited(long_text, 50), long_text[: len(long_text) // 2]],
    ]
    generator.dice.shuffle(texts)
    return [*enumerate(texts), *list(enumerate(texts))[:5]]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force(spark, width, threshold):
    rows = edge_cases()
    actual = find_near_duplicate_groups(documents(spark, rows), width, threshold)
    assert collect_tuples(actual, "*") == brute_force(rows, width, threshold)


def test_multiple_passes_find_all_sparse_matches_in_hot_bucket_without_original(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "FIRST_PARTNERS", 8)
    generator, rows = TextGenerator(11), []
    original = generator.text(100).split()
    for doc_id in range(400):
        edit_positions = generator.dice.sample(
            range(100), generator.dice.choice([2, 2, 3])
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    f"x{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(original)
                ),
            )
        )
    expected = brute_force(rows, 3, 0.85)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 380
    assert (
        collect_tuples(find_near_duplicate_groups(documents(spark, rows), 3, 0.85), "*")
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = TextGenerator(1).text(50)
    other_text = TextGenerator(2).text(50)
    docs = documents(
        spark,
        [
            (None, text),
            (4, text),
            (4, text),
            (9, f"{text} x"),
            (None, other_text),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text") == sort_rows(
        [(4, text), (None, other_text), (5, None), (6, "")]
    )


def test_crafted_hash_collisions_are_not_grouped(spark):
    # Synthetic words crafted to collide under a fixed hash function.
    docs = documents(spark, [(1, "0\u04300=ÿ"), (2, "볅1wË!")])
    assert collect_tuples(find_near_duplicate_groups(docs), "component_id") == [
        (1,),
        (2,),
    ]


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_half_key_collision_rate_is_consistent_with_false_negative_bound():
    banding = Banding.reaching(0.85, 1e-6)
    n_pairs = 3_000
    shingles = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 40), dtype=np.uint64
    )
    left_keys, right_keys = (
        banding.half_keys(subset.ravel(), np.full(n_pairs, 37))
        for subset in (shingles[:, 3:], shingles[:, :-3])
    )
    match_counts = (left_keys == right_keys).sum(axis=1)
    match_probability = 0.85**banding.rows
    assert (
        banding.halves == 16 and 2 * (1 - match_probability) ** banding.halves <= 1e-6
    )
    assert match_counts.mean() == pytest.approx(32 * match_probability, rel=0.02)
    assert match_counts.var() == pytest.approx(
        32 * match_probability * (1 - match_probability), rel=0.1
    )
