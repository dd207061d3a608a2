import random
from fractions import Fraction

import pytest

from dealertally.llm import crowds, line_dedup, screening
from dealertally.llm.line_dedup import dedup_lines
from tests.llm.rows import TextGenerator, documents, sort_rows, collect_tuples, words_of

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "removed_lines"]


def brute_force(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), []
        for line_index, line in enumerate(lines):
            if words := frozenset(words_of(line)):
                if any(
                    len(words & other) * denominator >= len(words | other) * numerator
                    for other in seen
                ):
                    removed.append(line_index)
                seen.add(words)
        cleaned = text and "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id] = doc_id, cleaned, len(lines), removed
    return sort_rows(results[doc_id] for doc_id, _ in rows)


def edge_cases():
    generator = TextGenerator(4)
    small_vocab_generator = TextGenerator(5, "a b")
    originals = [
        generator.text(length) for length in (4, 5, 9, 10, 20, 30, 55, 60, 120, 600)
    ]

    def generate_line():
        original = generator.dice.choice(originals)
        variant = generator.edited(
            original, generator.dice.randint(0, 2 + len(original) // 22)
        )
        return generator.dice.choice(
            [
                variant,
                variant,
                variant.upper(),
                small_vocab_generator.text(7),
                generator.text(12),
                "",
                " \r",
            ]
        )

    rows = [
        (
            doc_id,
            "\n".join(generate_line() for _ in range(generator.dice.randint(1, 8))),
        )
        for doc_id in range(200)
    ]
    long_text = generator.text(20_000)
    edge_case_texts = [
        None,
        "",
        "\n",
        "É\né\né",
        "p q r s\np q r s t\np q r s t u v",
        f"{long_text}\nx\n{generator.edited(long_text, 40)}",
    ]
    return [
        *rows,
        *rows[:3],
        *enumerate(edge_case_texts, start=200),
        (None, f"{originals[4]}\nhas no id"),
    ]


@pytest.mark.parametrize(
    ("threshold", "counters", "crowded"), [(0.8, 2**20, False), (0.6, 64, True)]
)
def test_removed_lines_match_brute_force(
    spark, monkeypatch, threshold, counters, crowded
):
    if crowded:
        monkeypatch.setattr(screening, "CROWDED", 20)
        monkeypatch.setattr(screening, "POSTINGS_PER_BUCKET", 30)
    rows = edge_cases()
    actual = dedup_lines(documents(spark, rows), threshold, counters)
    assert collect_tuples(actual, *RESULT_COLUMNS) == brute_force(rows, threshold)
    assert set(collect_tuples(actual, "doc", "_spare0", "`a.b`")) == {("theirs",) * 3}


def test_skew_handling_preserves_all_matches_for_small_vocabulary(spark, monkeypatch):
    for module in (screening, line_dedup):
        monkeypatch.setattr(module, "CROWDED", 10)
    for name, value in {
        "FEW_ASKERS": 2,
        "PAIRS_PER_TASK": 200,
        "POSTING_COST": 0,
    }.items():
        monkeypatch.setattr(crowds, name, value)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(24)]
    template = " ".join(f"field{i}" for i in range(20))
    lines = [" ".join(rng.sample(vocabulary, rng.randint(3, 16))) for _ in range(1_500)]
    lines += [
        " ".join(rng.sample("abcdefghijkl", rng.randint(4, 6))) for _ in range(300)
    ]
    lines += [
        " ".join([template, *(f"v{n}.{k}" for k in range(rng.randint(3, 6)))])
        for n in range(200)
    ]
    rng.shuffle(lines)
    rows = list(enumerate([*lines[:1_500], template, *lines[1_500:]]))
    assert collect_tuples(
        dedup_lines(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, 0.8)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison of these lines would generate 200 million pairs."""
    boilerplate = " ".join(f"w{i}" for i in range(11))
    lines = [f"{boilerplate} visitor{i}" for i in range(20_000)]
    docs = documents(
        spark, [(1, "\n".join(lines[:10_000])), (2, "\n".join(lines[10_000:]))]
    )
    assert collect_tuples(dedup_lines(docs), "doc_id", "text") == [
        (1, lines[0]),
        (2, ""),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_is_unchanged(spark, rows):
    assert collect_tuples(dedup_lines(documents(spark, rows)), *RESULT_COLUMNS) == [
        (*row, 1, []) for row in rows
    ]
