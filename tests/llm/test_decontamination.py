import re

import pytest

from dealertally.llm import bloom
from dealertally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.rows import (
    TextGenerator,
    documents,
    sort_rows,
    lower_ascii,
    table,
    collect_tuples,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(rows, items, changed_words):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if sum(
                    map(str.__ne__, window, words[start : start + 10])
                ) <= changed_words * (len(window) == 10):
                    hits.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        return (
            doc_id,
            len(words),
            len(hits),
            sorted(hits),
            sorted(map(str, matched_ids - {None})),
            bool(hits),
        )

    tokenized = [(item_id, tokenize(text)) for item_id, text in items if tokenize(text)]
    windows = {
        (item_id, tuple(words[i : i + 10]))
        for item_id, words in tokenized
        for i in range(max(len(words) - 9, 1))
    }
    return sort_rows(build_expected_row(*row) for row in rows)


def edge_cases():
    gen = TextGenerator(6)
    texts = [gen.text(length) for length in (25, 14, 11, 10, 9, 3)]
    items = [
        *enumerate(texts, start=7),
        (7, texts[0]),
        (2, texts[1]),
        (None, "Two WORDS"),
        (3, "Éa"),
        (4, "na " * 12),
    ]
    items += [(5, None), (6, " ... ")]

    def sample_fragment():
        words = gen.dice.choice(texts).split()
        excerpt = " ".join(words[gen.dice.randint(0, 2) :][: gen.dice.randint(8, 25)])
        return gen.dice.choice(
            [
                excerpt,
                excerpt.upper().replace(" ", ",\n_"),
                gen.edited(excerpt, 1),
                gen.text(8),
            ]
        )

    rows = [
        (doc_id, " ".join(sample_fragment() for _ in range(gen.dice.randint(1, 3))))
        for doc_id in range(120)
    ]
    edge_texts = [
        None,
        "",
        "two",
        "words two",
        "two-words",
        "éa",
        "Éa😀",
        "x Éa",
        "na " * 9,
        "na " * 30,
    ]
    edge_texts.append(f"{gen.text(12_000)} {texts[3]}")
    return [
        *rows,
        *rows[:3],
        *enumerate(edge_texts, start=120),
        (None, texts[2]),
        (None, "clean"),
    ], items


@pytest.mark.parametrize(
    ("changed_words", "filter_words"), [(0, bloom.MAX_WORDS), (1, 2)]
)
def test_hits_match_brute_force_sliding_window(
    spark, monkeypatch, changed_words, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rows, items = edge_cases()
    benchmark = with_colliding_columns(table(spark, ITEMS_SCHEMA, items))
    result_df = find_contamination(
        documents(spark, rows), benchmark, changed_words=changed_words
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "flatten(transform(hit_spans, span -> sequence(span.start, span.end - 1)))",
        "item_ids",
        "contaminated",
    )
    assert collect_tuples(result_df, "*") == brute_force(rows, items, changed_words)


def test_long_item_matches_last_window_but_not_partial_window(spark):
    words = [f"w{i}" for i in range(50_000)]
    docs = documents(spark, [(1, " ".join(words[-10:])), (2, " ".join(words[500:509]))])
    result_df = find_contamination(
        docs, table(spark, ITEMS_SCHEMA, [(7, " ".join(words))])
    )
    assert collect_tuples(result_df, "doc_id", "n_hit", "item_ids") == [
        (1, 10, ["7"]),
        (2, 0, []),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            (1, "It is A leak."),
            (1, "it is clean"),
            (None, "a leak"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, "a leak")]))
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "text") == [
        (1, "it is clean"),
        (2, None),
        (2, None),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_tuples(
        result_df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    ) == [(2, 0, [], [], False)]
    assert find_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "item")])
    ).isEmpty()
