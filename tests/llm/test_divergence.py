import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealertally.llm import divergence, iceberg
from dealertally.llm.divergence import audit_sources
from dealertally.llm.iceberg import (
    FIRST_PREFIX_BYTES,
    refine_prefixes,
    build_partial_term_counts,
)
from dealertally.sources.scratch import ScratchFolder
from tests.llm.rows import (
    TextGenerator,
    sort_rows,
    lower_ascii,
    table,
    collect_tuples,
    with_colliding_columns,
)

SCHEMA = "text string, lang string, source string"


def tokenize(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def corpus():
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "Sch ung Éi é да 😀 k9o"),
    }
    rows = [
        (gen.text(40), lang, f"s{i % 7}")
        for lang, gen in generators.items()
        for i in range(60)
    ]
    rows += [("x" * 300 + suffix, "aa", "s1") for suffix in ("", "", "", "y", "y")]
    rows += [
        (None, "aa", "silent"),
        ("", "aa", None),
        ("12 + 3", "aa", ""),
        (TextGenerator(3).text(50_000), "aa", "long"),
    ]
    rows += [("b a é", None, "one")] * 3 + [("z " * 50, "", "two")] * 3
    return rows + [
        ("rare words", "cc", "one"),
        ("only here", "cc", "two"),
        ("alone", "dd", "one"),
    ]


def brute_force(rows, min_docs, top_terms):
    docs = [(tokenize(text), lang or "", source or "") for text, lang, source in rows]
    for lang in {lang for _, lang, _ in docs}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in docs if doc_lang == lang
        ]
        doc_freq = Counter(term for terms, _ in lang_docs for term in set(terms))
        vocab = {term for term, count in doc_freq.items() if count >= min_docs}
        source_counts = {source: Counter() for _, source in lang_docs}
        for terms, source in lang_docs:
            source_counts[source].update(term for term in terms if term in vocab)
        freqs = {
            name: {
                term: 1
                + 10**9 * (counts[term] + 5) // (counts.total() + 5 * len(vocab))
                for term in vocab
            }
            for name, counts in {
                **source_counts,
                None: sum(source_counts.values(), Counter()),
            }.items()
        }
        for source, counts in source_counts.items():
            p, other_sources = freqs[source], source_counts.keys() - {source}
            distances = {
                other: sum(abs(p[term] - freqs[other][term]) for term in vocab)
                for other in other_sources
            }
            terms = {
                term: p[term] - freqs[None][term]
                for term in counts
                if p[term] > freqs[None][term]
            }
            for part, scores, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                )


@pytest.mark.parametrize(
    "words", [iceberg.MAX_SIEVE_WORDS, 2], ids=["sparse sieve", "overfull sieve"]
)
def test_each_level_filters_prefixes_by_document_frequency(spark, monkeypatch, words):
    monkeypatch.setattr(iceberg, "MAX_SIEVE_WORDS", words)
    rows = [(text or "", lang or "", "") for text, lang, _ in corpus()]
    with ScratchFolder(spark) as scratch:
        partial_counts = build_partial_term_counts(
            table(spark, SCHEMA, rows).repartition(3), scratch
        )
        levels = [
            collect_tuples(prefixes_df, "*")
            for prefixes_df in refine_prefixes(partial_counts, 3, scratch)
        ]
    for level, actual in enumerate(levels):
        width = FIRST_PREFIX_BYTES << level
        min_length = width // 2 if level else 0
        doc_freq = Counter(
            (lang, prefix)
            for text, lang, _ in rows
            for prefix in {
                term[:width]
                for term in map(str.encode, tokenize(text))
                if len(term) >= min_length
            }
        )
        assert actual == sort_rows(
            (*key, count, len(key[1]) < width)
            for key, count in doc_freq.items()
            if count >= 3
        )
    assert levels[-2:] == [
        [("aa", b"x" * 256, 5, False)],
        [("aa", b"x" * 300, 3, True)],
    ]


@pytest.mark.parametrize(
    ("sources", "terms"),
    [(128, 4_096), (2, 100)],
    ids=["one tile", "many tiles and blocks"],
)
def test_audit_matches_brute_force(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    monkeypatch.setattr(iceberg, "MAX_SIEVE_WORDS", sources)
    docs = (
        with_colliding_columns(table(spark, SCHEMA, corpus()))
        .selectExpr("*", "1 AS term", "2 AS value")
        .repartition(3)
    )
    actual = collect_tuples(audit_sources(docs, min_docs=3, top_terms=4), "*")
    assert actual == sort_rows(brute_force(corpus(), 3, 4))
    assert ("cc", "one", "pair", "two", 0, 1) in actual
    assert [(row[3], row[5]) for row in actual if row[:3] == ("", "one", "term")] == [
        ("a", 1),
        ("b", 2),
        ("é", 3),
    ]


def test_counting_short_frequent_terms_uses_bounded_memory():
    batch = pa.record_batch(
        {
            "text": ["a b " * 500] * 4_000,
            "lang": ["aa"] * 4_000,
            "source": ["s"] * 4_000,
        }
    )
    tracemalloc.start()
    try:
        partial_counts = list(iceberg._count_batch_terms(iter([batch])))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    entries = pa.concat_tables(iceberg._deserialize_entries(partial_counts)).to_pylist()
    assert sum(entry["counts"][0] for entry in entries) == 4_000_000
    assert sum(entry["docs"][0] for entry in entries) == 8_000
    assert peak_bytes < 64 * 2**20


def test_flushing_partial_counts_does_not_change_audit(spark, monkeypatch):
    monkeypatch.setattr(iceberg, "_ROWS_PER_SUM", 1)
    monkeypatch.setattr(iceberg, "_TALLY_BYTES", 4_096)
    actual = collect_tuples(
        audit_sources(
            table(spark, SCHEMA, corpus()).coalesce(1), min_docs=3, top_terms=4
        ),
        "*",
    )
    assert actual == sort_rows(brute_force(corpus(), 3, 4))


def test_smoothed_frequency_is_exact_for_large_counts(spark):
    count = 3 * 10**13 + 1
    total = 9 * 10**13 + 7
    n_terms = 10**8
    counts_df = table(
        spark, "count long, total long, n_terms long", [(count, total, n_terms)]
    )
    actual = counts_df.select(
        divergence._smoothed_frequency(F.col("count"), "total", 5)
    ).first()[0]
    assert actual == 1 + 10**9 * (count + 5) // (total + 5 * n_terms)


def test_empty_input_returns_empty_audit(spark):
    audit = audit_sources(table(spark, SCHEMA, []))
    assert audit.isEmpty() and audit.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]
