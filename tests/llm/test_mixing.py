from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dealertally.llm.mixing import Level, compute_leaf_budgets, mix_sources
from tests.llm.rows import (
    TextGenerator,
    sort_rows,
    table,
    collect_tuples,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = (
    Level("domain", {"web": 3, "books": 2, "spam": 0}),
    Level("lang", {"en": 0.6, "de": 0.3, ("books", "de"): 5}, default=0.1),
    Level("source"),
)


def compute_budgets(spark, available, levels, total, max_epochs):
    leaves = table(
        spark,
        "path array<string>, available long",
        [(list(path), n) for path, n in available.items()],
    )
    return {
        tuple(path): n
        for path, n in collect_tuples(
            compute_leaf_budgets(leaves, levels, total, max_epochs), "path", "budget"
        )
    }


def reference_budgets(capacities, budget, node=()):
    """Allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if len(node) == len(LEVELS):
        return {node: budget}
    level, children, budgets = LEVELS[len(node)], Counter(), {}
    for path, capacity in capacities.items():
        if path[: len(node)] == node:
            children[path[: len(node) + 1]] += capacity
    overrides = level.weights
    weights = {
        child: Fraction(
            str(overrides.get(child, overrides.get(child[-1], level.default)))
        )
        for child in children
    }
    while pending := [child for child in children if child not in budgets]:
        unit_budget = (budget - sum(budgets.values())) / sum(
            weights[child] for child in pending
        )
        capped = {
            child: children[child]
            for child in pending
            if children[child] <= unit_budget * weights[child]
        }
        budgets |= capped or {child: unit_budget * weights[child] for child in pending}
    return {
        leaf: n
        for child in budgets
        for leaf, n in reference_budgets(capacities, budgets[child], child).items()
    }


def test_redistributes_shortfall_to_siblings_before_parent_level(spark):
    available = {
        ("a", "x"): 10,
        ("a", "y"): 1000,
        ("b", "x"): 1000,
        ("b", "y"): 1000,
        ("c", "x"): 5,
        ("c", "y"): 15,
    }
    budgets = compute_budgets(
        spark, available, (Level("domain"), Level("source")), 420, 1
    )
    assert budgets == {
        ("a", "x"): 10,
        ("a", "y"): 190,
        ("b", "x"): 100,
        ("b", "y"): 100,
        ("c", "x"): 5,
        ("c", "y"): 15,
    }


def test_large_budgets_match_reference_and_sum_to_total(spark):
    rng = TextGenerator(1).dice
    paths = [
        (d, lang, s)
        for d in ("web", "books", None)
        for lang in ("en", "de", None)
        for s in "abcd"
    ]
    available = {path: rng.randrange(1, 10 ** rng.randint(11, 14)) for path in paths}
    total = sum(available.values())
    actual = compute_budgets(
        spark, available | {("spam", "en", "a"): 10**15}, LEVELS, total, 1.5
    )
    expected = reference_budgets(
        {path: n * 3 // 2 for path, n in available.items()}, total
    )
    assert sum(actual.values()) == total and actual.keys() == expected.keys()
    assert all(abs(actual[path] - expected[path]) < len(LEVELS) for path in actual)


def test_fills_leaf_budget_with_full_epochs_then_shortest_prefix(spark):
    generator = TextGenerator(2)
    leaves = [("web", "en", "hot")] * 12 + [
        ("web", "en", "b"),
        ("web", None, None),
        ("books", "de", "c"),
    ]
    rows = [
        (
            n,
            generator.text(generator.dice.randint(1, 30)),
            *generator.dice.choice(leaves),
        )
        for n in range(900)
    ]
    rows += [
        *rows[:40],
        (None, "no id", *leaves[0]),
        (900, None, *leaves[0]),
        (901, " ", *leaves[-1]),
    ]
    rows += [
        (902, generator.text(20_000), "spam", "en", "d"),
        (903, generator.text(9), None, None, None),
    ]
    docs = with_colliding_columns(table(spark, SCHEMA, rows))
    columns = ["domain", "lang", "source", "epoch", "order_key", "doc_id", "n_tokens"]

    rows_by_leaf = defaultdict(list)
    available = Counter()
    for row in sorted(
        collect_tuples(mix_sources(docs, LEVELS, 10**9, 3, seed=7), *columns),
        key=lambda row: row[3:5],
    ):
        rows_by_leaf[row[:3]].append(row)
    for _, text, *leaf in rows:
        available[tuple(leaf)] += len((text or "").split())
    assert {
        leaf: sum(row[-1] for row in leaf_rows)
        for leaf, leaf_rows in rows_by_leaf.items()
    } == {leaf: 3 * n for leaf, n in available.items() if leaf[0] != "spam"}
    epoch_orders = [
        [row[5] for row in rows_by_leaf[leaves[0]] if row[3] == epoch]
        for epoch in (0, 1)
    ]
    assert epoch_orders[0] != epoch_orders[1]

    expected = []
    for leaf, budget in compute_budgets(spark, available, LEVELS, None, 3).items():
        for row in rows_by_leaf[leaf]:
            if budget > 0 or row == expected[-1]:
                expected.append(row)
                budget -= row[-1]
    assert collect_tuples(
        mix_sources(docs.repartition(5), LEVELS, None, 3, seed=7), *columns
    ) == sort_rows(expected)


def test_sampling_depends_on_seed_and_supports_custom_token_counts(spark):
    docs = table(spark, SCHEMA, [(n, "", "web", "en", "a") for n in range(100)])
    sample_a, sample_b = (
        collect_tuples(
            mix_sources(docs, LEVELS[2:], 95, seed=seed, tokens=F.lit(10)), "doc_id"
        )
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 10 and sample_a != sample_b


def test_empty_corpus_returns_empty_mixture(spark):
    assert mix_sources(table(spark, SCHEMA, []), LEVELS).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Level("lang", {"en": -1})
