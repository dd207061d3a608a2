"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealertally.operators.components import connected_components
from dealertally.operators.hierarchy import ancestors
from dealertally.operators.merge import insert_missing, update_matched, upsert
from dealertally.operators.numbering import MAX_WINDOW_ROWS, with_row_number_and_totals
from dealertally.sources.scratch import ScratchFolder
from tests.tables import values


@pytest.fixture
def frame(spark):
    return lambda names, rows: spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=names.split())
    )


def test_insert_missing_keeps_source_duplicates_and_matches_null_keys(frame):
    target_df = frame("k v", [("a", 1), (None, 2)])
    source_df = frame("k v", [("a", 3), (None, 4), ("b", 5), ("b", 5)])
    assert values(insert_missing(target_df, source_df, ["k"])) == [
        (None, 2),
        ("a", 1),
        ("b", 5),
        ("b", 5),
    ]


def test_upsert_updates_existing_and_inserts_new_rows(frame):
    merged_df = upsert(
        frame("k v", [("a", 9), ("b", 2)]), frame("v k", [(1, "a"), (3, "c")]), ["k"]
    )
    assert values(merged_df) == [("a", 1), ("b", 2), ("c", 3)]


def test_update_matched_does_not_fan_out_on_duplicate_keys(frame):
    result = update_matched(
        frame("k v", [("a", 1), ("b", 2)]),
        frame("k", [("a",), ("a",)]),
        ["k"],
        {"v": F.lit(0)},
    )
    assert values(result) == [("a", 0), ("b", 2)]


@pytest.mark.parametrize(
    "largest_group", [500, MAX_WINDOW_ROWS + 1], ids=["one window", "sorted slices"]
)
def test_both_numbering_strategies_match_reference(frame, largest_group):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), place, rng.randrange(9))
        for place in rng.sample(range(9000), 500)
    ]
    numbered_df = with_row_number_and_totals(
        frame("k place v", rows),
        ["k"],
        [F.desc("place")],
        "n",
        {"sum": F.col("v")},
        largest_group,
    )
    assert Counter(values(numbered_df)) == Counter(
        (
            key,
            place,
            v,
            sum(k == key and p >= place for k, p, _ in rows),
            sum(w for k, _, w in rows if k == key),
        )
        for key, place, v in rows
    )


def _reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, label) for node, label in labels.items() if node != label)


def test_connected_components_on_chain_star_and_random_graphs(spark, frame):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 700)],
        *[(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)],
        (2000, 2000),
    ]
    with ScratchFolder(spark) as scratch:
        assert values(
            connected_components(frame("a b", edges), scratch)
        ) == _reference_components(edges)
        assert len(scratch.names(scratch.folder)) < 15


def test_ancestors_stop_at_unknown_parents_and_cycles(frame):
    hierarchy_df = frame("id up", [(1, 2), (2, 3), (3, 2), (4, 99), (5, None), (6, 6)])
    assert values(ancestors(hierarchy_df, "id", "up")) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 2),
        (2, 2, 0),
        (2, 3, 1),
        (3, 2, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
        (6, 6, 0),
    ]
