import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealertally.llm.infilling import (
    InfillingConfig,
    make_examples,
    restore_texts,
    rotate,
)
from tests.llm.rows import TextGenerator, documents, sort_rows, table, collect_tuples

TEXTS = st.lists(
    st.sampled_from(
        ["a", "é", "😀", "\n", "\r\n", " ", "<", ">", "P", "S>", "<M", "\0"]
    )
).map("".join)
COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "example"]


def draw(config, doc_id):
    return hashlib.sha256(f"{config.seed}:{'' if doc_id is None else doc_id}".encode())


def reference_example(config, doc_id, text):
    """Build the expected fill-in-the-middle example by slicing the text."""
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else list(text)
    )
    hash_values = [
        int(draw(config, doc_id).hexdigest()[offset : offset + 8], 16)
        for offset in range(0, 32, 8)
    ]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or hash_values[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(config.sentinels, parts, strict=True)
    )
    if hash_values[3] % 100 < config.spm_percent:
        return len(units), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


@pytest.mark.parametrize("size", [0, 1, 2, 7, 300_001])
def test_rotate_swaps_adjacent_blocks(size):
    data = TextGenerator(size).dice.randbytes(size)
    for start, pivot in [
        (0, 0),
        (0, size),
        (0, size // 2),
        (size // 3, size // 2),
        (size, size),
    ]:
        buffer = bytearray(data)
        rotate(buffer, start, pivot)
        assert buffer == data[:start] + data[pivot:] + data[start:pivot]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(7),
        InfillingConfig(1, 60, 20, "character", ("«prefix»", "[mid]", "<|suffix|>")),
    ],
    ids=repr,
)
@given(TEXTS, st.integers(-5, 500))
def test_example_matches_reference_and_round_trips(infilling, text, doc_id):
    buffer = bytearray(text.encode())
    actual = infilling.rearrange(buffer, draw(infilling, doc_id).digest())
    assert (*actual, buffer.decode()) == reference_example(infilling, doc_id, text)
    assert infilling.restore(buffer, actual[1]) and buffer.decode() == text


def test_edge_case_rows_round_trip(spark):
    long_text = "\n".join(["zwölf " * 20] * 20_000)
    texts = [
        None,
        "",
        "\n",
        "one line",
        "has <M> in it\nalready",
        "a<\nS>\n",
        long_text,
        long_text.replace("\n", " "),
    ]
    rows = [*enumerate(texts), (None, "no\nid"), (-3, "x\ny\nz"), (-3, "x\ny\nz")]
    config = InfillingConfig(7)
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS form", "2 AS example", "3 AS restored"
    )
    examples = restore_texts(make_examples(docs, config), config)
    assert collect_tuples(
        examples, "doc_id", "text", *COLUMNS, "restored", "`a.b`"
    ) == sort_rows(
        (
            doc_id,
            text,
            *reference_example(config, doc_id, text or ""),
            text or "",
            "theirs",
        )
        for doc_id, text in rows
    )
    assert restore_texts(make_examples(documents(spark, []), config), config).isEmpty()


def test_restore_returns_null_when_example_does_not_match_form(spark):
    rows = [("<P>a<S>c<M>b", form) for form in ("psm", "spm", "other", None)] + [
        ("<P>a<S>c", "psm"),
        (None, "plain"),
    ]
    restored = restore_texts(
        table(spark, "example string, form string", rows), InfillingConfig()
    )
    assert collect_tuples(restored, "restored") == [("abc",), *[(None,)] * 5]


@pytest.mark.parametrize(
    "sentinels",
    [
        ("<P>", "<P>", "<S>"),
        ("<P>", "", "<S>"),
        ("##", "<M>", "<S>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)
