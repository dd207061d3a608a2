import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealertally.llm.batches import exact_shingles, shingles
from tests.llm.rows import words_of

PIECES = [
    "a",
    "A",
    "b",
    "\0",
    "É",
    "abcdefgh",
    "hgfedcba",
    " ",
    "\t",
    "\r\n",
    "\x1f",
    "\xa0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=25).map("".join), max_size=8
)


@pytest.mark.parametrize("cut", [shingles, exact_shingles])
@given(TEXTS, st.integers(1, 5))
def test_shingles_share_id_iff_words_match(cut, texts, width):
    expected = [
        (row, tuple(words[start : start + width]))
        for row, words in enumerate(map(words_of, texts))
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    row_indices, ids, values = cut(
        pa.array(["cut off", *texts], pa.string())[1:], width
    )
    pairs = set(zip(values[ids], (shingle for _, shingle in expected), strict=True))
    assert list(row_indices) == [row for row, _ in expected]
    assert len(pairs) == len(values) == len({shingle for _, shingle in expected})
