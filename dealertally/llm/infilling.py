"""Build and invert fill-in-the-middle (FIM) examples by rotating blocks of a single byte buffer.

A text is split at two points and a sentinel is inserted before each part, giving ``<P>prefix<M>middle<S>suffix``.
One rotation then moves the suffix block forward: ahead of the middle for the ``psm`` form, ahead of both other blocks
for ``spm`` (Bavarian et al., Efficient Training of Language Models to Fill in the Middle, 2022). A rotation is three
reversals, so a text of any length is rearranged in place. Texts are independent, so no shuffle is needed.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    configure_corpus_session,
    text_or_empty,
    with_struct_fields,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Boundary mask per split unit: whether each UTF-8 byte after the first starts a new unit.
_UNIT_STARTS = {
    "line": lambda data: data[:-1] == 0x0A,
    "character": lambda data: data[1:] & 0xC0 != 0x80,
}
# Chunk size for in-place reversal, which bounds its extra memory.
_SWAP_BYTES = 2**16

_EXAMPLE_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "example": pa.binary(),
    }
)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while step := min((end - start) // 2, _SWAP_BYTES):
        head = slice(start, start + step)
        tail = slice(end - step, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + step, end - step


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _count_code_points(buffer: bytearray, start: int, end: int) -> int:
    return int(
        np.count_nonzero(np.frombuffer(buffer, np.uint8)[start:end] & 0xC0 != 0x80)
    )


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for generating FIM examples.

    Attributes:
        seed: Combined with the document id to determine the split points and the form.
        percent: Percentage of documents to transform; the rest stay ``plain``.
        spm_percent: Percentage of transformed documents that put the suffix first.
        unit: Split granularity, either ``line`` or ``character``.
        sentinels: Tokens inserted before the prefix, the middle and the suffix.
    """

    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_STARTS:
            raise ValueError(f"unit is one of {', '.join(_UNIT_STARTS)}")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError("sentinels that can overlap could not be found again")

    @cached_property
    def _marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]

    def rearrange(
        self, buffer: bytearray, digest: bytes
    ) -> tuple[int, str, int | None, int | None]:
        """Apply FIM in place; return the unit count, the form, and the prefix and middle lengths in code points."""
        if not buffer:
            return 0, PLAIN, None, None
        inner_boundaries = (
            np.flatnonzero(_UNIT_STARTS[self.unit](np.frombuffer(buffer, np.uint8))) + 1
        )
        boundaries = np.concatenate(([0], inner_boundaries, [len(buffer)]))
        split_hash_a, split_hash_b, sample_hash, form_hash = struct.unpack_from(
            ">4I", digest
        )
        if sample_hash % 100 >= self.percent or any(
            sentinel in buffer for sentinel in self._marks
        ):
            return len(boundaries) - 1, PLAIN, None, None

        middle_start, suffix_start = sorted(
            int(boundaries[h % len(boundaries)]) for h in (split_hash_a, split_hash_b)
        )
        lengths = _count_code_points(buffer, 0, middle_start), _count_code_points(
            buffer, middle_start, suffix_start
        )
        for offset, sentinel in zip(
            (suffix_start, middle_start, 0), reversed(self._marks), strict=True
        ):
            buffer[offset:offset] = sentinel
        middle_start += len(self._marks[0])
        suffix_start += len(self._marks[0]) + len(self._marks[1])
        form = SPM if form_hash % 100 < self.spm_percent else PSM
        rotate(buffer, 0 if form == SPM else middle_start, suffix_start)
        return len(boundaries) - 1, form, *lengths

    def restore(self, buffer: bytearray, form: str | None) -> bool:
        """Restore the original text in place if the example matches ``form``; return whether it matched."""
        if form == PLAIN:
            return True
        prefix_start, middle_start, suffix_start = (
            buffer.find(sentinel) for sentinel in self._marks
        )
        matches_form = {
            PSM: 0 == prefix_start < suffix_start < middle_start,
            SPM: 0 == suffix_start < prefix_start < middle_start,
        }
        if not matches_form.get(form):
            return False
        rotate(buffer, suffix_start, middle_start if form == PSM else prefix_start)
        for sentinel in self._marks:
            offset = buffer.find(sentinel)
            del buffer[offset : offset + len(sentinel)]
        return True


def make_examples(docs: DataFrame, config: InfillingConfig) -> DataFrame:
    """Add the FIM columns ``example``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    The first four 32-bit integers in the SHA-256 of ``<seed>:<doc_id>`` determine the two split points, whether the
    text is transformed, and its form, so task retries are deterministic. Equal split points give an empty middle.

    A text that is null (treated as empty), is empty or contains a sentinel stays ``plain``, with null lengths. Long
    texts are processed in full. No rows are dropped; duplicate rows get the same example, and a null id is hashed
    as an empty string.
    """
    configure_corpus_session(docs.sparkSession)

    @F.arrow_udf(
        "n_units long, form string, prefix_chars long, middle_chars long, example binary"
    )
    def rearrange_batch(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = zip(map(bytearray, texts.to_pylist()), digests.to_pylist(), strict=True)
        return pa.array(
            [(*config.rearrange(buffer, digest), buffer) for buffer, digest in rows],
            _EXAMPLE_TYPE,
        )

    digest = F.unhex(
        F.sha2(F.concat(F.lit(f"{config.seed}:"), text_or_empty("doc_id")), 256)
    )
    examples = with_struct_fields(
        docs, rearrange_batch(text_or_empty().cast("binary"), digest)
    )
    return examples.withColumn("example", F.col("example").cast("string"))


def restore_texts(examples: DataFrame, config: InfillingConfig) -> DataFrame:
    """Add ``restored``, the exact original text, reconstructed from only ``example`` and ``form``.

    It is null if either input is null or the example lacks the sentinels for its form. No rows are dropped.
    """
    configure_corpus_session(examples.sparkSession)

    def restore_text(example: bytes | None, form: str | None) -> bytearray | None:
        return (
            buffer
            if example is not None
            and config.restore(buffer := bytearray(example), form)
            else None
        )

    @F.arrow_udf("binary")
    def restore_batch(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(
            map(restore_text, texts.to_pylist(), forms.to_pylist()), pa.binary()
        )

    return examples.withColumn(
        "restored",
        restore_batch(F.col("example").cast("binary"), "form").cast("string"),
    )
