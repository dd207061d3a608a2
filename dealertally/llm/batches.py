"""Vectorized tokenization and shingling of an Arrow batch of texts into flat NumPy arrays."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Generated randomly on the driver and shipped with every task to prevent crafted hash collisions.
_HASH_KEY = secrets.randbits(64) | 1
_BYTES_PER_SLICE = 2**20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, ordered by row. Entry i is token ``values[ids[i]]`` in text ``rows[i]``."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray | pa.Array


def slices(*texts: pa.Array, size: int = _BYTES_PER_SLICE) -> Iterator[slice]:
    """Split rows into slices of about ``size`` bytes of text, keeping per-word arrays small enough for memory reuse."""
    row_bytes = sum(
        pc.fill_null(pc.binary_length(column), 0).to_numpy() for column in texts
    )
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // size)) + 1
    return map(slice, [0, *starts], [*starts, len(row_bytes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(*map(batch.column, text_columns))
    )


def words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, preserving word order. ``values`` holds the distinct words."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = pc.dictionary_encode(word_lists.flatten())
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return Tokens(
        rows[is_nonempty], encoded.indices.to_numpy()[is_nonempty], encoded.dictionary
    )


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each ASCII-lowercased word. Words are hashed in 8-byte chunks."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(pc.fill_null(texts, "").cast(pa.string())), "", " " * 8
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes together with the number of bytes ``remaining`` in the word."""
        remaining = remaining.view(np.uint64)
        return mix_hash_bits(
            (uint64_view[start] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * _HASH_KEY
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    tail_starts = np.cumsum(n_tail_chunks) - n_tail_chunks
    chunk_offsets = 8 * (
        np.arange(1, len(word_indices) + 1) - np.repeat(tail_starts, n_tail_chunks)
    )
    tail_hashes = np.add.reduceat(
        hash_chunk(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
        tail_starts,
    )
    hashes[long_words] = mix_hash_bits(hashes[long_words] + tail_hashes)
    return (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))),
        hashes,
    )


def _shingle_start_mask(rows: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words that start a text or a full shingle of ``width`` words."""
    is_start = np.diff(rows, prepend=-1) > 0
    is_start[: 1 - width] |= rows[width - 1 :] == rows[: 1 - width]
    return is_start


def shingles(texts: pa.Array, width: int) -> Tokens:
    """Return 64-bit hashes of ``width``-word shingles, built from ``hash_words``. A shorter text is one shingle."""
    rows, shingle_hashes = hash_words(texts)
    if width > 1:
        word_hashes = shingle_hashes.copy()
        start_mask = _shingle_start_mask(rows, width)
        for step in range(1, width):
            np.copyto(
                shingle_hashes[:-step],
                mix_hash_bits(shingle_hashes[:-step]) + word_hashes[step:],
                where=rows[step:] == rows[:-step],
            )
        rows = rows[start_mask]
        shingle_hashes = shingle_hashes[start_mask]
    ids, values = pd.factorize(shingle_hashes)
    return Tokens(rows, ids, values)


def exact_shingles(texts: pa.Array, width: int) -> Tokens:
    """Like ``shingles``, but with collision-free codes instead of hashes. Codes are only valid within this batch."""
    rows, word_ids, vocabulary = words(pc.ascii_lower(texts))
    codes = word_ids.astype(np.int64)
    for step in range(1, width):
        codes = (pd.factorize(codes)[0] if step > 1 else codes) * (len(vocabulary) + 1)
        codes[:-step] += np.where(rows[step:] == rows[:-step], word_ids[step:] + 1, 0)
    start_mask = _shingle_start_mask(rows, width) if width > 1 else slice(None)
    return Tokens(rows[start_mask], *pd.factorize(codes[start_mask]))


def deduplicate_tokens(tokens: Tokens) -> Tokens:
    """Return each text's distinct tokens, in the order of ``values``."""
    keys = np.sort(tokens.rows.astype(np.int64) << 32 | tokens.ids)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return Tokens(keys >> 32, keys & 0xFFFFFFFF, tokens.values)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Reduce consecutive segments of ``values`` with the given ``sizes``. Empty segments reduce to 0."""
    reduced = np.zeros(len(sizes), values.dtype)
    reduced[sizes > 0] = operation.reduceat(
        values, (np.cumsum(sizes) - sizes)[sizes > 0]
    )
    return reduced


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
