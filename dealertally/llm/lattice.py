"""The forward-backward algorithm over subword segmentation lattices, vectorized across a batch of words."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Spans longer than this many bytes use the blocked forward algorithm.
LONG_STRETCH = 2048


class VocabularyTrie:
    """An array-backed trie over a byte-level vocabulary. Every byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.spellings = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        nodes, transitions = {b"": 0}, []
        # Whether two bytes are adjacent in any piece; if not, every segmentation splits between them.
        self.joined = np.zeros((256, 256), bool)
        for piece in self.spellings:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    transitions.append(nodes[piece[: end - 1]] * 256 + piece[end - 1])
                    if end > 1:
                        self.joined[piece[end - 2], piece[end - 1]] = True
        self._steps = pd.Index(transitions)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.spellings]] = range(
            len(self.spellings)
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 if there is no such transition."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_term = np.maximum(terms.max(axis=0), np.finfo(terms.dtype).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def _compute_blocked_forward_sums(
    incoming: np.ndarray, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the log forward sums after each byte of an n-byte span in O(sqrt(n)) vectorized steps.

    ``incoming[k, i]`` is the id of the piece of k + 1 bytes that ends at byte i, or -1. Each block outputs a window
    of its last few sums, which is a linear function of its input window. All blocks first compute that transfer
    matrix in parallel, the matrices are chained, and the blocks are then rerun from their actual input windows.
    """
    window_size, num_bytes = incoming.shape
    block_size = math.isqrt(num_bytes)
    active_rows = np.flatnonzero(incoming.max(axis=1) >= 0)
    pieces = np.pad(
        incoming[active_rows],
        ((0, 0), (0, -num_bytes % block_size)),
        constant_values=-1,
    ).reshape(len(active_rows), -1, block_size)
    models = log_probabilities.reshape(len(log_probabilities), -1)

    def advance(windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows after each byte. Their axes are (lag in bytes, block, initial window, model)."""
        for piece_ids in np.moveaxis(pieces, -1, 0):
            weights = np.where(piece_ids[..., None] >= 0, models[piece_ids], -np.inf)
            windows = np.concatenate(
                [
                    _logsumexp(windows[active_rows] + weights[:, :, None])[None],
                    windows[:-1],
                ]
            )
            yield windows

    identity = np.where(np.eye(window_size, dtype=bool), 0, -np.inf)[:, None, :, None]
    identity = np.broadcast_to(
        identity, (window_size, pieces.shape[1], window_size, models.shape[1])
    )
    input_windows = [identity[:, 0, 0]]
    for transfer_matrix in (
        deque(advance(identity), maxlen=1).pop().transpose(1, 2, 0, 3)[:-1]
    ):
        input_windows.append(_logsumexp(transfer_matrix + input_windows[-1][:, None]))
    sums = np.stack(
        [
            windows[0, :, 0].copy()
            for windows in advance(np.stack(input_windows, axis=1)[:, :, None])
        ],
        axis=1,
    )
    return sums.reshape(-1, *log_probabilities.shape[1:])[:num_bytes]


class Lattice:
    """A segmentation lattice for non-empty words, with one edge between byte boundaries per piece occurrence.

    Words are split into spans whose boundaries no piece crosses. The forward and backward passes are vectorized
    across spans, so their step count depends on the longest span rather than the number of words. Very long
    spans, such as a run of dashes, are handled separately by a blocked algorithm that gives the same sums.
    """

    def __init__(self, trie: VocabularyTrie, words: Sequence[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_starts = np.cumsum(lengths) - lengths
        is_span_start = np.append(True, ~trie.joined[data[:-1], data[1:]])
        is_span_start[word_starts] = True
        span_ids = np.cumsum(is_span_start) - 1
        starts = np.flatnonzero(is_span_start)
        ends = np.append(starts[1:], len(data))
        # A span of n bytes has n + 1 boundary nodes of its own.
        self._first = starts + np.arange(len(starts))
        self._last = ends + np.arange(len(starts))
        self._word_stretches = span_ids[word_starts]

        is_long = ends - starts > LONG_STRETCH
        self._long = list(zip(self._first[is_long], self._last[is_long], strict=True))
        # Edges of long spans sort after all others, in text order.
        offset = np.where(
            is_long[span_ids], LONG_STRETCH, np.arange(len(data)) - starts[span_ids]
        )
        positions = np.argsort(offset, kind="stable")
        nodes = np.zeros(len(data), np.int64)
        self._longest = int((ends - starts)[~is_long].max(initial=0))
        self._by_length = []
        while len(positions):
            length = len(self._by_length) + 1
            nodes = trie.step(nodes, data[positions + length - 1])
            piece_ids = trie.piece_at[nodes]
            match_starts = positions[piece_ids >= 0]
            bounds = np.searchsorted(offset[match_starts], np.arange(self._longest + 1))
            self._by_length.append(
                (
                    match_starts + span_ids[match_starts],
                    piece_ids[piece_ids >= 0],
                    bounds,
                )
            )
            can_extend = (nodes > 0) & (positions + length < ends[span_ids[positions]])
            positions = positions[can_extend]
            nodes = nodes[can_extend]

    def _edges(
        self, offsets: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edge sources, targets and piece ids by start offset and length; no node repeats within a group."""
        for offset in offsets:
            for length, (sources, piece_ids, bounds) in enumerate(
                self._by_length, start=1
            ):
                group = slice(bounds[offset], bounds[offset + 1])
                if group.start < group.stop:
                    yield sources[group], sources[group] + length, piece_ids[group]

    def _arriving(self, first: int, last: int, backwards: bool = False) -> np.ndarray:
        """Return the ids of the pieces ending at each byte of a long span, by length, in either scan direction."""
        rows = []
        for length, (sources, piece_ids, bounds) in enumerate(self._by_length, start=1):
            span_edges = slice(
                *bounds[-1] + np.searchsorted(sources[bounds[-1] :], [first, last])
            )
            rows.append(
                (
                    (
                        last - 1 - sources[span_edges]
                        if backwards
                        else sources[span_edges] + length - 1 - first
                    ),
                    piece_ids[span_edges],
                )
            )
        while not len(rows[-1][0]):
            rows.pop()
        incoming = np.full((len(rows), last - first), -1, np.int32)
        for row, (ends, piece_ids) in zip(incoming, rows, strict=True):
            row[ends] = piece_ids
        return incoming

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.full((self._last[-1] + 1, *log_probabilities.shape[1:]), -np.inf)
        log_alpha[self._first] = 0
        for sources, targets, piece_ids in self._edges(range(self._longest)):
            path_scores = log_alpha.take(sources, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            log_alpha[targets] = np.logaddexp(
                log_alpha.take(targets, axis=0), path_scores
            )
        for first, last in self._long:
            log_alpha[first + 1 : last + 1] = _compute_blocked_forward_sums(
                self._arriving(first, last), log_probabilities
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations. The input shape is (pieces, models)."""
        return np.add.reduceat(
            self._forward(log_probabilities)[self._last], self._word_stretches
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the expected piece counts and the total log-likelihood of the weighted words under one model."""
        log_alpha = self._forward(log_probabilities)
        weights = np.repeat(
            weights, np.diff(self._word_stretches, append=len(self._last))
        )
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[self._last] = np.log(weights) - log_alpha[self._last]
        for sources, targets, piece_ids in self._edges(range(self._longest)[::-1]):
            log_beta[sources] = np.logaddexp(
                log_beta[sources], log_probabilities[piece_ids] + log_beta[targets]
            )
        for first, last in self._long:
            incoming = self._arriving(first, last, backwards=True)
            log_beta[first:last] = (
                log_beta[last]
                + _compute_blocked_forward_sums(incoming, log_probabilities)[::-1]
            )
        counts = np.zeros(len(log_probabilities))
        for length, (sources, piece_ids, _) in enumerate(self._by_length, start=1):
            np.add.at(
                counts,
                piece_ids,
                np.exp(
                    log_alpha[sources]
                    + log_probabilities[piece_ids]
                    + log_beta[sources + length]
                ),
            )
        return counts, float(weights @ log_alpha[self._last])
