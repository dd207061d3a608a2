"""Parse raw chat logs into canonical chat turns with a hidden Markov model.

Each line has one hidden state: it either starts or continues a turn for a given role. The observations are an
optional speaker marker and a few formatting features. The Viterbi algorithm finds the most likely state sequence
for the whole transcript, so nicknames, missing markers and false-positive markers are resolved from context.
The model is estimated from counts over labelled transcripts. Parsing needs no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    configure_corpus_session,
    text_or_empty,
    with_struct_fields,
)

ROLES = ("user", "assistant", "system", "tool")

_SPEAKER_NAME_PATTERN = r"[^\W\d][\w.-]{0,23}(?: [\w.-]{1,24})?"
_TURN_MARKER_PATTERN = re.compile(
    r"[ \t]{0,3}(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:"
    rf"\#{{1,6}} ?(?P<heading>{_SPEAKER_NAME_PATTERN})(?::|\s*$)|\*\*(?P<bold>{_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)|"
    rf"\[(?P<bracket>{_SPEAKER_NAME_PATTERN})\]:?|<\|?(?P<angle>{_SPEAKER_NAME_PATTERN})\|?>|(?P<colon>{_SPEAKER_NAME_PATTERN}):(?!\S)) ?"
)

# Number of possible values per line feature. The last two apply only to lines with a marker.
_FEATURE_CARDINALITIES = {
    "marker": 4,
    "after_blank": 2,
    "length": 12,
    "ending": 5,
    "speaker": 4096,
    "recurrence": 3,
}
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_CARDINALITIES.values()])
# State 2r starts a turn of role r and state 2r + 1 continues it. An extra initial state precedes the first line.
_NUM_STATES = 2 * len(ROLES)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})


def _trim_text(text: str) -> str:
    """Strip leading blank lines and trailing whitespace."""
    return text[text.rfind("\n", 0, len(text) - len(text.lstrip())) + 1 :].rstrip()


def _extract_line_features(lines: Sequence[str]) -> Iterator[list[int]]:
    """Yield the indices of the observed feature values for each line."""
    first_marker_style = None
    seen_speakers = set()
    last_speaker = None
    in_code_block, after_blank = False, True
    for line in lines:
        marker = _TURN_MARKER_PATTERN.match(line)
        content = line[marker.end() if marker else 0 :].strip()
        ending = ".?!:".find(content[-1:] or " ") + 1
        features = [
            0,
            after_blank,
            min(len(content).bit_length(), _FEATURE_CARDINALITIES["length"] - 1),
            ending,
        ]
        if marker:
            first_marker_style = first_marker_style or marker.lastgroup
            speaker = marker[marker.lastgroup].lower()
            features[0] = (
                1
                if in_code_block
                else 2 if marker.lastgroup == first_marker_style else 3
            )
            features.append(
                zlib.crc32(speaker.encode()) % _FEATURE_CARDINALITIES["speaker"]
            )
            features.append((speaker in seen_speakers) + (speaker == last_speaker))
            seen_speakers.add(last_speaker := speaker)
        yield [
            offset + value
            for offset, value in zip(_FEATURE_OFFSETS, features, strict=False)
        ]
        in_code_block = in_code_block != content.startswith("```")
        after_blank = not line.strip()


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities: ``transitions[a, b]`` from state a to b, ``emissions[v, b]`` of value v in state b."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: np.ndarray, emissions: np.ndarray
    ) -> TranscriptModel:
        """Build a model with additive smoothing. Unseen roles are excluded; with no data, only ``user`` is allowed."""
        states = np.arange(_NUM_STATES)
        prev_states = np.arange(_NUM_STATES + 1)[:, None]
        is_observed = np.repeat(transitions.sum(axis=0)[::2] > 0, 2)
        is_allowed = is_observed & (
            (states % 2 == 0) | (states // 2 == prev_states // 2)
        )
        if not is_observed.any():
            is_allowed = states == (prev_states < _NUM_STATES)
        smoothed_transitions = (transitions + 0.5) * is_allowed
        smoothed_emissions = [
            counts + 1 / len(counts)
            for counts in np.split(emissions, _FEATURE_OFFSETS[1:-1])
        ]
        with np.errstate(divide="ignore"):
            log_transitions = np.log(
                smoothed_transitions / smoothed_transitions.sum(axis=1, keepdims=True)
            )
        return cls(
            log_transitions,
            np.log(
                np.concatenate(
                    [counts / counts.sum(axis=0) for counts in smoothed_emissions]
                )
            ),
        )

    def line_scores(self, lines: Sequence[str]) -> np.ndarray:
        return np.array(
            [
                self.emissions[features].sum(axis=0)
                for features in _extract_line_features(lines)
            ]
        )

    def best_states(self, lines: Sequence[str]) -> list[int]:
        """Return the Viterbi path, breaking ties by lowest state index."""
        scores = self.line_scores(lines)
        best_scores = self.transitions[_NUM_STATES] + scores[0]
        backpointers = np.zeros(scores.shape, np.int8)
        for line_index in range(1, len(lines)):
            path_scores = best_scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[line_index], best_scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + scores[line_index],
            )
        states = [int(best_scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            states.append(int(prev_states[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return ``(role, text)`` per turn, stripping markers and surrounding blank lines but not indentation."""
        if not transcript.strip():
            return []
        lines = _trim_text(transcript).split("\n")
        turns = []
        for line, state in zip(lines, self.best_states(lines), strict=True):
            if state % 2:
                turns[-1][1].append(line)
            else:
                marker = _TURN_MARKER_PATTERN.match(line)
                turns.append(
                    (ROLES[state // 2], [line[marker.end() if marker else 0 :]])
                )
        return [(role, _trim_text("\n".join(turn_lines))) for role, turn_lines in turns]


def _count_transitions_and_emissions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's transition and emission counts as the nonzero cells of one flattened matrix."""
    counts = np.zeros((_NUM_STATES + 1 + _FEATURE_OFFSETS[-1], _NUM_STATES), np.int64)
    for turns in (turns for batch in batches for turns in batch["turns"].to_pylist()):
        lines, states = [], [_NUM_STATES]
        for turn in filter(None, turns or ()):
            for line_index, line in enumerate((turn["text"] or "").split("\n")):
                lines.append(line)
                states.append(
                    2 * ROLES.index(turn["role"]) + (line_index > 0)
                    if turn["role"] in ROLES
                    else None
                )
        for prev_state, state, features in zip(
            states, states[1:], _extract_line_features(lines), strict=False
        ):
            if state is not None:
                counts[_NUM_STATES + 1 :][features, state] += 1
                counts[_NUM_STATES if prev_state is None else prev_state, state] += 1
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit a model on the ``turns`` column: arrays of ``role`` and raw ``text``, including the marker.

    The model has a fixed size. Null arrays and turns are skipped. A turn whose role is not in ``ROLES`` is
    excluded from the counts, and the following turn is counted as a transition from the initial state.
    """
    configure_corpus_session(labelled.sparkSession)
    partial_counts = labelled.select("turns").mapInArrow(
        _count_transitions_and_emissions, "cell long, count long"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((_NUM_STATES + 1 + _FEATURE_OFFSETS[-1], _NUM_STATES))
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return TranscriptModel.from_counts(
        counts[: _NUM_STATES + 1], counts[_NUM_STATES + 1 :]
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's ``text`` and add ``turns``, an array of ``role`` and ``text`` structs.

    Null or blank transcripts have no turns. An untrained model parses each transcript as a single user turn.
    Even very long transcripts are decoded as one sequence. All rows are preserved, including duplicates.
    """
    configure_corpus_session(transcripts.sparkSession)

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse_turns_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.turns, texts.to_pylist()), pa.list_(_TURN_TYPE))

    return with_struct_fields(
        transcripts, F.struct(parse_turns_udf(text_or_empty()).alias("turns"))
    )


def render_chats(parsed_df: DataFrame) -> DataFrame:
    """Add ``chat``, the ``turns`` rendered as ChatML. Escape ``<|`` as ``< |`` in text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.replace(F.coalesce(turn.text, F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.concat(
            F.lit("<|im_start|>"), turn.role, F.lit("\n"), text, F.lit("<|im_end|>\n")
        )

    return parsed_df.withColumn(
        "chat", F.array_join(F.transform("turns", render_turn), "")
    )


def format_chats(transcripts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Fit a model on the ``labelled`` turns, then add ``turns`` and ``chat`` columns to ``transcripts``."""
    return render_chats(parse_transcripts(transcripts, fit_transcript_model(labelled)))
