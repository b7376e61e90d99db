"""Parse plain-text transcripts into canonical chat turns.

Speaker markers vary in format, may be missing, and may be quoted inside turns, so a marker alone is not
reliable. A hidden Markov model (HMM) uses two states per role: one for the first line of a turn and one for
continuation lines. It observes each line's speaker marker and formatting, and the Viterbi algorithm finds the
most likely state sequence for the whole transcript. The turns are then rendered in a single format.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgervane.llm.frames import with_struct_fields
from ledgervane.llm.words import make_text_udf

ROLES = ("user", "assistant", "system")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Speaker marker formats recognized at the start of a line.
_NAME = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,19})?)"
_MARKER_PATTERNS = (
    rf"<\|im_start\|>{_NAME}$",
    rf"<\|{_NAME}\|>",
    rf"<{_NAME}>",
    rf"\[{_NAME}\]:?",
    rf"#{{1,4}} ?{_NAME}(?::|$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"{_NAME}:(?= |$)",
)
_MARKER = re.compile(rf"(?:\[\d[\d:. -]*\] )?(?:{'|'.join(_MARKER_PATTERNS)}) ?")

# The cardinality of each line feature. Speaker names are hashed to bound the model size.
_FEATURE_SIZES = {
    "speaker": 4_096,
    "style": len(_MARKER_PATTERNS) + 1,
    "length": 13,
    "ending": 5,
    "setting": 22,
}
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES.values()])
_NO_SETTING = _FEATURE_SIZES["setting"] - 1
# Feature values excluded from training to avoid double-counting evidence. `style` already encodes a missing
# speaker, and the initial state probabilities already cover the role of the first line, which has no `setting`.
_IGNORED_FEATURES = {int(_FEATURE_OFFSETS[0]), int(_FEATURE_OFFSETS[-2]) + _NO_SETTING}
_NEW_SPEAKER, _FIRST_SPEAKER, _LATER_SPEAKER = range(3)

_PARSED_CHAT_SCHEMA = (
    "turns array<struct<role string, text string>>, rendered string, "
    "assistant_spans array<struct<start bigint, end bigint>>"
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log probabilities.

    State 2r starts a turn of role r and 2r + 1 continues it. `moves` is the transition matrix, and its last row
    holds the initial state probabilities.
    """

    roles: Sequence[str]
    moves: np.ndarray
    emissions: np.ndarray

    def states(self, observations: np.ndarray) -> list[int]:
        """Return the most likely state sequence using the Viterbi algorithm. Ties resolve to the lower state."""
        emission_scores = self.emissions[observations].sum(axis=1)
        backpointers = np.zeros(emission_scores.shape, np.int16)
        scores = self.moves[-1] + emission_scores[0]
        for step in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.moves[:-1]
            backpointers[step], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[step],
            )
        states = [int(scores.argmax())]
        for pointers in backpointers[:0:-1]:
            states.append(int(pointers[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str) -> list[dict]:
        lines = _lines(transcript)
        line_indices, observations = observe(lines)
        states = self.states(observations) if line_indices else []
        turn_starts = [
            (index, self.roles[state // 2])
            for index, state in zip(line_indices, states)
            if state % 2 == 0
        ]
        turns = []
        for (start, role), end in zip(
            turn_starts, [*[index for index, _ in turn_starts[1:]], len(lines)]
        ):
            marker = _MARKER.match(lines[start])
            text = "\n".join(lines[start:end])[marker.end() if marker else 0 :]
            turns.append(
                {"role": role, "text": text.strip().removesuffix(TURN_END).rstrip()}
            )
        return turns


def fit_transcript_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM from counts over all labelled transcripts. Each task emits one bounded table of partial counts.

    The `turns` column is an array of structs with `role` and `raw`, the original turn text including its marker.
    The transcript is the `raw` values joined by newlines. Turns with a null or unknown role are not counted.
    With no training data the probabilities are uniform, and transcripts still parse without dropping lines.
    """
    num_states = 2 * len(roles)

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for turns in (turns for batch in batches for turns in batch["turns"]):
            counts.update(_iter_training_events(turns.as_py() or [], roles))
        events = np.array(
            [(*event, count) for event, count in counts.items()], np.int64
        ).reshape(-1, 3)
        yield pa.record_batch(list(events.T), ["given", "state", "seen"])

    partial_counts = labelled.select("turns").mapInArrow(
        count_events, "given bigint, state bigint, seen bigint"
    )
    counts = np.zeros((_FEATURE_OFFSETS[-1] + num_states + 1, num_states))
    for row_index, state, count in (
        partial_counts.groupBy("given", "state").agg(F.sum("seen")).collect()
    ):
        counts[row_index, state] = count

    *feature_counts, transitions = np.split(counts, _FEATURE_OFFSETS[1:])
    emissions = np.concatenate(
        [(table + 1 / len(table)) / (table.sum(axis=0) + 1) for table in feature_counts]
    )
    # Feature values unseen in training, such as a new speaker name, must not favour any state.
    emissions[counts[: len(emissions)].sum(axis=1) == 0] = 1
    from_state, to_state = np.indices(transitions.shape)
    is_allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    transitions = np.log(
        (transitions + 1) / (transitions + is_allowed).sum(axis=1, keepdims=True)
    )
    return TranscriptModel(
        tuple(roles), np.where(is_allowed, transitions, -np.inf), np.log(emissions)
    )


def with_chat_turns(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's full `text` independently, adding or replacing three columns.

    `turns` holds each turn's role and text, stripped of its marker and surrounding whitespace. `rendered` is the
    conversation as formatted by `render_turns`, and `assistant_spans` holds the character ranges in it to use as
    training targets. Null or blank text has no turns and renders as an empty string.
    """
    return_type = to_arrow_type(StructType.fromDDL(_PARSED_CHAT_SCHEMA))

    def parse_transcripts(texts: pa.Array) -> pa.Array:
        conversations = [model.turns(text or "") for text in texts.to_pylist()]
        return pa.array(
            [(turns, *render_turns(turns)) for turns in conversations], return_type
        )

    return with_struct_fields(
        transcripts, make_text_udf(parse_transcripts, _PARSED_CHAT_SCHEMA)("text")
    )


def render_turns(turns: Sequence[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Return the turns rendered as ChatML, and the span of each assistant text including its end token.

    Start and end tokens quoted in a text are escaped with a space to prevent turn injection.
    """
    parts, spans, offset = [], [], 0
    for turn in turns:
        header = f"{TURN_START}{turn['role']}\n"
        body = re.sub(r"<(?=\|im_(?:start|end)\|>)", "< ", turn["text"]) + TURN_END
        if turn["role"] == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def observe(lines: Sequence[str]) -> tuple[list[int], np.ndarray]:
    """Return the indices of the non-blank lines, and their features as row indices into the emission table."""
    line_indices = []
    observations = []
    seen_speakers = {}
    first_style = None
    uses_blank_lines = None
    in_code_block = False
    for index, line in enumerate(lines):
        if not line.strip():
            continue
        marker = None if in_code_block else _MARKER.match(line)
        follows_blank = index == 0 or not lines[index - 1].strip()
        speaker = style = consistency = 0
        if marker:
            style = marker.lastindex
            name = marker[marker.lastindex].lower()
            speaker = 1 + zlib.crc32(name.encode()) % (_FEATURE_SIZES["speaker"] - 1)
            first_style = first_style or style
            consistency = (
                1 + 3 * (style == first_style) + seen_speakers.get(name, _NEW_SPEAKER)
            )
            seen_speakers.setdefault(
                name, _LATER_SPEAKER if line_indices else _FIRST_SPEAKER
            )
        # Encode the marker's consistency with earlier markers, and whether it lacks the blank line that this
        # transcript uses before its turns.
        spacing = (
            2 if marker and uses_blank_lines and not follows_blank else follows_blank
        )
        setting = 3 * consistency + spacing if line_indices else _NO_SETTING
        if (
            line_indices
            and uses_blank_lines is None
            and marker
            and style == first_style
        ):
            uses_blank_lines = follows_blank
        in_code_block ^= line.lstrip().startswith("```")
        line_indices.append(index)
        ending = 1 + "?.!:".find(line.rstrip()[-1])
        observations.append(
            (speaker, style, min(len(line).bit_length(), 12), ending, setting)
        )
    return (
        line_indices,
        np.array(observations, np.int64).reshape(-1, len(_FEATURE_SIZES))
        + _FEATURE_OFFSETS[:-1],
    )


def _lines(text: str) -> list[str]:
    return re.split(r"\r?\n", text)


def _iter_training_events(
    turns: Sequence[dict | None], roles: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Yield a labelled transcript's emission and transition events as (count table row, state) pairs."""
    turn_lines = [(turn["role"], _lines(turn["raw"] or "")) for turn in turns if turn]
    line_to_turn = [
        turn_index for turn_index, (_, lines) in enumerate(turn_lines) for _ in lines
    ]
    line_indices, observations = observe(
        [line for _, lines in turn_lines for line in lines]
    )
    prev_state, prev_turn = 2 * len(roles), None
    for index, features in zip(line_indices, observations.tolist()):
        role, _ = turn_lines[line_to_turn[index]]
        state = (
            2 * roles.index(role) + (line_to_turn[index] == prev_turn)
            if role in roles
            else None
        )
        if state is not None:
            yield from (
                (feature, state)
                for feature in features
                if feature not in _IGNORED_FEATURES
            )
            if prev_state is not None:
                yield int(_FEATURE_OFFSETS[-1]) + prev_state, state
        prev_state, prev_turn = state, line_to_turn[index]
