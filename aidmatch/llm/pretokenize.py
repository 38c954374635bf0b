r"""Pre-tokenize texts for byte-level BPE using vectorized array operations instead of a regex engine.

The resulting pieces are the matches of the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With its lookahead encoded in the character classes, the pattern reduces to an eight-state DFA, and each code
point defines a state transition function. Function composition is associative, so a prefix scan computes the
state before every code point in a logarithmic number of array passes.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidmatch.llm.texts import TextBuffer

# LEAD is a space followed by non-whitespace, and LONE is any other whitespace character in that position.
# SHORT_QUOTE and LONG_QUOTE are apostrophes that start a one-letter and a two-letter contraction suffix.
LETTER, NUMBER, OTHER, SPACE, LEAD, LONE, SHORT_QUOTE, LONG_QUOTE = CLASSES = range(8)
# The first four states represent runs of the first four character classes.
LETTERS, NUMBERS, OTHERS, SPACES, AFTER_LEAD, CLOSED, OWES_ONE, OWES_TWO = STATES = (
    range(8)
)
# Added to the class of each text's first code point to reset the state.
FIRST_CHAR_OFFSET = len(CLASSES)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _step(state: int, char_class: int) -> tuple[bool, int]:
    """Return whether a code point of ``char_class`` starts a new piece, and the next state."""
    if char_class >= FIRST_CHAR_OFFSET:
        return _step(CLOSED, char_class - FIRST_CHAR_OFFSET)
    if state in (OWES_ONE, OWES_TWO):
        return False, CLOSED if state == OWES_ONE else OWES_ONE
    if char_class in (LEAD, LONE):
        return True, AFTER_LEAD if char_class == LEAD else CLOSED
    run_state = OTHERS if char_class in (SHORT_QUOTE, LONG_QUOTE) else char_class
    if state in (run_state, AFTER_LEAD):
        return False, run_state
    return True, {SHORT_QUOTE: OWES_ONE, LONG_QUOTE: OWES_TWO}.get(
        char_class, run_state
    )


def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    encoded = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = (
        TextBuffer(encoded, _code_point_offsets(encoded))
        .to_arrow()
        .cast(pa.large_string())
    )
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Arrow treats the four information separators as whitespace; Unicode's White_Space property does not.
    table[0x1C:0x20] = OTHER
    return table


def _code_point_offsets(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))


class Pretokenizer:
    """DFA-based pre-tokenizer with precomputed tables for character classes and composed state transitions."""

    def __init__(self):
        self._classes = _build_char_class_table()
        step_table = np.array(
            [
                [_step(state, char_class) for state in STATES]
                for char_class in range(2 * FIRST_CHAR_OFFSET)
            ]
        )
        transitions = [tuple(row) for row in step_table[:, :, 1].tolist()]
        for prefix in transitions:
            composed = {
                tuple(suffix[state] for state in prefix)
                for suffix in transitions[: 2 * FIRST_CHAR_OFFSET]
            }
            transitions.extend(sorted(composed - set(transitions)))
        transition_to_id = {transition: i for i, transition in enumerate(transitions)}
        # In both tables, the row is the prefix's transition function and the column is the input that follows.
        next_states = np.array(transitions)
        self._composition = np.array(
            [
                [transition_to_id[tuple(f)] for f in next_states[:, g].tolist()]
                for g in transitions
            ],
            np.int32,
        )
        self._begins = np.array(
            [step_table[:, prefix[CLOSED], 0] for prefix in transitions], bool
        )

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill even positions."""
        if len(transition_ids) < 2:
            return transition_ids
        prefixes = transition_ids.copy()
        prefixes[1::2] = self._scan(
            _lookup_2d(self._composition, transition_ids[:-1:2], transition_ids[1::2])
        )
        prefixes[2::2] = _lookup_2d(
            self._composition, prefixes[1:-1:2], transition_ids[2::2]
        )
        return prefixes

    def _symbols(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, looking ahead only within the same text."""
        char_classes = self._classes.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_offsets] = True
        is_whitespace = char_classes == SPACE
        leading_spaces = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        char_classes[leading_spaces] = np.where(
            code_points[leading_spaces] == ord(" "), LEAD, LONE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        char_classes[is_text_start[:-1]] += FIRST_CHAR_OFFSET
        return char_classes

    def piece_starts(self, texts: TextBuffer) -> np.ndarray:
        """Return the start byte offset of each piece in ``texts.data``. Pieces never cross text boundaries."""
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = _code_point_offsets(texts.data)
        char_classes = self._symbols(
            code_points, np.searchsorted(offsets, texts.offsets)
        ).astype(np.int32)
        return offsets[:-1][
            _lookup_2d(self._begins, np.roll(self._scan(char_classes), 1), char_classes)
        ]


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows * table.shape[1] + columns)
