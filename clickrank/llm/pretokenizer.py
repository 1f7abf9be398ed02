r"""Regex-free pre-tokenizer that splits texts into the pieces byte-level BPE encodes separately.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which encodes the limited lookahead the pattern
needs. Each class maps to a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan yields the state before every code point. The state and class
together determine whether a piece starts there.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# LAST_SPACE and LAST_WHITE are a space or other whitespace followed by a non-whitespace character.
# SHORT_APOSTROPHE and LONG_APOSTROPHE precede a one- or two-letter contraction suffix.
CLASSES = range(8)
(
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_APOSTROPHE,
    LONG_APOSTROPHE,
) = CLASSES

STATES = range(8)
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_SPACE, OWES_ONE, OWES_TWO = (
    STATES
)

# Suffixes that can follow the apostrophe in an English contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of ``char_class``, and whether it starts a piece."""
    if char_class == LETTER and state in (OWES_ONE, OWES_TWO):
        return (OWES_ONE if state == OWES_TWO else CLOSED), False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True
    run_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, WHITE: IN_WHITE}.get(
        char_class, IN_OTHERS
    )
    if state in (run_state, AFTER_SPACE):
        return run_state, False
    return {SHORT_APOSTROPHE: OWES_ONE, LONG_APOSTROPHE: OWES_TWO}.get(
        char_class, run_state
    ), True


class _Automaton(NamedTuple):
    """Lookup tables over all compositions of the transition functions, each with a one-byte id.

    Function ``c`` is the transition for class ``c``, and ``opening[c]`` is that transition at the
    start of a text. ``composed`` and ``starts_piece`` are indexed by ``first + 256 * second``,
    where ``first`` is the id of the function applied first.
    """

    opening: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    transitions = [
        tuple(_transition(state, char_class)[0] for state in STATES)
        for char_class in CLASSES
    ]
    initial_transitions = [(step[CLOSED],) * len(STATES) for step in transitions]
    functions = list(dict.fromkeys(transitions + initial_transitions))
    for first in functions:
        results = dict.fromkeys(
            tuple(step[state] for state in first) for step in transitions
        )
        functions += [result for result in results if result not in functions]
    function_ids = {function: idx for idx, function in enumerate(functions)}
    composed = np.zeros((256, 256), np.uint8)
    starts_piece = np.zeros((256, 256), bool)
    for first, column in function_ids.items():
        for second, row in function_ids.items():
            composed[row, column] = function_ids[
                tuple(second[state] for state in first)
            ]
        for char_class in CLASSES:
            starts_piece[char_class, column] = _transition(first[CLOSED], char_class)[1]
    initial_ids = np.array(
        [function_ids[function] for function in initial_transitions], np.uint8
    )
    return _Automaton(initial_ids, composed.ravel(), starts_piece.ravel())


@cache
def _build_class_table() -> np.ndarray:
    code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
    code_points[_SURROGATES] = ord("?")
    characters = pa.array(code_points.view("U1"))
    classes = np.full(_CODE_POINTS, OTHER, np.uint8)
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[list(WHITE_SPACE)] = WHITE
    return classes


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Lookahead never crosses a text boundary."""
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == WHITE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        classes[matches] = SHORT_APOSTROPHE if len(suffix) == 1 else LONG_APOSTROPHE
    return classes


def _lookup_pairs(
    table: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return table.take(second.astype(np.uint16) << 8 | first)


def _prefix_scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compose every prefix by recursively scanning adjacent pairs, then filling even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(
        _lookup_pairs(composed, functions[:-1:2], functions[1::2]), composed
    )
    prefixes[2::2] = _lookup_pairs(composed, prefixes[1:-1:2], functions[2::2])
    return prefixes


def piece_offsets(utf8_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the piece boundaries in concatenated UTF-8 texts."""
    automaton = _build_automaton()
    code_points = np.frombuffer(
        str(utf8_bytes.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    is_lead_byte = np.append((utf8_bytes & 0xC0) != 0x80, False)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary[is_lead_byte]

    classes = _classify(code_points, is_start)
    functions = classes.copy()
    functions[is_start] = automaton.opening[classes[is_start]]
    prefixes = _prefix_scan(functions, automaton.composed)
    is_start[1:] |= _lookup_pairs(automaton.starts_piece, prefixes[:-1], classes[1:])
    is_boundary[is_lead_byte] = is_start
    return np.flatnonzero(is_boundary)
