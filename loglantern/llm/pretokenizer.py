r"""Regex-free pre-tokenizer that splits text into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. The
pattern is implemented as a small finite automaton over code point classes. Each code point defines a state transition
function, and function composition is associative, so a parallel prefix scan computes the state at every position in
a batch at once.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglantern.llm.batches import byte_slices

# Input symbols: the base code point classes, followed by those refined by lookahead.
(
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LAST_SPACE,
    LAST_BLANK,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = SYMBOLS = range(8)

# Automaton states: what the current piece can still accept after a code point.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, ANY_RUN, ONE_MORE, TWO_MORE = STATES = range(
    8
)

# Separators that Arrow treats as whitespace although they lack the Unicode White_Space property.
_NON_WHITESPACE_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SHORT_ENDINGS = "stmd"
_LONG_ENDINGS = ("re", "ve", "ll")


@functools.cache
def code_point_classes() -> np.ndarray:
    """Return the class of every code point, using Arrow's Unicode tables, which are newer than Python's."""
    all_code_points = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="replace")
    )
    data = np.frombuffer(all_code_points.encode(), np.uint8)
    _, byte_offsets, _ = decode_code_points(data, np.array([0]))
    characters = byte_slices(data, np.append(byte_offsets, len(data))).cast(pa.string())
    table = np.full(len(characters), OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (BLANK, pc.utf8_is_space),
    ):
        table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    table[list(map(ord, _NON_WHITESPACE_SEPARATORS))] = OTHER
    return table


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether ``symbol`` starts a new piece."""
    if symbol == LETTER and state in (ONE_MORE, TWO_MORE):
        return (ONE_MORE if state == TWO_MORE else CLOSED), False
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (OTHERS, ANY_RUN):
            return OTHERS, False
        return (ONE_MORE if symbol == SHORT_CONTRACTION else TWO_MORE), True
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (ANY_RUN if symbol == LAST_SPACE else CLOSED), True
    next_state = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}[
        symbol
    ]
    return next_state, state not in (next_state, ANY_RUN)


def _build_transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return all transition functions a text can produce and their composition table, both indexed by function ID.

    The single-symbol functions come first, followed by the function that maps every state to ``CLOSED``.
    """
    functions = [
        tuple(_transition(state, symbol)[0] for state in STATES) for symbol in SYMBOLS
    ]
    functions.append((CLOSED,) * len(STATES))

    def compose(first: tuple, second: tuple) -> int:
        if (composed := tuple(second[state] for state in first)) not in functions:
            functions.append(composed)
        return functions.index(composed)

    for function in functions:
        for symbol in SYMBOLS:
            compose(function, functions[symbol])
    table = [[compose(first, second) for second in functions] for first in functions]
    return np.array(functions, np.uint8), np.array(table, np.uint8)


_FUNCTIONS, _COMPOSED = _build_transition_functions()
_CLOSE_FUNCTION_ID = len(SYMBOLS)
_IS_CONSTANT = (_FUNCTIONS == _FUNCTIONS[:, :1]).all(axis=1)
_STARTS_PIECE = np.array(
    [[_transition(state, symbol)[1] for symbol in SYMBOLS] for state in STATES]
)


def decode_code_points(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode concatenated UTF-8 texts into code points, their byte offsets, and text boundaries in code points."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    return code_points, byte_offsets, np.searchsorted(byte_offsets, offsets)


def _classify_code_points(
    code_points: np.ndarray, is_last: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Map code points to input symbols, using lookahead within the same text."""
    symbols = classes.take(code_points)
    is_blank = symbols == BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_last[:-1])
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    quotes = np.flatnonzero((code_points == ord("'")) & ~is_last)
    symbols[
        quotes[np.isin(code_points[quotes + 1], list(map(ord, _SHORT_ENDINGS)))]
    ] = SHORT_CONTRACTION
    quotes = quotes[~is_last[quotes + 1]]
    for first, second in _LONG_ENDINGS:
        symbols[
            quotes[
                (code_points[quotes + 1] == ord(first))
                & (code_points[quotes + 2] == ord(second))
            ]
        ] = LONG_CONTRACTION
    return symbols


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows * np.uint16(table.shape[1]) + columns)


def piece_offsets(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each piece in concatenated UTF-8 texts, followed by the final end offset."""
    code_points, byte_offsets, text_bounds = decode_code_points(data, offsets)
    is_last = np.zeros(len(code_points), bool)
    is_last[text_bounds[text_bounds > 0] - 1] = True
    symbols = _classify_code_points(code_points, is_last, classes)

    # transitions[i] is the composed function of the ``window_size`` code points before i. Once it is constant,
    # earlier input cannot affect the state.
    transitions = np.roll(np.where(is_last, np.uint8(_CLOSE_FUNCTION_ID), symbols), 1)
    window_size = 1
    while not _IS_CONSTANT.take(transitions).all():
        transitions[window_size:] = _look_up(
            _COMPOSED, transitions[:-window_size], transitions[window_size:]
        )
        window_size *= 2
    is_start = _look_up(_STARTS_PIECE[_FUNCTIONS[:, CLOSED]], transitions, symbols)
    return np.append(byte_offsets[is_start], len(data))
