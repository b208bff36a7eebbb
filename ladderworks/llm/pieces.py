"""Pre-tokenize a batch of texts into pieces for byte-pair encoding.

With the default pattern, piece boundaries depend only on a character's class and its neighbours. A whole batch can
therefore be split with a few vectorised operations, without creating a Python object per piece.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ladderworks.llm.batches import iter_strings

# The pre-tokenization pattern of the public 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_WHITE_SPACE = r"[\t-\r\x85\p{Z}]"
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes. A null text yields an empty list.

    Which characters count as letters or numbers depends on the Unicode version: Arrow's for ``SPLIT_PATTERN``, and
    the ``regex`` module's for any other pattern.
    """
    strings = list(iter_strings(texts))
    if pattern != SPLIT_PATTERN:
        matches = (
            [match[0].encode() for match in regex.finditer(pattern, text) if match[0]]
            for text in strings
        )
        return pa.array(matches, pa.list_(pa.binary()))

    joined = "".join(strings)
    text_starts = np.cumsum([0, *map(len, strings)])
    is_piece_start = _piece_start_mask(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
    )

    # UTF-8 continuation bytes have the form 10xxxxxx. A sentinel character marks the end of the batch.
    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    is_piece_start_byte = np.zeros(len(data), bool)
    is_piece_start_byte[data & 0xC0 != 0x80] = is_piece_start
    offsets = np.flatnonzero(is_piece_start_byte)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_piece_start), text_starts).astype(np.int32),
        pieces,
    )


def _piece_start_mask(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a piece, plus a trailing True for the end of the batch."""
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split the last character off each non-trailing whitespace run. If it is a space, it prefixes the next piece.
    is_piece_start[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + len(contraction)] = (
            False,
            True,
        )
    return is_piece_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    distinct = pc.unique(code_points).to_numpy()
    characters = pa.array(map(chr, distinct), pa.string())
    is_space = pc.match_substring_regex(characters, _WHITE_SPACE)
    conditions = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        is_space,
    ]
    class_lookup = np.zeros(distinct.max(initial=0) + 1, np.uint8)
    class_lookup[distinct] = np.select(
        list(map(np.asarray, conditions)), [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return class_lookup[code_points]
