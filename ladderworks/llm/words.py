"""Utilities for tokenizing text on ASCII whitespace, hashing words and removing word spans."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, trim
from xxhash import xxh3_64_intdigest

# Half-open range of word indices: [start, end).
Span = tuple[int, int]

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to one space. Null becomes an empty string."""
    # Literal replacements are much faster than a regex that has to be evaluated at every space.
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return coalesce(trim(regexp_replace(text, "  +", " ")), lit(""))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in ``text.split()``."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (codes == ord(" ")) | (
        codes - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    Words of up to 16 bytes are read as two integers, which avoids creating a Python object for almost every word.
    """
    buffer = b" ".join([*texts, b" " * 8])
    starts, ends = word_bounds(buffer)
    lengths = ends - starts
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = (
        mix64(hashes[over_8_bytes]) + uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    bounds = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:end]) for start, end in bounds), np.uint64
    )
    return mix64(hashes), np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers in place."""
    values *= _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    return values


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace. Expects the output of :func:`merge_spans`."""
    if not spans:
        return text
    offsets = np.append(word_bounds(text)[0], len(text))
    boundaries = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
