"""Find maximal pairs within a bounded distance using the LCP-interval tree of a suffix array.

Two occurrences of a phrase form a maximal pair if both their preceding words and their following words differ. Their
suffixes then belong to different children of one interval and to different left-context classes (Abouelhoda, Kurtz and
Ohlebusch, 2004). The tree is traversed bottom-up with a stack and is never materialised.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain
from operator import itemgetter

import numpy as np

# A chunked sorted list of positions. Chunks are split in half at twice _CHUNK to keep insertions cheap.
Positions = list[list[int]]
_CHUNK = 512
_FIRST = itemgetter(0)

# An interval's suffix positions, grouped by preceding word (left-context class).
PositionsByClass = dict[int, Positions]

# An interval with more classes than this also keeps a sorted list of all its positions, to skip irrelevant classes.
_MANY_CLASSES = 4


def build_suffix_array(
    words: np.ndarray, text_ids: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, grouped by text, and each suffix's LCP length with the next (0 if below ``min_lcp``).

    ``words`` are non-negative integer ids, and each text must end with a unique sentinel. Suffixes are sorted by prefix
    doubling, and each round re-sorts only those that are still tied.
    """
    n_words = len(words)
    suffixes = np.empty(n_words, np.int64)
    ranks = np.empty(n_words, np.int64)
    tied = slots = lcp_candidates = np.arange(n_words)
    keys = text_ids * (words.max(initial=0) + 1) + words
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        suffixes[slots], ranks[tied] = tied, np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        if depth <= min_lcp:
            lcp_candidates = slots[~is_group_start] - 1
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = ranks[tied] * n_words + ranks[tied + depth]
        depth = 2 * depth

    lcp_candidates = lcp_candidates[np.argsort(suffixes[lcp_candidates])]
    lcp = np.zeros(n_words, np.int64)
    lcp[lcp_candidates] = list(
        _lcp_lengths(
            memoryview(words),
            suffixes[lcp_candidates].tolist(),
            suffixes[lcp_candidates + 1].tolist(),
        )
    )
    return suffixes, np.where(lcp >= min_lcp, lcp, 0)


def find_nearby_maximal_pairs(
    words: np.ndarray,
    suffixes: np.ndarray,
    lcp: np.ndarray,
    max_distance: Callable[[int], int],
) -> Iterator[tuple[int, int, int]]:
    """Yield (first position, distance, length) for maximal pairs at most ``max_distance(length)`` apart.

    All pairs of consecutive occurrences of a phrase are reported. Pairs of non-consecutive occurrences may be omitted.
    """
    left_words = memoryview(np.roll(words, 1))
    leaf_indices = np.flatnonzero(lcp | np.roll(lcp, 1))
    open_intervals = []
    for position, next_lcp in zip(
        suffixes[leaf_indices].tolist(), lcp[leaf_indices].tolist()
    ):
        size = 1
        classes = {left_words[position]: [[position]]}
        all_positions = None
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            length, other_size, other_classes, other_positions = open_intervals.pop()
            # Merge the smaller side into the larger, so each position moves at most log n times.
            if size <= other_size:
                other_classes, classes, all_positions = (
                    classes,
                    other_classes,
                    other_positions,
                )
            size += other_size
            if not all_positions and len(classes) > _MANY_CLASSES:
                all_positions = list(
                    map(list, batched(sorted(chain(*chain(*classes.values()))), _CHUNK))
                )
            if len(classes) > 1 or other_classes.keys() != classes.keys():
                for first, distance in _pair_across_classes(
                    other_classes,
                    classes,
                    all_positions,
                    left_words,
                    max_distance(length),
                ):
                    yield first, distance, length
            for word, positions in other_classes.items():
                if all_positions:
                    _insert_positions(all_positions, positions)
                if word in classes:
                    _insert_positions(classes[word], positions)
                else:
                    classes[word] = positions
        if next_lcp:
            open_intervals.append((next_lcp, size, classes, all_positions))


def _pair_across_classes(
    smaller: PositionsByClass,
    larger: PositionsByClass,
    all_positions: Positions | None,
    left_words: Sequence[int],
    max_distance: int,
) -> Iterator[tuple[int, int]]:
    """Pair each position in ``smaller`` with its nearest neighbours in the other left-context classes of ``larger``."""
    for word, positions in smaller.items():
        for position in chain(*positions):
            for other_word in (
                {
                    left_words[adjacent]
                    for adjacent in _adjacent_positions(all_positions, position)
                }
                if all_positions
                else larger
            ):
                if other_word != word:
                    for neighbour in _adjacent_positions(larger[other_word], position):
                        if abs(neighbour - position) <= max_distance:
                            yield min(neighbour, position), abs(neighbour - position)


def _adjacent_positions(positions: Positions, position: int) -> list[int]:
    """Return the predecessor and successor of ``position`` in ``positions``, where they exist."""
    next_chunk_idx = bisect_left(positions, position, 1, key=_FIRST)
    chunk = positions[next_chunk_idx - 1]
    idx = bisect_left(chunk, position)
    neighbours = chunk[max(0, idx - 1) : idx + 1]
    return (
        neighbours + positions[next_chunk_idx][:1]
        if idx == len(chunk) and next_chunk_idx < len(positions)
        else neighbours
    )


def _insert_positions(positions: Positions, new_positions: Positions) -> None:
    for position in chain(*new_positions):
        next_chunk_idx = bisect_left(positions, position, 1, key=_FIRST)
        chunk = positions[next_chunk_idx - 1]
        insort(chunk, position)
        if len(chunk) >= 2 * _CHUNK:
            positions[next_chunk_idx - 1 : next_chunk_idx] = (
                chunk[:_CHUNK],
                chunk[_CHUNK:],
            )


def _lcp_lengths(
    words: Sequence[int], positions: list[int], successors: list[int]
) -> Iterator[int]:
    """Yield LCP lengths using Kasai's algorithm: advancing one position in the text reduces the LCP by at most one."""
    match_end = 0
    for position, successor in zip(positions, successors):
        length = max(0, match_end - position)
        while words[position + length] == words[successor + length]:
            length += 1
        match_end = position + length
        yield length
