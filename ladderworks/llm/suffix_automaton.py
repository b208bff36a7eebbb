"""Word-level suffix automaton (Blumer et al., 1985) that tracks the first occurrence of each phrase."""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field

import numpy as np

from ladderworks.llm.words import Span

# A run of consecutive words in a document: (document sort key, index of the first word, words).
Passage = tuple[tuple, int, list[bytes]]


@dataclass
class SuffixAutomaton:
    """Index over passages in which every phrase is a path from state 0 along ``edges``.

    All phrases of a state share the same end positions, and ``first_ends`` holds the earliest. ``lengths`` holds the
    word count of the state's longest phrase. ``links`` holds its suffix link: the state of the longest suffix that has
    more end positions.
    """

    documents: list[tuple] = field(default_factory=list)
    edges: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    first_ends: list[int] = field(default_factory=lambda: [-1])

    def add(self, passage: Passage) -> None:
        """Add the next passage in sort order, creating at most two states per word. Phrases never span passages."""
        doc_key, start, words = passage
        if self.documents[-1:] != [doc_key]:
            self.documents.append(doc_key)
        edges = self.edges
        links = self.links
        lengths = self.lengths
        first_ends = self.first_ends
        last = 0
        for position, word in enumerate(words, self._place(doc_key, start)):
            if word in edges[last]:
                last = self._exact_successor(last, word)
                continue
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_ends.append(position)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_successor(state, word)

    def absorb(self, passage: Passage, min_words: int) -> list[Span]:
        """:meth:`add` only the unseen windows of ``min_words`` words, and return the passage's :meth:`repeats`."""
        doc_key, start, words = passage
        existing_matches = self.repeats(passage, min_words)
        new_matches = []
        segment_start = start
        for match_start, match_end in [
            *existing_matches,
            (start + len(words) - min_words + 1, 0),
        ]:
            if segment_start < match_start:
                segment = (
                    doc_key,
                    segment_start,
                    words[segment_start - start : match_start - start + min_words - 1],
                )
                self.add(segment)
                new_matches += self.repeats(segment, min_words)
            segment_start = match_end - min_words + 1
        return existing_matches + new_matches

    def matching_statistics(self, passage: Passage) -> list[int]:
        """Return, for each word, the length of the longest phrase ending there that also ends at an earlier position."""
        doc_key, start, words = passage
        edges = self.edges
        links = self.links
        lengths = self.lengths
        first_ends = self.first_ends
        state, length, statistics = 0, 0, []
        for position, word in enumerate(words, self._place(doc_key, start)):
            while True:
                target = edges[state].get(word)
                if target and first_ends[target] < position:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            statistics.append(length)
        return statistics

    def repeats(self, passage: Passage, min_words: int) -> list[Span]:
        """Return the right-maximal matches of at least ``min_words`` words, as spans within the document."""
        statistics = [*self.matching_statistics(passage), 0]
        if max(statistics) < min_words:
            return []
        lengths = np.fromiter(statistics, np.int64, len(statistics))
        last_word_indices = np.flatnonzero(
            (lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1])
        )
        ends = passage[1] + last_word_indices + 1
        return list(zip((ends - lengths[last_word_indices]).tolist(), ends.tolist()))

    def _place(self, doc_key: tuple, word_index: int) -> int:
        """Encode a document and word index as a sortable position. Unindexed documents sort between indexed ones."""
        return (
            bisect_left(self.documents, doc_key) + bisect_right(self.documents, doc_key)
            << 32
        ) + word_index

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest phrase is that of ``state`` plus ``word``, cloning a state if necessary."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        target, clone = edges[state][word], len(edges)
        if lengths[target] == lengths[state] + 1:
            return target
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        self.first_ends.append(self.first_ends[target])
        links[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone
