"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows ``k`` edits is split into ``k + 1`` n-grams, so any match must contain at least one of them exactly.
Only the windows around these exact matches are verified, using the bit-parallel edit distance of Myers (1999). A common
n-gram can belong to thousands of items, so items with more than ``k`` words missing from the text are pruned first.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import compress, count, islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, explode, expr, split

from ladderworks.llm.batches import iter_strings, limit_batch_bytes
from ladderworks.llm.frames import (
    ROW_KEY,
    once,
    restore_columns,
    row_key,
    stash_columns,
)
from ladderworks.llm.items import Item, ItemBlocks
from ladderworks.operators.bloom import likely_among, sparse_left_join
from ladderworks.sources.scratch import stage

log = logging.getLogger(__name__)

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W{_CJK_RANGES}]+|\w")
_LEAKS_SCHEMA = "array<struct<edits: int, item_id: bigint, start: int, end: int>>"

Leak = tuple[int, int | None, int, int]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 1,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark ``items`` (``item_id``, ``text``) found in each document.

    Texts are compared as word sequences, ignoring case, punctuation and whitespace. An item of ``n`` words matches with
    up to ``floor(error_rate * n)`` substitutions, insertions or deletions. Each leak holds the ``edits`` of the item's
    best match (the first on a tie), the ``item_id``, and the match's ``start`` and ``end`` as zero-based code point
    offsets. Leaks are sorted by edit distance, then by id.

    Items are broadcast in blocks of about ``block_bytes``. A benchmark that fits in one block needs one scan of the
    documents and no shuffle; a larger one needs one scan per block and a join.

    By default, every item with at least one word is searched for. If ``min_words`` is raised, shorter items are skipped
    and their count is logged. Items are deduplicated, and a null ``item_id`` is preserved and sorts last. ``leaks`` is
    empty for null or empty texts, or if there are no items. Long texts are searched in full, in linear time per
    candidate item. Duplicate rows and rows with a null id are searched like any other. Input columns are preserved,
    except that an existing ``leaks`` column is replaced.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be from 0 to below 1, and min_words positive")
    limit_batch_bytes(docs.sparkSession)
    blocks = ItemBlocks(items, block_bytes)

    def broadcast_block(block: list[Item]) -> Broadcast:
        if min_words > 1 and (
            num_skipped := sum(len(_tokenize(text)) < min_words for _, text in block)
        ):
            log.warning(
                "%d benchmark items of fewer than %d words are not searched for",
                num_skipped,
                min_words,
            )
        return docs.sparkSession.sparkContext.broadcast({"items": block})

    if len(blocks) == 1:
        return restore_columns(
            stash_columns(
                docs, _leaks_column(broadcast_block(*blocks), error_rate, min_words)
            ),
            "leaks",
        )

    block_dfs = []
    for block_bc in map(broadcast_block, blocks):
        block_dfs.append(
            stage(
                docs.select(
                    *row_key(), _leaks_column(block_bc, error_rate, min_words)
                ).filter("size(leaks) > 0")
            )
        )
        block_bc.destroy()
    exploded_df = reduce(DataFrame.union, block_dfs).select(
        *ROW_KEY, explode("leaks").alias("leak")
    )
    leaks_df = exploded_df.groupBy(*ROW_KEY).agg(
        expr(
            "sort_array(collect_set(struct(leak.edits, isnull(leak.item_id), leak))).leak AS leaks"
        )
    )
    joined_df = stash_columns(docs, *row_key()).join(stage(leaks_df), ROW_KEY, "left")
    return restore_columns(
        joined_df.withColumn("leaks", coalesce("leaks", array())), "leaks"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, originals: DataFrame | None = None, **options
) -> DataFrame:
    """Drop rows in which :func:`find_leaks`, called with ``options``, finds a leak. Columns are unchanged.

    A text that has had lines removed may retain too little of an item to match. If ``originals`` is given, a row is
    also dropped if it still contains any line, however short, that was part of a leak under the same ``doc_id``.
    """
    df = stash_columns(docs, "doc_id", "text")
    if originals is not None:
        residual_leaks_df = stage(
            _find_residual_leaks(
                docs, find_leaks(originals.select("doc_id", "text"), items, **options)
            )
        )
        df = sparse_left_join(
            df.select("*", *row_key()), residual_leaks_df, ROW_KEY
        ).filter("leaked_lines IS NULL")
    return restore_columns(find_leaks(df, items, **options).filter("size(leaks) = 0"))


class PieceIndex:
    """Inverted index from word n-grams (pieces) to benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], error_rate: float, min_words: int
    ) -> None:
        ids_by_words = defaultdict(set)
        interned_words = {}
        for item_id, text in items:
            ids_by_words[
                tuple(interned_words.setdefault(word, word) for word in _tokenize(text))
            ].add(item_id)
        self._items = [
            (words, min(len(words) - 1, int(error_rate * len(words) + 1e-9)), item_ids)
            for words, item_ids in ids_by_words.items()
            if len(words) >= min_words
        ]
        self._pieces_by_length = defaultdict(dict)
        for item_idx, (words, max_edits, _) in enumerate(self._items):
            length = len(words) // (max_edits + 1)
            for offset in range(0, length * (max_edits + 1), length):
                self._pieces_by_length[length].setdefault(
                    words[offset : offset + length], []
                ).append((item_idx, offset))

    def search(self, text: str) -> list[Leak]:
        words, spans, leaks = _tokenize(text), [], set()
        for item_idx, starts in self._likely_starts(words).items():
            item_words, max_edits, item_ids = self._items[item_idx]
            edits, end = min(
                find_best_match_end(item_words, words, start, stop)
                for start, stop in _merge_windows(
                    starts, max_edits, len(item_words) + max_edits
                )
            )
            if edits <= max_edits:
                reversed_words = words[max(0, end - len(item_words) - edits) : end][
                    ::-1
                ]
                _, length = find_best_match_end(
                    item_words[::-1], reversed_words, 0, len(reversed_words)
                )
                spans = spans or [word.span() for word in _WORD.finditer(text)]
                leaks.update(
                    (edits, item_id, spans[end - length][0], spans[end - 1][1])
                    for item_id in item_ids
                )
        return sorted(leaks, key=lambda leak: (leak[0], leak[1] is None, leak))

    def _likely_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Return candidate starts, assuming no edits, for each item with an n-gram match and enough word overlap."""
        ngram_positions = defaultdict(list)
        for length, ngram_index in self._pieces_by_length.items():
            ngrams = zip(*(islice(words, shift, None) for shift in range(length)))
            for position in compress(count(), map(ngram_index.__contains__, ngrams)):
                ngram_positions[tuple(words[position : position + length])].append(
                    position
                )

        starts = defaultdict(set)
        vocabulary = set(words) if ngram_positions else set()
        for ngram, positions in ngram_positions.items():
            for item_idx, offset in self._pieces_by_length[len(ngram)][ngram]:
                item_words, max_edits, _ = self._items[item_idx]
                if (
                    item_idx in starts
                    or sum(map(vocabulary.__contains__, item_words))
                    >= len(item_words) - max_edits
                ):
                    starts[item_idx].update(position - offset for position in positions)
        return starts


def find_best_match_end(
    pattern: Sequence[str], words: Sequence[str], start: int, stop: int
) -> tuple[int, int]:
    """Return the edit distance and end position of the first best match of ``pattern`` in ``words[start:stop]``.

    Each column of the edit distance matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, start
    for end, word in enumerate(words[start:stop], start + 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _find_residual_leaks(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the row keys of ``docs`` with ``leaked_lines``: lines that contain a word of a leak in ``leaks_df``."""
    first_line_expr = r"regexp_count(left(text, leak.start), '\n')"
    leak_parts_expr = (
        r"split(substring(text, leak.start + 1, leak.end - leak.start), '\n')"
    )
    line_hash_expr = (
        r"if(part RLIKE r'[\p{L}\p{N}_]', xxhash64(lines[first_line + i]), NULL)"
    )
    leaked_lines_df = stage(
        leaks_df.filter("size(leaks) > 0")
        .select(*row_key(), "text", "leaks", split("text", "\n").alias("lines"))
        .selectExpr("id_key", "text", "lines", "explode(leaks) AS leak")
        .selectExpr(
            "id_key",
            "lines",
            f"inline(array(struct({first_line_expr} AS first_line, {leak_parts_expr} AS parts)))",
        )
        .selectExpr(
            "id_key",
            f"explode(array_compact(transform(parts, (part, i) -> {line_hash_expr}))) AS line",
        )
        .distinct()
    )
    candidates_df = likely_among(
        docs.select(*row_key(), "text"), leaked_lines_df, ["id_key"]
    )
    distinct_hashes_expr = (
        r"array_distinct(transform(split(text, '\n'), line -> xxhash64(line)))"
    )
    lines_df = candidates_df.selectExpr(
        *ROW_KEY, f"explode({distinct_hashes_expr}) AS line"
    ).distinct()
    return (
        lines_df.join(leaked_lines_df, ["id_key", "line"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("leaked_lines"))
    )


def _merge_windows(starts: Iterable[int], before: int, after: int) -> list[list[int]]:
    """Return the windows around ``starts``, merging overlaps so that no word is verified twice for an item."""
    windows = []
    for start in sorted(starts):
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([max(0, start - before), start + after])
    return windows


def _tokenize(text: str) -> list[str]:
    """Split the text into lowercase words. Avoids ``casefold``, whose combining marks would change the word count."""
    return _WORD.findall(text.replace("İ", "i").lower().replace("ß", "ss"))


def _leaks_column(items: Broadcast, error_rate: float, min_words: int) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def search_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers cache broadcast values across tasks, so each worker builds the index only once.
        if "index" not in items.value:
            items.value["index"] = PieceIndex(
                items.value["items"], error_rate, min_words
            )
        index = items.value["index"]
        leak_type = pa.struct(
            {
                "edits": pa.int32(),
                "item_id": pa.int64(),
                "start": pa.int32(),
                "end": pa.int32(),
            }
        )
        for texts in batches:
            yield pa.array(
                [index.search(text) for text in iter_strings(texts)],
                pa.list_(leak_type),
            )

    return once(search_udf("text")).alias("leaks")
