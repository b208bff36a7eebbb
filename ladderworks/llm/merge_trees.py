"""Apply byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each token is indexed by its first byte's position, and the active positions form a doubly linked list. Leaf ``i`` stores
``rank * width + i`` for the pair starting at ``i``, and each internal node stores its subtree's minimum, so the root
identifies the leftmost pair with the lowest rank. A merge updates three leaves, so ``n`` bytes take O(n log n) time.
"""

from array import array
from collections.abc import Callable, Mapping

import numpy as np

NO_TOKEN = -1
NO_PAIR = 2**31


def tree_width(length: int) -> int:
    """Return the number of leaves needed for ``length`` bytes, rounded up to a power of two."""
    return 1 << (length - 1).bit_length()


def encode_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece of any length as token ids. The tree and linked list use at most 48 bytes per input byte."""
    length, width = len(piece), tree_width(len(piece))
    next_pos = array("q", range(1, length + 1))
    prev_pos = array("q", range(-1, length))
    tree = array("q", [NO_PAIR * width]) * (2 * width)

    def update_leaf(pos: int) -> None:
        rank = (
            ranks.get(piece[pos : next_pos[next_pos[pos]]], NO_PAIR)
            if next_pos[pos] < length
            else NO_PAIR
        )
        node, min_key = width + pos, rank * width + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    for pos in range(length):
        update_leaf(pos)
    while tree[1] < NO_PAIR * width:
        pos = tree[1] % width
        removed_pos = next_pos[pos]
        successor = next_pos[removed_pos]
        next_pos[pos], prev_pos[successor], next_pos[removed_pos] = (
            successor,
            pos,
            length,
        )
        for changed_pos in (removed_pos, pos, max(prev_pos[pos], 0)):
            update_leaf(changed_pos)

    tokens, pos = [], 0
    while pos < length:
        tokens.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return tokens


def merge_many(
    tokens: np.ndarray, pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply BPE merges to a batch of pieces, updating all their trees with vectorised operations.

    Each row of ``tokens`` holds a piece's single-byte tokens, padded with ``NO_TOKEN`` to a power-of-two width.
    ``pair_ranks`` returns the merged token for each pair of tokens, or ``NO_PAIR``. In the result, positions removed
    by a merge hold ``NO_TOKEN``.
    """
    n_pieces, width = tokens.shape
    tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=NO_TOKEN)
    next_pos, prev_pos = (
        np.tile(np.arange(width + 1) + shift, (n_pieces, 1)) for shift in (1, -1)
    )
    tree = np.zeros((n_pieces, 2 * width), np.int64)
    tree[:, width:] = pair_ranks(tokens[:, :-1], tokens[:, 1:]) * width + np.arange(
        width
    )
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    flat_tree = tree.reshape(-1)
    rows = np.arange(n_pieces)
    while len(rows := rows[tree[rows, 1] < NO_PAIR * width]):
        rank, pos = np.divmod(tree[rows, 1], width)
        removed_pos = next_pos[rows, pos]
        successor = next_pos[rows, removed_pos]
        tokens[rows, pos], tokens[rows, removed_pos] = rank, NO_TOKEN
        next_pos[rows, pos], prev_pos[rows, successor] = successor, pos

        row_offsets = rows * 2 * width
        for changed_pos in (removed_pos, pos, np.maximum(prev_pos[rows, pos], 0)):
            node = width + changed_pos
            min_key = (
                pair_ranks(
                    tokens[rows, changed_pos], tokens[rows, next_pos[rows, changed_pos]]
                )
                * width
                + changed_pos
            )
            for _ in range(width.bit_length()):
                flat_tree[row_offsets + node] = min_key
                node, min_key = node >> 1, np.minimum(
                    min_key, flat_tree[row_offsets + (node ^ 1)]
                )
    return tokens[:, :-1]
