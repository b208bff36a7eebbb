"""A sorted set with O(log n) insertion and removal, implemented as an AVL tree."""

from typing import NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple
    right: "_Node | None"
    height: int


class BalancedTree:
    """An AVL tree that stores distinct keys in sorted order."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    @property
    def last(self) -> tuple:
        """The largest key. The tree must not be empty."""
        node = self._root
        while node.right:
            node = node.right
        return node.key

    def add(self, key: tuple) -> None:
        self._root = _add(self._root, key)

    def pop_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``lower_bound``, or return None if there is no such key."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key


def _add(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, ceiling = _pop_ceiling(node.right, lower_bound)
        return _rebalance(node.left, node.key, right), ceiling
    left, ceiling = _pop_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return _rebalance(left, node.key, node.right), ceiling
    right, successor = _pop_ceiling(node.right, lower_bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if the difference is exactly two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
