"""An AVL tree that supports popping the smallest key at or above a lower bound."""

from typing import NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(left.left, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, right.right),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, bound: tuple) -> tuple[tuple | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < bound:
        ceiling, right = _pop_ceiling(node.right, bound)
        return ceiling, _rebalance(node.left, node.key, right)
    ceiling, left = _pop_ceiling(node.left, bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, bound)
    return node.key, (
        node.left if successor is None else _rebalance(node.left, successor, right)
    )


class BalancedTree:
    """A sorted collection of tuples with O(log n) ``add`` and ``pop_ceiling``."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: tuple) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``bound``, or return None if there is no such key."""
        ceiling, self._root = _pop_ceiling(self._root, bound)
        return ceiling
