"""Best-fit bin packing backed by an AVL tree ordered by remaining capacity."""

from collections.abc import Mapping
from typing import NamedTuple


class BestFitBins:
    """Bins with O(log n) best-fit lookup and update. Ties are broken by the lowest bin id."""

    def __init__(self, capacities: Mapping[int, int]):
        self.rooms: dict[int, int] = {}
        self._root: _Node | None = None
        for bin_id, capacity in capacities.items():
            self.open(bin_id, capacity)

    def open(self, bin_id: int, capacity: int) -> int:
        """Add a bin and return its id."""
        self.rooms[bin_id] = capacity
        self._root = _insert_key(self._root, (capacity, bin_id))
        return bin_id

    def put(self, bin_id: int, size: int) -> None:
        """Subtract `size` from a bin's remaining capacity, which may become negative."""
        self._root = _removed(self._root, (self.rooms[bin_id], bin_id))
        self.open(bin_id, self.rooms[bin_id] - size)

    def tightest(self, size: int) -> int | None:
        """Return the bin with the least remaining capacity that fits `size`, or None."""
        best, node = None, self._root
        while node:
            capacity, bin_id = node.key
            best, node = (bin_id, node.left) if capacity >= size else (best, node.right)
        return best

    def roomiest(self) -> int:
        """Return the bin with the most remaining capacity."""
        node = self._root
        while node.right:
            node = node.right
        return self.tightest(node.key[0])


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Build a node from two subtrees, rotating if their heights differ by two."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert_key(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(None, key, None, 1)
    if key < node.key:
        return _rebalance(_insert_key(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert_key(node.right, key))


def _removed(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(_removed(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _removed(node.right, key))
    if node.right is None:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _removed(node.right, successor.key))
