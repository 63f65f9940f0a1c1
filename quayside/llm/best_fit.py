"""Best-fit-decreasing bin packing on a histogram of sizes.

Items of the same size are interchangeable, and the best-fit bin remains the best fit until it is full. Items are
therefore assigned in batches, and the cost depends on the number of distinct sizes and bins, not on the item count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class BinAssignment(NamedTuple):
    """Assignment to a bin of the items of one size whose rank within that size is in ``[first, end)``."""

    size: int
    first: int
    end: int
    bin: int


def pack_best_fit(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign ``(size, count)`` items, largest first, to the open bin with the least free space that fits them.

    Ties go to the bin opened first. An item larger than the capacity gets its own bin.
    """
    assignments, open_bins, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_assigned < count:
            best_bin, open_bins = _pop_ceiling(open_bins, (size, 0))
            if best_bin is None:
                best_bin = (max(capacity, size), num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = best_bin
            batch_size = min(
                count - num_assigned, free_space // size if size else count
            )
            assignments.append(
                BinAssignment(size, num_assigned, num_assigned + batch_size, bin_id)
            )
            open_bins = _insert(open_bins, (free_space - batch_size * size, bin_id))
            num_assigned += batch_size
    return assignments


def find_bin_capacity(histogram: Histogram, max_bins: int) -> int:
    """Return a capacity at which ``pack_best_fit`` needs at most ``max_bins`` bins.

    The result is the average load per bin if that fits, otherwise one more than a capacity that does not fit.
    Items larger than the average load get their own bins and do not raise the capacity of the others.
    """

    def fits(capacity: int) -> bool:
        return all(
            assignment.bin < max_bins
            for assignment in pack_best_fit(histogram, capacity)
        )

    total_size = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in sorted(histogram, reverse=True):
        if size * shared_bins <= total_size:
            break
        total_size = total_size - size * count
        shared_bins = shared_bins - count
    low, step = -(-total_size // shared_bins) - 1, 1
    while not fits(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


class _AvlNode(NamedTuple):
    """A node of the AVL tree that orders the open bins by ``(free_space, bin_id)``."""

    left: _AvlNode | None
    key: tuple[int, int]
    right: _AvlNode | None
    height: int


def _insert(tree: _AvlNode | None, key: tuple[int, int]) -> _AvlNode:
    if tree is None:
        return _node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _AvlNode | None, min_key: tuple[int, int]
) -> tuple[tuple[int, int] | None, _AvlNode | None]:
    """Return the smallest key that is at least ``min_key`` (or ``None``), and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        ceiling, right = _pop_ceiling(tree.right, min_key)
        return ceiling, _rebalance(tree.left, tree.key, right)
    ceiling, left = _pop_ceiling(tree.left, min_key)
    if ceiling is not None:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, min_key)
    return tree.key, left if successor is None else _rebalance(left, successor, right)


def _rebalance(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _node(outer, left.key, _node(inner, key, right))
        return _node(
            _node(outer, left.key, inner.left),
            inner.key,
            _node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _node(_node(left, key, inner), right.key, outer)
        return _node(
            _node(left, key, inner.left),
            inner.key,
            _node(inner.right, right.key, outer),
        )
    return _node(left, key, right)


def _node(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
