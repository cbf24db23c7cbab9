"""Signature trees over one task's token sets, with a dual-tree traversal for similarity joins.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes (Mamoulis,
Cheung and Lian, "Similarity Search in Sets and Categorical Data Using the Signature Tree", 2003).
A node pair is expanded only if the upper bound on its overlap can meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 4

_BITS_PER_TOKEN = 16
_BITMAP_WORDS_PER_STEP = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one tree level. The children of node ``i`` start at index ``FANOUT * i``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_listed: np.ndarray
    """Maximum number of potentially shared tokens in any set under the node."""
    max_hidden: np.ndarray
    """Maximum number of tokens lost to bit collisions within any one set under the node."""


def similar_sets(
    tokens: Sequence[np.ndarray],
    sizes: np.ndarray,
    split: int,
    threshold_pct: int,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield set pairs with Jaccard similarity of at least ``threshold_pct``, and their overlap.

    ``tokens`` holds each set's potentially shared tokens in sorted order, and ``sizes`` holds its
    total token count. Sets before index ``split`` are joined with the remaining sets, or
    self-joined if none remain. With ``spanning``, only a spanning forest is emitted: set pairs and
    node pairs that are already connected are skipped, so a cluster of near-duplicates costs about
    one comparison per member.
    """
    components = np.arange(len(tokens))
    leaves = _build_leaves(tokens, sizes)
    # Sets with the same minimum hash are likely similar, so grouping them keeps bitmaps sparse.
    order = np.lexsort((sizes, [token_set[0] for token_set in tokens]))
    self_join = split == len(tokens)
    left = order[order < split]
    right = left if self_join else order[order >= split]
    height = next(h for h in range(64) if FANOUT**h >= max(len(left), len(right)))
    left_tree = _build_tree(leaves, left, height)
    right_tree = left_tree if self_join else _build_tree(leaves, right, height)
    step = max(1, _BITMAP_WORDS_PER_STEP // leaves.bitmaps.shape[1])
    stack = [(height, np.zeros(1, dtype=int), np.zeros(1, dtype=int))]
    while stack:
        level, a, b = stack.pop()
        if spanning:
            left_labels, right_labels = (
                _uniform_labels(components[side], FANOUT**level)
                for side in (left, right)
            )
            disconnected = (left_labels[a] != right_labels[b]) | (left_labels[a] < 0)
            a, b = a[disconnected], b[disconnected]
        is_candidate = _can_meet_threshold(
            left_tree[level], a, right_tree[level], b, threshold_pct
        )
        a, b = a[is_candidate], b[is_candidate]
        if level > 0:
            node_counts = (
                len(tree[level - 1].bitmaps) for tree in (left_tree, right_tree)
            )
            a, b = _child_pairs(a, b, *node_counts, self_join)
            for start in range(0, len(a), step):
                stack.append(
                    (level - 1, a[start : start + step], b[start : start + step])
                )
            continue
        for x, y in zip(left[a].tolist(), right[b].tolist(), strict=True):
            if components[x] == components[y]:
                continue
            probed_tokens = tokens[y].take(
                tokens[y].searchsorted(tokens[x]), mode="clip"
            )
            overlap = np.count_nonzero(probed_tokens == tokens[x])
            if overlap * (100 + threshold_pct) >= threshold_pct * (sizes[x] + sizes[y]):
                if spanning:
                    components[components == components[x]] = components[y]
                yield x, y, overlap


def _build_leaves(tokens: Sequence[np.ndarray], sizes: np.ndarray) -> TreeLevel:
    token_counts = np.array([len(token_set) for token_set in tokens])
    width = int(token_counts.mean() * _BITS_PER_TOKEN) // 64 + 1
    bits = np.concatenate(tokens).view(np.uint64) % np.uint64(width * 64)
    bitmaps = np.zeros((len(tokens), width), dtype=np.uint64)
    word_idx = np.repeat(np.arange(len(tokens)) * width, token_counts) + (
        bits // 64
    ).astype(int)
    np.bitwise_or.at(bitmaps.ravel(), word_idx, np.uint64(1) << (bits % 64))
    collision_counts = token_counts - np.bitwise_count(bitmaps).sum(axis=1, dtype=int)
    return TreeLevel(bitmaps, sizes, sizes, token_counts, collision_counts)


def _build_tree(
    leaves: TreeLevel, leaf_indices: np.ndarray, height: int
) -> list[TreeLevel]:
    """Build a tree over the selected leaves and return its levels from leaves to root."""
    levels = [TreeLevel(*(field[leaf_indices] for field in leaves))]
    merge_ops = np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum
    for _ in range(height):
        offsets = np.arange(0, len(levels[-1].bitmaps), FANOUT)
        fields = zip(merge_ops, levels[-1], strict=True)
        levels.append(TreeLevel(*(op.reduceat(field, offsets) for op, field in fields)))
    return levels


def _can_meet_threshold(
    left: TreeLevel, a: np.ndarray, right: TreeLevel, b: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return a mask of the node pairs whose size and overlap bounds can meet the threshold."""
    common_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=int
    )
    bitmap_bound = common_bits + np.minimum(left.max_hidden[a], right.max_hidden[b])
    max_overlap = np.minimum(
        bitmap_bound, np.minimum(left.max_listed[a], right.max_listed[b])
    )
    return (
        (
            max_overlap * (100 + threshold_pct)
            >= threshold_pct * (left.min_size[a] + right.min_size[b])
        )
        & (100 * left.max_size[a] >= threshold_pct * right.min_size[b])
        & (100 * right.max_size[b] >= threshold_pct * left.min_size[a])
    )


def _child_pairs(
    a: np.ndarray, b: np.ndarray, left_count: int, right_count: int, self_join: bool
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.divmod(np.arange(FANOUT**2), FANOUT)
    a = (a[:, None] * FANOUT + rows).ravel()
    b = (b[:, None] * FANOUT + columns).ravel()
    is_valid = (a < left_count) & (b < right_count) & ((a <= b) | (not self_join))
    return a[is_valid], b[is_valid]


def _uniform_labels(labels: np.ndarray, leaves_per_node: int) -> np.ndarray:
    """Return the label shared by all leaves of each node, or -1 if their labels differ."""
    offsets = np.arange(0, len(labels), leaves_per_node)
    min_labels = np.minimum.reduceat(labels, offsets)
    return np.where(min_labels == np.maximum.reduceat(labels, offsets), min_labels, -1)
