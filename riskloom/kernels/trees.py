"""Margins and exact Shapley values (TreeSHAP) of an additive tree ensemble, for one batch of rows.

In the game of Lundberg et al. ("From local explanations to global understanding with explainable AI for trees", 2020),
a tree follows the row at splits on known features and takes the cover-weighted mean of the children at all others. Each
leaf is then a product game over the features on its path. Let z_j be the fraction of cover that satisfies feature j's
split conditions, and o_j be 1 if the row satisfies them and 0 otherwise. The contribution of feature i is

    value * (o_i - z_i) * integral over t from 0 to 1 of the product over j != i of (z_j + t * (o_j - z_j)).

The integrand is a polynomial, so Gauss-Legendre quadrature is exact.

A subtree's contribution depends only on the row's decision pattern: its outcomes at the few splits in and above that
subtree. The integrals are therefore computed once per observed pattern, and contributions are looked up for each row.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

ROOT = 1
# A subtree is explained as one unit if it has at most this many splits, including ancestor splits.
_BRANCH_SPLITS = 12
# Up to this many nodes, evaluating every split on all rows is faster than partitioning the rows at each split.
_SMALL_TREE_NODES = 127


class Node(NamedTuple):
    """A leaf or split node. A split at node n routes values below ``threshold`` to node 2n and the rest to 2n + 1.

    For a leaf, ``feature_no`` is None and ``value`` is its contribution to the log-odds of fraud. ``cover`` is the
    number of training rows that reached the node, and ``gain`` is the loss reduction from its split.
    """

    feature_no: int | None
    threshold: float
    value: float
    cover: float
    gain: float


Tree = Mapping[int, Node]
# Maps each feature on a path to the fraction of cover and the mask of rows that satisfy its split conditions.
_PathConditions = Mapping[int, tuple[float, np.ndarray]]


def children(number: int) -> tuple[int, int]:
    """Return the node numbers of a split's left and right children."""
    return 2 * number, 2 * number + 1


def base_value(trees: Sequence[Tree]) -> float:
    """Return the margin when no feature is known: the sum of each tree's cover-weighted mean leaf value."""
    leaves = (
        (node, tree[ROOT])
        for tree in trees
        for node in tree.values()
        if node.feature_no is None
    )
    return sum(leaf.value * leaf.cover / root.cover for leaf, root in leaves)


def margins(points: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Return each row's margin: the sum of its leaf values across all trees."""
    columns = np.ascontiguousarray(points.T)
    total = np.zeros(len(points))
    row_indices = np.arange(len(points))
    for tree in trees:
        if len(tree) <= _SMALL_TREE_NODES:
            values = []
            leaf_indices = _assign_leaf_indices(columns, tree, ROOT, values)
            total += np.take(values, leaf_indices, mode="clip")
            continue
        for value, rows in _reached_leaves(columns, row_indices, tree, ROOT):
            total[rows] += value
    return total


def attributions(points: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Return the Shapley value of every feature for each row."""
    columns = np.ascontiguousarray(points.T)
    shap_values = np.zeros_like(columns)
    row_indices = np.arange(len(points))
    buffer = np.empty(len(points))
    quad_nodes, weights = np.polynomial.legendre.leggauss(
        max(map(max, trees)).bit_length() // 2 + 1
    )
    quad_nodes = (quad_nodes[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2

    for tree in trees:
        for top, patterns, num_patterns in _iter_subtrees(
            columns, tree, ROOT, np.zeros(len(points), np.int16), 1
        ):
            row_by_pattern = np.full(num_patterns, -1)
            row_by_pattern[patterns] = row_indices
            observed_patterns = np.flatnonzero(row_by_pattern >= 0)
            subtree_contribs = {}
            for value, conditions in _leaf_tests(
                columns, row_by_pattern[observed_patterns], tree, top, ROOT, {}
            ):
                if not conditions:
                    continue
                cover_fractions = np.array(
                    [[fraction] for fraction, _ in conditions.values()]
                )
                deltas = (
                    np.array([mask for _, mask in conditions.values()])
                    - cover_fractions
                )
                factors = cover_fractions + quad_nodes * deltas
                leaf_contribs = (
                    value
                    * deltas
                    * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(
                        axis=0
                    )
                )
                for feature_no, contrib in zip(conditions, leaf_contribs, strict=True):
                    subtree_contribs[feature_no] = (
                        subtree_contribs.get(feature_no, 0.0) + contrib
                    )
            contrib_by_pattern = np.empty(num_patterns)
            for feature_no, contrib in subtree_contribs.items():
                contrib_by_pattern[observed_patterns] = contrib
                shap_values[feature_no] += contrib_by_pattern.take(
                    patterns, out=buffer, mode="clip"
                )
    return shap_values.T


def _assign_leaf_indices(
    columns: np.ndarray, tree: Tree, number: int, values: list[float]
) -> np.ndarray | np.uint8:
    """Append a subtree's leaf values to ``values`` and return the index of each row's leaf in that list."""
    node = tree[number]
    if node.feature_no is None:
        values.append(node.value)
        return np.uint8(len(values) - 1)
    left, right = (
        _assign_leaf_indices(columns, tree, child, values) for child in children(number)
    )
    return right - (right - left) * (columns[node.feature_no] < node.threshold).view(
        np.uint8
    )


def _reached_leaves(
    columns: np.ndarray, rows: np.ndarray, tree: Tree, number: int
) -> Iterator[tuple[float, np.ndarray]]:
    node = tree[number]
    if node.feature_no is None:
        yield node.value, rows
    elif len(rows):
        is_below = columns[node.feature_no].take(rows) < node.threshold
        for child, child_mask in zip(
            children(number), (is_below, ~is_below), strict=True
        ):
            yield from _reached_leaves(columns, rows.compress(child_mask), tree, child)


def _iter_split_nodes(tree: Tree, number: int) -> Iterator[Node]:
    if tree[number].feature_no is not None:
        yield tree[number]
        for child in children(number):
            yield from _iter_split_nodes(tree, child)


def _iter_subtrees(
    columns: np.ndarray,
    tree: Tree,
    number: int,
    patterns: np.ndarray,
    num_patterns: int,
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Split a tree into small subtrees, yielding each root, the rows' pattern IDs and their exclusive upper bound."""
    splits = list(_iter_split_nodes(tree, number))
    is_small = len(splits) <= max(1, _BRANCH_SPLITS + 1 - number.bit_length())
    for split in splits if is_small else splits[:1]:
        if num_patterns > 2**_BRANCH_SPLITS:
            observed_patterns, patterns = np.unique(patterns, return_inverse=True)
            num_patterns = len(observed_patterns)
        patterns = 2 * patterns + (columns[split.feature_no] < split.threshold)
        num_patterns = 2 * num_patterns
    if is_small:
        yield number, patterns.astype(np.intp), num_patterns
        return
    for child in children(number):
        yield from _iter_subtrees(columns, tree, child, patterns, num_patterns)


def _leaf_tests(
    columns: np.ndarray,
    rows: np.ndarray,
    tree: Tree,
    top: int,
    number: int,
    conditions: _PathConditions,
) -> Iterator[tuple[float, _PathConditions]]:
    """Yield each leaf value in the subtree rooted at ``top``, with its full path's conditions evaluated on ``rows``."""
    node = tree[number]
    if node.feature_no is None:
        yield node.value, conditions
        return
    cover_fraction, mask = conditions.get(node.feature_no, (1.0, True))
    is_below = columns[node.feature_no][rows] < node.threshold
    for child, child_mask in zip(children(number), (is_below, ~is_below), strict=True):
        levels_above_top = top.bit_length() - child.bit_length()
        if levels_above_top < 0 or top >> levels_above_top == child:
            child_condition = (
                cover_fraction * tree[child].cover / node.cover,
                mask & child_mask,
            )
            yield from _leaf_tests(
                columns,
                rows,
                tree,
                top,
                child,
                {**conditions, node.feature_no: child_condition},
            )
