"""Vectorized batch inference for regression trees.

Each feature value is replaced by its rank among that feature's split thresholds. Each node is
bit-packed into one word. From the most significant bit, it holds the left child's slot, a field
that overflows when a rank above the threshold's rank is added, and the feature index. The right
child occupies the next slot, so the carry selects the right branch and each level needs only two
lookups. Leaves point to themselves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs traversed at once, sized to fit in the CPU cache with their trees.
_TRAVERSAL_BATCH_SIZE = 2**14
_MAX_PREDICTIONS_PER_BLOCK = 2**20
_CONTRIBUTION_BATCH_SIZE = 100


@dataclass(frozen=True)
class PackedTrees:
    """Packed word and value per slot, root slot and depth per tree, and thresholds per feature."""

    words: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    depths: list[int]
    thresholds: dict[int, np.ndarray]
    rank_shift: int
    slot_shift: int


def pack_trees(nodes: pa.Table) -> PackedTrees:
    """Pack node rows into flat arrays ordered by tree_id, skipping trees without a root.

    The columns are tree_id, node_no (at least 1), position (the feature index, or -1 for a
    node with no split), threshold and node_value.
    """
    tree_id, node_no = (column.to_numpy() for column in nodes.columns[:2])
    order = np.lexsort((node_no, tree_id))
    tree_id, node_no, position, threshold, value = (
        c.to_numpy()[order] for c in nodes.columns
    )
    roots, depths, children = _link_nodes(tree_id, node_no)

    splits = np.flatnonzero(position >= 0)
    features = position[splits]
    ranks = np.empty(len(splits), np.int64)
    thresholds = {}
    for feature in np.unique(features).tolist():
        indices = np.flatnonzero(features == feature)
        thresholds[feature] = np.unique(threshold[splits[indices]])
        ranks[indices] = thresholds[feature].searchsorted(threshold[splits[indices]])
    rank_shift = max(thresholds, default=0).bit_length()
    slot_shift = rank_shift + max(map(len, thresholds.values()), default=0).bit_length()
    right_slots = 2 * np.arange(len(splits)) + 1
    split_words = np.zeros(len(value), np.int64)
    split_words[splits] = (
        (right_slots << slot_shift) - ((ranks + 1) << rank_shift) + features
    )

    # Two slots per split, followed by the roots. A missing child is a leaf with its parent's value.
    node_idx = np.append(children[splits], roots)
    is_leaf = position[node_idx] < 0
    is_leaf[: 2 * len(splits)] |= node_idx[: 2 * len(splits)] == splits.repeat(2)
    words = np.where(
        is_leaf, np.arange(len(node_idx)) << slot_shift, split_words[node_idx]
    )
    root_slots = np.arange(2 * len(splits), len(node_idx))
    return PackedTrees(
        words, value[node_idx], root_slots, depths, thresholds, rank_shift, slot_shift
    )


def _link_nodes(
    tree_id: np.ndarray, node_no: np.ndarray
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return roots, depths and children of sorted nodes. A missing child maps to its parent."""
    starts = np.flatnonzero(np.diff(tree_id, prepend=tree_id[:1] - 1)).tolist()
    roots = []
    depths = []
    children = np.arange(len(node_no), dtype=np.int32).repeat(2)
    for root, end in pairwise([*starts, len(node_no)]):
        tree_nodes = node_no[root:end]
        if tree_nodes[0] == 1:
            parent = tree_nodes.searchsorted(tree_nodes >> 1)
            child = np.flatnonzero(tree_nodes[parent] == tree_nodes >> 1)
            children[2 * (root + parent[child]) + (tree_nodes[child] & 1)] = (
                root + child
            )
            roots.append(root)
            depths.append(int(tree_nodes[-1]).bit_length() - 1)
    return np.array(roots, np.int32), depths, children.reshape(-1, 2)


def predict_per_tree(
    trees: PackedTrees, columns: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield a (rows, trees) array of predictions for each row block of the columnar input."""
    block_size = min(
        _MAX_PREDICTIONS_PER_BLOCK // len(trees.roots) + 1, _TRAVERSAL_BATCH_SIZE
    )
    for block in _encode_row_blocks(trees, columns, block_size):
        predictions = np.empty((len(trees.roots), len(block)))
        for tree_batch in _tree_batches(
            trees, _TRAVERSAL_BATCH_SIZE // max(len(block), 1)
        ):
            slots = trees.roots[tree_batch, None]
            for _, next_slots in _traverse(
                trees, block, slots, max(trees.depths[tree_batch])
            ):
                slots = next_slots
            predictions[tree_batch] = trees.values.take(slots)
        yield predictions.T


def compute_path_contributions(
    trees: PackedTrees, columns: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """Decompose each block's summed predictions into bias (root values) and feature contributions.

    The change in node value at each step of a decision path is attributed to the split feature.
    """
    for block in _encode_row_blocks(
        trees, columns, _TRAVERSAL_BATCH_SIZE // _CONTRIBUTION_BATCH_SIZE
    ):
        contributions, bias = np.zeros(block.size), 0.0
        for tree_batch in _tree_batches(trees, _CONTRIBUTION_BATCH_SIZE):
            src = trees.roots[tree_batch, None]
            bias += trees.values[src].sum()
            for flat_indices, dst in _traverse(
                trees, block, src, max(trees.depths[tree_batch])
            ):
                delta = np.where(
                    dst == src, 0.0, trees.values.take(dst) - trees.values.take(src)
                )
                contributions += np.bincount(
                    flat_indices.ravel(), delta.ravel(), block.size
                )
                src = dst
        yield np.column_stack(
            [np.full(len(block), bias), contributions.reshape(block.shape)]
        )


def _tree_batches(trees: PackedTrees, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, start + batch_size)
        for start in range(0, len(trees.roots), batch_size)
    )


def _encode_row_blocks(
    trees: PackedTrees, columns: Sequence[pa.Array], size: int
) -> list[np.ndarray]:
    """Return row blocks of threshold ranks, shifted to align with the packed word's rank field."""
    ranks = np.zeros((len(columns[0]), len(columns)), np.int64)
    for feature, thresholds in trees.thresholds.items():
        values = columns[feature].to_numpy(zero_copy_only=False)
        ranks[:, feature] = thresholds.searchsorted(values) << trees.rank_shift
    return np.split(ranks, range(size, len(ranks), size))


def _traverse(
    trees: PackedTrees, block: np.ndarray, slots: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Descend from `slots`, yielding each level's flat indices into `block` and the next slots."""
    row_offsets = np.arange(len(block)) * block.shape[1]
    feature_mask = (1 << trees.rank_shift) - 1
    for _ in range(depth):
        # Indices are always in range; mode="wrap" is just the cheapest way to skip bounds checks.
        words = trees.words.take(slots, mode="wrap")
        flat_indices = (words & feature_mask) + row_offsets
        slots = block.take(flat_indices, mode="wrap")
        slots += words
        slots >>= trees.slot_shift
        yield flat_indices, slots


def heap_numbers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute 1-based heap numbers from child indices (-1 for a leaf). The root is at index 0."""
    node_no = np.ones(len(left), dtype=np.int64)
    level = np.array([0])
    while (parents := level[left[level] >= 0]).size:
        node_no[left[parents]] = 2 * node_no[parents]
        node_no[right[parents]] = 2 * node_no[parents] + 1
        level = np.concatenate([left[parents], right[parents]])
    return node_no
