"""Aggregate a task's binned rows into histograms per node and feature, and find the best splits.

Each histogram cell is a complex number, so one addition updates both statistics: the real part
is the weighted row count, and the imaginary part is the weighted label sum.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

BINS = 32

# A row's path through this many levels fits in a byte. At deeper levels, traversing the tree is
# faster than using a bitmask per node.
_MASKED_LEVELS = 8
_MAX_CACHED_MASKS = 512

# Histograms for this many nodes fit in the CPU cache during split evaluation.
_NODE_BATCH_SIZE = 128

# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class BootstrapSample:
    """A tree's bootstrap sample of one row block.

    `rows` indexes the `bins` matrix, `times` holds the bootstrap weights, and `slots` holds each
    row's node index.
    """

    bins: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    times: np.ndarray
    slots: np.ndarray

    @cached_property
    def added(self) -> np.ndarray:
        """Each row's contribution to a histogram cell."""
        contributions = np.empty(len(self.rows), complex)
        contributions.real, contributions.imag = self.times, self.times * self.labels
        return contributions

    @cached_property
    def squares(self) -> np.ndarray:
        """Each row's contribution to the sum of squared labels."""
        return self.added.imag * self.labels

    @cached_property
    def _starts(self) -> np.ndarray:
        return self.rows * self.bins.shape[1]

    def bins_at(self, feature_by_slot: np.ndarray) -> np.ndarray:
        """Return each row's bin for the feature assigned to its slot."""
        indices = _gather(feature_by_slot, self.slots)
        return _gather(self.bins, np.add(self._starts, indices, out=indices))


class BinnedPartition:
    """A task's row blocks, stored in `runs` as (block id, bins, labels) tuples.

    Splits are applied 64 rows at a time using a bitmask of the rows that go right. The bitmasks
    are cached and shared across trees.
    """

    def __init__(self, blocks: Sequence[tuple]) -> None:
        self.runs = blocks
        self._columns = np.hstack([bins.T.copy() for _, bins, _ in blocks])
        self._masks = {}

    def turns(self, splits: np.ndarray, n_levels: int) -> list[np.ndarray]:
        """Return each row's decision path as a byte, with one array per block.

        Each level uses one bit, set if the row goes right. The root's bit is the most significant.
        """
        n_rows = self._columns.shape[1]
        split_by_node = {
            node: split
            for node, *split in splits[splits[:, 0] < 1 << n_levels].tolist()
        }
        root_mask = _pack_bitmask(np.ones(n_rows, bool))
        level_masks = np.zeros((n_levels, len(root_mask)), np.uint64)
        stack = [(1, root_mask)]
        while stack:
            node, node_mask = stack.pop()
            if node in split_by_node:
                right_mask = node_mask & self._above(*split_by_node[node])
                level_masks[node.bit_length() - 1] |= right_mask
                if 2 * node < 1 << n_levels:
                    stack += (2 * node, node_mask ^ right_mask), (
                        2 * node + 1,
                        right_mask,
                    )
        paths = np.zeros(n_rows, np.uint8)
        for level_mask in level_masks:
            paths += paths
            paths += np.unpackbits(level_mask.view(np.uint8), count=n_rows)
        return np.split(
            paths, np.cumsum([len(labels) for *_, labels in self.runs])[:-1]
        )

    def _above(self, feature_idx: int, last_bin: int) -> np.ndarray:
        if (mask := self._masks.get((feature_idx, last_bin))) is None:
            mask = _pack_bitmask(self._columns[feature_idx] > last_bin)
            if len(self._masks) < _MAX_CACHED_MASKS:
                self._masks[feature_idx, last_bin] = mask
        return mask


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range; "wrap" is just the cheapest way to skip bounds checking.
    return values.take(indices, mode="wrap")


def _pack_bitmask(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


@dataclass(frozen=True)
class TreeGrower:
    """Grows a forest's trees with shared settings, trying `n_tried` random features per node."""

    n_features: int
    n_tried: int
    max_depth: int
    min_rows: int
    seed: int
    bootstrap: bool = True

    def draw(
        self,
        partition: BinnedPartition,
        tree: int,
        splits: np.ndarray,
        nodes: np.ndarray,
    ) -> Iterator[BootstrapSample]:
        """For each block, yield the tree's sampled rows that `splits` route to `nodes`.

        Each split is a (node, feature index, last left bin) triple.
        """
        node_ids = np.union1d([1], child_nodes(splits[:, 0]))
        split_idx = node_ids.searchsorted(splits[:, 0])
        # Encode each node as its `transitions` offset (high 32 bits) and split feature (low 32).
        codes = np.arange(len(node_ids)) * BINS << 32
        codes[split_idx] += splits[:, 1]
        transitions = codes.repeat(BINS).reshape(-1, BINS)
        goes_right = np.arange(BINS) > splits[:, 2:]
        transitions[split_idx] = codes[
            node_ids.searchsorted(2 * splits[:, :1]) + goes_right
        ]
        slot_by_offset = np.full(transitions.size, -1)
        slot_by_offset[node_ids.searchsorted(nodes) * BINS] = np.arange(len(nodes))

        depth = int(nodes.max()).bit_length() - 1
        masked_depth = min(depth, _MASKED_LEVELS)
        code_by_path = codes[:1]
        for _ in range(masked_depth):
            code_by_path = transitions[(code_by_path >> 32) // BINS][:, [0, -1]].ravel()
        slot_by_path = slot_by_offset.take(code_by_path >> 32)

        rng = np.random.PCG64([self.seed % 2**64, tree, partition.runs[0][0]])
        for (_, bins, labels), paths in zip(
            partition.runs, partition.turns(splits, masked_depth)
        ):
            weights = self._times_drawn(rng, len(labels))
            rows = np.flatnonzero(weights > 0)
            if depth == masked_depth:
                slots = _gather(slot_by_path, _gather(paths, rows))
            else:
                starts = rows * self.n_features
                code = _gather(code_by_path, _gather(paths, rows))
                for _ in range(depth - masked_depth):
                    code = _gather(
                        transitions,
                        (code >> 32) + _gather(bins, (code & 0xFFFFFFFF) + starts),
                    )
                slots = _gather(slot_by_offset, code >> 32)
            if slots.min(initial=0) < 0:
                selected = np.flatnonzero(slots >= 0)
                rows = _gather(rows, selected)
                slots = _gather(slots, selected)
            yield BootstrapSample(
                bins, rows, _gather(labels, rows), _gather(weights, rows), slots
            )

    def add_up(
        self, samples: Iterable[BootstrapSample], tree: int, nodes: np.ndarray
    ) -> np.ndarray:
        """Return one row per node in a level: sum of squared labels, then feature histograms."""
        return _build_histograms(samples, self._tried(tree, nodes))

    def choose(self, sums: np.ndarray, tree: int, nodes: np.ndarray) -> Columns:
        """Choose each node's best split by variance reduction. Leaves get `position` -1."""
        return self._choose(sums, tree, nodes, self._tried(tree, nodes))

    def finish(
        self, samples: Sequence[BootstrapSample], tree: int, node: int
    ) -> Iterator[Columns]:
        """Yield, level by level, the subtree of a node whose rows are all in `samples`.

        Updates the samples' slots in place. Rows that reach a leaf move to a sentinel slot, which
        is cheaper than filtering them out.
        """
        nodes = np.array([node])
        while True:
            candidates = self._tried(tree, nodes)
            sums = _build_histograms(samples, np.vstack([candidates, candidates[:1]]))
            level = self._choose(sums[:-1], tree, nodes, candidates)
            yield level
            split_idx = np.flatnonzero(level["position"] >= 0)
            if not split_idx.size:
                return
            feature_by_slot = np.append(level["position"].clip(0), 0)
            transitions = np.full((len(feature_by_slot), BINS), 2 * len(split_idx))
            goes_right = np.arange(BINS) > level["last_bin"][split_idx, None]
            transitions[split_idx] = 2 * np.arange(len(split_idx))[:, None] + goes_right
            for sample in samples:
                cell_idx = sample.slots * BINS + sample.bins_at(feature_by_slot)
                transitions.take(cell_idx, mode="wrap", out=sample.slots)
            nodes = child_nodes(nodes[split_idx])

    def _choose(
        self, sums: np.ndarray, tree: int, nodes: np.ndarray, candidates: np.ndarray
    ) -> Columns:
        batches = np.split(sums, range(_NODE_BATCH_SIZE, len(nodes), _NODE_BATCH_SIZE))
        best, gains, n_left, total = map(
            np.concatenate, zip(*map(self._best_cells, batches))
        )
        n_rows, mean = total.real, total.imag / total.real
        candidate_idx, last_bin = np.divmod(best, BINS)
        gain = gains / n_rows**2
        # Use a tolerance, since rounding error can give identical labels slightly different means.
        is_split = (gain > (1e-11 * mean) ** 2) & (nodes < 1 << self.max_depth)
        return {
            "tree_id": np.full(len(nodes), tree),
            "node_no": nodes,
            "position": np.where(
                is_split, candidates[np.arange(len(nodes)), candidate_idx], -1
            ),
            "last_bin": last_bin,
            "n_rows": n_rows.astype(np.int64),
            "n_left": n_left.astype(np.int64),
            "node_value": mean,
            "gain": gain,
            "impurity": np.maximum(sums[:, 0].real / n_rows - mean**2, 0),
        }

    def _best_cells(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best split cell, unnormalized gain, left row count and totals.

        Empty bins are skipped because splitting after one duplicates the previous split.
        """
        cells = sums[:, 1:].reshape(len(sums), -1, BINS)
        cumulative = cells.cumsum(axis=2).reshape(len(sums), -1)
        nonempty_idx = np.flatnonzero(cells.real > 0)
        left = cumulative.take(nonempty_idx)
        right = cumulative.take(nonempty_idx | BINS - 1) - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left.real - right.imag / right.real
            split_gains = mean_diff * mean_diff * left.real * right.real
        gains = np.zeros(cumulative.shape)
        has_min_rows = np.minimum(left.real, right.real) >= self.min_rows
        gains.ravel()[nonempty_idx] = np.where(has_min_rows, split_gains, 0)
        best = np.arange(len(sums)), gains.argmax(axis=1)
        return (
            best[1],
            gains[best],
            cumulative[best].real,
            cumulative[:, BINS - 1].copy(),
        )

    def _times_drawn(self, rng: np.random.PCG64, n_rows: int) -> np.ndarray:
        if not self.bootstrap:
            return np.ones(n_rows, np.uint8)
        bits = rng.random_raw(n_rows // 4 + 1)
        return _gather(_POISSON_LOOKUP, bits.view(np.uint16)[:n_rows])

    def _tried(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features using SplitMix64.

        At the maximum depth only node totals are needed, so one feature is enough.
        """
        keys = _feature_keys(self.seed, tree, self.n_features)
        keys = keys + nodes.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15
        keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
        keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
        n_candidates = self.n_tried if nodes[0] < 1 << self.max_depth else 1
        return np.sort(keys.argsort(axis=1)[:, :n_candidates], axis=1)


@lru_cache
def _feature_keys(seed: int, tree: int, n_features: int) -> np.ndarray:
    return np.random.PCG64([seed % 2**64, tree]).jumped().random_raw(n_features)


def _build_histograms(
    samples: Iterable[BootstrapSample], candidates: np.ndarray
) -> np.ndarray:
    """Build the histograms for `TreeGrower.add_up`, given a row of candidate features per slot."""
    feature_indices = candidates.T.copy()
    width = 1 + candidates.shape[1] * BINS
    sums = np.zeros(len(candidates) * width, complex)
    squares = np.zeros(len(candidates))
    for sample in samples:
        squares += np.bincount(sample.slots, sample.squares, len(candidates))
        offsets = sample.slots * width
        for i, feature_by_slot in enumerate(feature_indices):
            np.add.at(
                sums[1 + i * BINS :],
                offsets + sample.bins_at(feature_by_slot),
                sample.added,
            )
    sums[::width] = squares
    return sums.reshape(len(candidates), width)


def child_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left and right child ids, interleaved in a flat array."""
    return np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()


def bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute equal-frequency bin edges. With at most `BINS` distinct values, each gets a bin."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints
    cumulative = np.bincount(inverse, counts).cumsum()
    mid_ranks = (cumulative[:-2] + cumulative[1:-1]) / 2
    return np.unique(
        midpoints[mid_ranks.searchsorted(np.arange(1, BINS) * cumulative[-1] / BINS)]
    )
