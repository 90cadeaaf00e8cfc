"""Bin and pack a task's training rows, and serialize per-node data as shuffle payloads.

Each payload is tagged with the id of its task's first row block (`run`). Payloads are merged in
that order, so floating-point sums don't depend on arrival order.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabreg.kernels.histograms import TreeGrower, BinnedPartition, BootstrapSample

# Sized so that a block's working arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 2**14
_NODES_PER_PAYLOAD = 128

Batches = Iterable[pa.RecordBatch]


def to_bins(edges: Sequence[np.ndarray], batches: Batches) -> Batches:
    """Convert rows of features and a label into `bins` (one byte per feature) and `label`."""
    for batch in batches:
        *features, label = batch.columns
        bins = np.empty((len(batch), len(edges)), np.uint8)
        for feature_idx, values in enumerate(features):
            bins[:, feature_idx] = edges[feature_idx].searchsorted(values.to_numpy())
        rows = pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        )
        yield pa.record_batch({"bins": rows.cast(pa.binary()), "label": label})


def pack(batches: Batches) -> Batches:
    """Pack a partition's binned rows into one record per block, keyed by its first `row` value."""
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    for offset in range(0, len(table), _ROWS_PER_BLOCK):
        block = table.slice(offset, _ROWS_PER_BLOCK)
        bins = b"".join(block["bins"].to_numpy())
        labels = block["label"].to_numpy().tobytes()
        yield pa.record_batch(
            {"run": [block["row"][0].as_py()], "bins": [bins], "labels": [labels]}
        )


def send_histograms(
    growth: TreeGrower, wanted: Sequence[tuple], batches: Batches
) -> Batches:
    """Yield payloads of partial node histograms for each (tree, splits, nodes) in `wanted`."""
    if not (blocks := _unpack_blocks(growth, batches)):
        return
    partition = BinnedPartition(blocks)
    for tree, splits, nodes in wanted:
        sums = growth.add_up(growth.draw(partition, tree, splits, nodes), tree, nodes)
        offsets = np.arange(0, len(nodes), _NODES_PER_PAYLOAD)
        contents = (
            (ids, *_to_sparse_histograms(part))
            for ids, part in _slice_arrays(offsets, nodes, sums)
        )
        yield _pack_payloads(tree, nodes[offsets], blocks[0][0], contents)


def _to_sparse_histograms(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sums of squared labels, a non-empty cell bitmap, and their counts and label sums."""
    is_nonempty = sums[:, 1:].real > 0
    cells = sums[:, 1:].take(np.flatnonzero(is_nonempty))
    counts = cells.real.astype(np.min_scalar_type(int(cells.real.max(initial=0))))
    return sums[:, 0].real, np.packbits(is_nonempty), counts, cells.imag.copy()


def choose_cuts(growth: TreeGrower, parcels: pa.Table) -> pa.Table:
    """Merge the partial histograms in `parcels` and choose the best split for each node."""
    node_ids, squares, bitmaps, *stats = _unpack_payloads(
        parcels, np.int64, float, np.uint8, np.uint8, float
    )
    cells = np.zeros(8 * len(bitmaps[0]), complex)
    for bitmap, counts, label_sums in zip(bitmaps, *stats):
        if label_sums.size:
            partial_sums = counts.view(f"u{counts.size // label_sums.size}").astype(
                complex
            )
            partial_sums.imag = label_sums
            np.add.at(
                cells, np.flatnonzero(np.unpackbits(bitmap).view(bool)), partial_sums
            )
    merged = np.column_stack([sum(squares), cells.reshape(len(node_ids[0]), -1)])
    return pa.table(growth.choose(merged, parcels["tree_id"][0].as_py(), node_ids[0]))


def send_rows(growth: TreeGrower, wanted: Sequence[tuple], batches: Batches) -> Batches:
    """Yield per-node payloads of sampled rows for each (tree, splits, nodes) in `wanted`."""
    if not (blocks := _unpack_blocks(growth, batches)):
        return
    partition = BinnedPartition(blocks)
    for tree, splits, nodes in wanted:
        samples = growth.draw(partition, tree, splits, nodes)
        parts = [
            (s.slots, s.bins.take(s.rows, axis=0), s.labels, s.times) for s in samples
        ]
        slots, *arrays = map(np.concatenate, zip(*parts))
        if slots.size:
            order = slots.astype(np.min_scalar_type(len(nodes))).argsort(kind="stable")
            offsets = np.flatnonzero(np.diff(slots[order], prepend=-1))
            arrays = (array.take(order, axis=0) for array in arrays)
            contents = _slice_arrays(offsets, *arrays)
            yield _pack_payloads(
                tree, nodes[slots[order[offsets]]], blocks[0][0], contents
            )


def grow_branch(growth: TreeGrower, parcels: pa.Table) -> pa.Table:
    """Grow the subtree rooted at the node whose rows are in `parcels`."""
    bins, labels, weights = map(
        np.concatenate, _unpack_payloads(parcels, np.uint8, np.float64, np.uint8)
    )
    offsets = range(_ROWS_PER_BLOCK, len(labels), _ROWS_PER_BLOCK)
    samples = []
    blocks = (
        np.split(arr, offsets)
        for arr in (bins.reshape(len(labels), -1), labels, weights)
    )
    for block_bins, *labels_and_weights in zip(*blocks):
        rows = np.arange(len(block_bins))
        samples.append(
            BootstrapSample(block_bins, rows, *labels_and_weights, np.zeros_like(rows))
        )
    levels = growth.finish(
        samples, parcels["tree_id"][0].as_py(), parcels["node_no"][0].as_py()
    )
    return pa.concat_tables(map(pa.table, levels)).combine_chunks()


def _unpack_blocks(growth: TreeGrower, batches: Batches) -> list[tuple]:
    blocks = (block.values() for batch in batches for block in batch.to_pylist())
    return [
        (
            block_id,
            np.frombuffer(bins, np.uint8).reshape(-1, growth.n_features),
            np.frombuffer(labels),
        )
        for block_id, bins, labels in blocks
    ]


def _slice_arrays(
    offsets: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split all arrays at the given start offsets and return one tuple of slices per offset."""
    return zip(*(np.split(array, offsets[1:]) for array in arrays))


def _pack_payloads(
    tree: int, nodes: np.ndarray, block_id: int, contents: Iterable[tuple]
) -> pa.RecordBatch:
    """Serialize each node's arrays into one payload row."""
    return pa.RecordBatch.from_pylist(
        [
            {
                "tree_id": tree,
                "node_no": node,
                "run": block_id,
                "arrays": [a.tobytes() for a in arrays],
            }
            for node, arrays in zip(nodes.tolist(), contents)
        ]
    )


def _unpack_payloads(parcels: pa.Table, *dtypes: type) -> list[list[np.ndarray]]:
    """Deserialize payloads in `run` order, returning one list of arrays per field."""
    payloads = [parcels["arrays"][idx] for idx in parcels["run"].to_numpy().argsort()]
    return [
        [np.frombuffer(payload[idx].as_py(), dtype) for payload in payloads]
        for idx, dtype in enumerate(dtypes)
    ]
