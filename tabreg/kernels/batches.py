"""Coalesce and group Arrow batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Large enough to hold many rows per group when there are a few hundred groups.
_CHUNK_BYTES = 16 * 2**20


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_group_values(
    batches: Iterable[pa.RecordBatch], keys: list[str], column: str
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield (group key, column values) pairs per chunk. A key may appear more than once."""
    if not keys:
        yield from (((), batch[column]) for batch in batches)
        return
    for chunk in _coalesce_batches(batches):
        yield from split_table(chunk, keys, column)


def split_table(
    table: pa.Table, keys: list[str], column: str
) -> Iterator[tuple[tuple, pa.Array]]:
    """Group the table by `keys` and yield (group key, column values) pairs."""
    values = table[column].combine_chunks()
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        yield tuple(key.values()), values.take(row_indices.values)
