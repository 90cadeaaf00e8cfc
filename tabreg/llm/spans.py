"""Split the texts of an Arrow batch into spans within a task, without a Python object per span."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class RaggedArray:
    """Flattened spans of a batch of texts: text i has `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each span's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and the indices into them."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer plus offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate(spans: RaggedArray) -> pa.Array:
    """Concatenate each text's spans into one byte string."""
    data, offsets = flatten(spans.values)
    return unflatten(data, offsets[spans.bounds])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_runs(texts: pa.Array, byte_mask: bytes = NOT_SPACE) -> RaggedArray:
    """Extract the maximal runs of bytes selected by `byte_mask`. Splits on whitespace by default."""
    data, offsets = flatten(texts)
    is_match = translate(data, byte_mask).view(bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_match[1:] != is_match[:-1]
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(is_match[split_offsets[:-1]])
    bounds = np.searchsorted(run_indices, np.searchsorted(split_offsets, offsets))
    return RaggedArray(unflatten(data, split_offsets).take(run_indices), bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive spans to offsets, from 0 to the total length."""
    return np.append(0, np.cumsum(lengths))


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between each pair of consecutive bounds."""
    return np.diff(lengths_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each one's last row, is below `limit`."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))
