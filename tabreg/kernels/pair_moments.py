"""Pairwise moments of vector elements, computed over the rows where both elements are finite.

Moments are stored in an array of shape (6, width, width), whose layers are the count, the sum of
centered products, the mean, the sum of centered squares, the minimum and the maximum. Entry [a, b]
of a layer is the statistic for element a over the rows where both a and b are finite.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARED_FIELDS = ("n", "products")
SIDE_FIELDS = ("mean", "squares", "low", "high")

# A difference is numerically reliable if it is at least this fraction of the original sum.
_MIN_REMAINDER = 1e-4


def empty_moments(width: int = 0) -> np.ndarray:
    """Return the moments of an empty set of rows."""
    moments = np.zeros((6, width, width))
    moments[-2], moments[-1] = np.inf, -np.inf
    return moments


def of_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Compute moments for a batch of vectors, which may be null, ragged or have missing values."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    width = lengths.max(initial=0)
    rows = np.full((len(vectors), width), np.nan)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    complete = np.isfinite(rows).all(axis=1)
    if complete.all():
        return _complete_moments(rows)
    return merge(
        _complete_moments(rows[complete]),
        _masked_moments(rows[~complete & (lengths > 0)]),
    )


def _complete_moments(rows: np.ndarray) -> np.ndarray:
    """Compute moments of complete rows with one matrix product, as all pairs use the same rows."""
    if not rows.size:
        return empty_moments(rows.shape[1])
    mean = rows.mean(axis=0)
    centered = rows - mean
    products = centered.T @ centered
    layers = (
        len(rows),
        products,
        mean,
        products.diagonal(),
        rows.min(axis=0),
        rows.max(axis=0),
    )
    return np.stack([layer.T for layer in np.broadcast_arrays(*layers)])


def _masked_moments(rows: np.ndarray) -> np.ndarray:
    """Compute moments of incomplete rows, using a validity mask for per-pair counts and sums."""
    if not rows.size:
        return empty_moments(rows.shape[1])
    valid = np.isfinite(rows)
    # Row indices for each column, sorted by ascending value with missing values last.
    order = np.where(valid, rows, np.inf).T.copy().argsort(axis=1)
    counts = valid.sum(axis=0)
    positions = np.arange(rows.shape[1])
    median = np.where(counts > 0, rows[order[positions, counts // 2], positions], 0.0)

    mask = valid.astype(float)
    shifted = np.where(valid, rows - median, 0.0)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    offset = sums / n.clip(1)
    products = shifted.T @ shifted - offset * sums.T
    squares = raw_squares - offset * sums
    low = _first_paired_values(rows, valid, order, np.zeros_like(counts), 1, n > 0)
    high = _first_paired_values(rows, valid, order, counts - 1, -1, n > 0)

    # Recompute pairs whose values are far from the median, due to catastrophic cancellation.
    varies = low < high
    for a, b in zip(*np.nonzero(varies & (squares < _MIN_REMAINDER * raw_squares))):
        pair = rows[:, [a, b]][valid[:, a] & valid[:, b]]
        centered_a, centered_b = (pair - pair.mean(axis=0)).T
        squares[a, b] = centered_a @ centered_a
        products[a, b] = products[b, a] = centered_a @ centered_b
    mean = median[:, None] + offset
    return np.stack(
        [n, products * (varies & varies.T), mean, squares * varies, low, high]
    )


def _first_paired_values(rows, valid, order, start, step, pair_mask) -> np.ndarray:
    """For each selected pair (a, b), scan from `start` for the first a whose row has a valid b."""
    result = np.full(pair_mask.shape, step * np.inf)
    a, b = np.nonzero(pair_mask)
    rank = start[a]
    while a.size:
        row = order[a, rank]
        matched = valid[row, b]
        result[a[matched], b[matched]] = rows[row[matched], a[matched]]
        a = a[~matched]
        b = b[~matched]
        rank = rank[~matched] + step
    return result


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    narrow, wide = sorted((left, right), key=np.shape)
    padded = empty_moments(wide.shape[1])
    padded[:, : narrow.shape[1], : narrow.shape[1]] = narrow
    n, products, mean, squares, low, high = np.stack([wide, padded], axis=1)
    weight = n[1] / n.sum(axis=0).clip(1)
    delta = mean[1] - mean[0]
    merged = (
        n.sum(axis=0),
        products.sum(axis=0) + n[0] * weight * delta * delta.T,
        mean[0] + weight * delta,
        squares.sum(axis=0) + n[0] * weight * delta * delta,
        low.min(axis=0),
        high.max(axis=0),
    )
    return np.stack(merged)


def to_pairs(groups: np.ndarray) -> dict[str, np.ndarray]:
    """Flatten a stack of equal-width moments into columns with one entry per index pair a <= b."""
    a, b = np.triu_indices(groups.shape[-1])
    layers = dict(zip(SHARED_FIELDS + SIDE_FIELDS, groups.swapaxes(0, 1)))
    columns = {"index_a": np.tile(a, len(groups)), "index_b": np.tile(b, len(groups))}
    columns |= {field: layers[field][:, a, b] for field in SHARED_FIELDS}
    for field in SIDE_FIELDS:
        columns |= {
            f"{field}_a": layers[field][:, a, b],
            f"{field}_b": layers[field][:, b, a],
        }
    return {name: values.ravel() for name, values in columns.items()}
