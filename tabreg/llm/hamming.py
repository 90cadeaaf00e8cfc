"""Link 64-bit fingerprints within a given Hamming distance, with no false negatives.

If the bits are split into `radius + 1` bands, two fingerprints within the radius match exactly on
at least one band (pigeonhole principle), so they share the bucket keyed by that band's value.
Oversized buckets are split recursively on the remaining bits. This bounds the bucket size for both
dense clusters and very large corpora.

Comparisons within a bucket are bit-sliced: a machine word holds one bit from each of 64
fingerprints, so a few bitwise operations update 64 distances.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, lit, size

from tabreg.llm.spans import chunk_slices, concat_ranges, lengths_to_offsets
from tabreg.llm.staging import stage
from tabreg.operators.skew import salted_join
from tabreg.runtime import local_frame

MAX_BUCKET_SIZE = 1024

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)

# Number of fingerprints a task compares at a time.
_CHUNK_SIZE = 8192


def link_close_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return `(fingerprint, linked)` edges that connect fingerprints within `radius` bits.

    The edges form the same connected components as the full set of close pairs, but each bucket
    emits at most one edge per member. The input's `fingerprint` column must be distinct.
    """
    if not 0 <= radius < _BITS or max_bucket_size < 2**radius:
        raise ValueError(
            f"a radius of {radius} can't be searched in buckets of {max_bucket_size}"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            sizes = buckets.value_lengths().to_numpy()
            for chunk in chunk_slices(sizes, _CHUNK_SIZE):
                members = buckets[chunk].flatten().to_numpy()
                pairs = find_close_pairs(members.view(np.uint64), sizes[chunk], radius)
                roots = members[_find_roots(len(members), *pairs)]
                non_root = roots != members
                yield pa.record_batch(
                    {"fingerprint": members[non_root], "linked": roots[non_root]}
                )

    buckets = reduce(
        DataFrame.union, _bounded_buckets(fingerprints, radius, max_bucket_size)
    )
    return buckets.mapInArrow(build_edges, "fingerprint bigint, linked bigint")


def _bounded_buckets(
    fingerprints: DataFrame, radius: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield each split level's buckets of 2 to `max_size` fingerprints as `members` arrays."""
    keys = ["layout", "fixed_bits"]
    members = fingerprints.select("fingerprint", lit(0).alias("parent"))
    masks = {0: 0}
    while masks:
        refined = [
            (parent, mask)
            for parent in masks
            for mask in _refine_mask(masks[parent], radius)
        ]
        rows = [(layout, parent, mask) for layout, (parent, mask) in enumerate(refined)]
        layouts = local_frame(
            members.sparkSession, rows, "layout int, parent int, mask bigint"
        )
        members = members.join(broadcast(layouts), "parent").selectExpr(
            "fingerprint", "layout", "fingerprint & mask AS fixed_bits"
        )
        oversized = stage(
            members.groupBy(*keys).count().filter(col("count") > max_size)
        )
        layouts_to_split = oversized.select("layout").distinct().collect()
        masks = {row.layout: refined[row.layout][1] for row in layouts_to_split}
        within_limit = members
        if masks:
            salt_source = col("fingerprint")
            tagged = stage(
                salted_join(members, oversized, keys, salt_source, "left", oversized)
            )
            within_limit = tagged.filter("count IS NULL")
            members = tagged.filter("count > 0").selectExpr(
                "fingerprint", "layout AS parent"
            )
        grouped = within_limit.groupBy(*keys).agg(
            collect_list("fingerprint").alias("members")
        )
        yield grouped.filter(size("members") > 1).select("members")


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return `radius + 1` signed masks, each extending `mask` by one band of its unset bits."""
    bit_values = [*(1 << bit for bit in range(_BITS - 1)), -(1 << (_BITS - 1))]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs that share a bucket and differ in at most `radius` bits.

    Buckets are stored contiguously. Each fingerprint is compared with the 64-lane blocks that hold
    the preceding members of its bucket.
    """
    planes = _bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    starts = np.repeat(lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    n_blocks = np.where(
        indices > starts, (indices - 1) // _LANES - starts // _LANES + 1, 0
    )
    query, block = np.repeat(indices, n_blocks), concat_ranges(
        starts // _LANES, n_blocks
    )
    low = np.maximum(starts[query] - _LANES * block, 0).astype(np.uint64)
    high = np.minimum(query - _LANES * block, _LANES).astype(np.uint64)
    close = _ALL_LANES >> (_LANES - (high - low)) << low

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    digits = [
        np.full(len(query), _ALL_LANES * (bias >> i & 1)) for i in range(n_digits)
    ]
    for bit in range(0, _BITS, 2):
        bits = fingerprints[query] >> bit
        diff0 = planes[bit][block] ^ -(bits & 1)
        diff1 = planes[bit + 1][block] ^ -(bits >> 1 & 1)
        # A carry-save adder accumulates two bit planes per iteration.
        half_sum = digits[0] ^ diff0
        digits[0], carry = half_sum ^ diff1, digits[0] & diff0 | half_sum & diff1
        for i in range(1, n_digits):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        close &= ~carry
        if not close.all():
            active = np.flatnonzero(close)
            query, block, close, *digits = (
                arr[active] for arr in (query, block, close, *digits)
            )

    hits = np.flatnonzero(np.unpackbits(close.view(np.uint8), bitorder="little"))
    return query[hits // _LANES], block[hits // _LANES] * _LANES + hits % _LANES


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that `planes[b][k]` holds bit b of block k's 64 members."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    return (
        np.packbits(bits.T.ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(_BITS, -1)
    )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges `(left, right)`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
