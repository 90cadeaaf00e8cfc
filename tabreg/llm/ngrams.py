"""Extract n-grams from texts and compute exact next-token counts for any number of contexts.

A context is serialized as its tokens, each followed by a space, and an n-gram as its context plus
its last token, so the two forms never collide. Hashes are only used for partitioning and for
pre-filtering lookups; equality is always decided by comparing bytes.
"""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, substring_index

from tabreg.llm.spans import (
    HASH_MULTIPLIER,
    NOT_SPACE,
    distinct,
    flatten,
    concat_ranges,
    lengths_to_offsets,
    translate,
    unflatten,
)
from tabreg.llm.staging import settings, stage
from tabreg.llm.term_sums import Batches
from tabreg.llm.texts import CHUNK_BYTES, text_chunks

# End-of-text token, also the context of a text's first word. As whitespace, it can't be a word.
BOUNDARY = "\n"

PAYLOAD_SCHEMA = "bucket bigint, n_grams bigint, n_bytes bigint, packed binary"

# N-grams are aggregated in buckets, with at least one bucket per this many tokens.
_BUCKET_TOKENS = 2**20

# Bloom filter size cap, in 64-bit slots. Saturation causes false positives, never false negatives.
_MAX_SIEVE_SLOTS = 2**20
_SLOTS_PER_ROW = 2**12

_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Terms are unique, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary#term": "false",
    # Let AQE use a shuffled hash join for partitions this small, which avoids sorting the terms.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Limit Arrow batches to a few chunks, since the JVM and the worker both hold each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}

_SPACE_BYTE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if NOT_SPACE[byte] else _SPACE_BYTE for byte in range(256)
).lower()

# Hashes per batch, chosen so that the intermediate arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 2**14


class Tokens:
    """A text chunk's tokens in one buffer, each followed by a space, so that an n-gram is a slice.

    Position 0 holds a boundary token that only serves as the first text's context.
    """

    def __init__(self, texts: pa.Array):
        empty, terminator = pa.array([b"", f" {BOUNDARY} "], pa.large_binary())
        texts = pa.concat_arrays([pa.repeat(empty, 1), texts.cast(pa.large_binary())])
        data, offsets = flatten(
            pc.binary_join_element_wise(texts.fill_null(b""), terminator, empty)
        )
        data = translate(data, _NORMALIZATION_TABLE)
        data[offsets[1:] - 2] = ord(BOUNDARY)
        in_token = data != _SPACE_BYTE
        self._data = data[1:][in_token[1:] | in_token[:-1]]
        self._bounds = np.flatnonzero(np.append(True, self._data == _SPACE_BYTE))
        self._boundaries = self._bounds.searchsorted(
            np.flatnonzero(self._data == ord(BOUNDARY))
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The source text index of each token, starting at position 1."""
        counts = np.diff(self._boundaries)
        return np.repeat(np.arange(len(counts)), counts)

    def words(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens from position 1 on as (distinct tokens, indices)."""
        unique_tokens, indices = distinct(unflatten(self._data, self._bounds[1:]))
        return pc.binary_slice(unique_tokens, 0, -1), indices

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of n-grams (`length` >= 2) with no interior boundary token."""
        is_valid = np.ones(max(len(self._bounds) - length, 0), bool)
        for offset in range(1, length - 1):
            crossing = self._boundaries - offset
            is_valid[crossing[(crossing >= 0) & (crossing < len(is_valid))]] = False
        return np.flatnonzero(is_valid)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return _word_hashes(self._data, self._bounds[:-1], np.diff(self._bounds) - 1)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-grams at `starts`, consistently with `term_hashes`."""
        parts = [
            (self._hashes[i:], power)
            for i, power in enumerate(_multiplier_powers(length))
        ]
        return _apply_in_batches(
            lambda idx: sum(h.take(idx) * power for h, power in parts), starts
        )

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the bytes of the n-grams at `starts`, with a space after each token."""
        # N-grams whose starts are equal modulo `length` are contiguous in the buffer.
        shifts = range(min(length, len(self._bounds)))
        tilings = [
            unflatten(self._data, self._bounds[shift::length]) for shift in shifts
        ]
        offsets = lengths_to_offsets(list(map(len, tilings)))
        tile_ids = starts // length
        return pa.concat_arrays(tilings).take(
            offsets.take(starts - tile_ids * length) + tile_ids
        )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter that drops most n-grams missing from a table before they are shuffled."""

    slots: np.ndarray

    @classmethod
    def of(cls, terms_df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the `term` column of a staged DataFrame."""
        size = min(terms_df.count() + 1, _MAX_SIEVE_SLOTS)

        @releasing
        def build_bitmaps(batches: Batches) -> Batches:
            slots = np.zeros(size, np.int64)
            for batch in batches:
                np.bitwise_or.at(
                    slots, *_slots_and_bits(term_hashes(batch["term"]), size)
                )
            for start in range(0, size, _SLOTS_PER_ROW):
                if (bits := slots[start : start + _SLOTS_PER_ROW]).any():
                    yield pa.record_batch({"first": [start], "bits": [bits.tobytes()]})

        def merge_bitmaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = 0
            for batch in batches:
                for bits in batch["bits"]:
                    merged |= np.frombuffer(bits.as_py(), np.int64)
            yield pa.record_batch(
                {"first": batch["first"][:1], "bits": [merged.tobytes()]}
            )

        schema = "first bigint, bits binary"
        slots = np.zeros(size, np.int64)
        bitmaps = terms_df.select("term").mapInArrow(build_bitmaps, schema)
        for start, bits in (
            bitmaps.groupBy("first").applyInArrow(merge_bitmaps, schema).collect()
        ):
            slots[start : start + _SLOTS_PER_ROW] = np.frombuffer(bits, np.int64)
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes whose n-grams might be in the table."""

        def might_contain(batch: np.ndarray) -> np.ndarray:
            slot, bits = _slots_and_bits(batch, len(self.slots))
            return self.slots.take(slot) & bits == bits

        return _apply_in_batches(might_contain, hashes)


def count_continuations(
    docs: DataFrame,
    text: Column,
    contexts: DataFrame,
    depth: int,
    n_tokens: int,
    min_count: int,
    min_top_count: int,
) -> DataFrame:
    """Count the n-grams that extend the given contexts by one token.

    Returns each n-gram's `term` and `count`, plus its context's `total` count and number of
    distinct next tokens (`followers`).

    `contexts` is a staged DataFrame of `depth`-token contexts, with columns `term` and `count`;
    `n_tokens` is the corpus token count. Every token after a context is counted. An n-gram is
    returned if it occurs at least `min_count` times and its context's most frequent n-gram at least
    `min_top_count` times. N-grams of other contexts may be returned too, also with exact counts.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, n_tokens // _BUCKET_TOKENS)
    bloom_filter = Sieve.of(contexts)
    # Skewed contexts would overflow a bucket; there are fewer of them than buckets. Their n-grams
    # are spread over negative bucket ids, each emitting its partial totals in a row with count 0.
    hot_contexts = (
        contexts.filter(col("count") > n_tokens / n_buckets).select("term").toArrow()
    )
    hot_hashes = term_hashes(hot_contexts["term"].combine_chunks())

    @releasing
    def emit_payloads(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                payloads = list(
                    _pack_payloads(
                        Tokens(batch["text"][rows]),
                        depth,
                        bloom_filter,
                        hot_hashes,
                        n_buckets,
                    )
                )
                if payloads:
                    yield pa.RecordBatch.from_pylist(payloads)

    def merge_payloads(payloads: pa.Table) -> pa.Table:
        return _merge_bucket(payloads, depth, min_count, min_top_count)

    ngram_counts = store(
        docs.select(text.alias("text"))
        .mapInArrow(emit_payloads, PAYLOAD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_payloads, "term string, count bigint, total bigint, followers bigint"
        )
    )
    stat_cols = "total", "followers"
    partials = ngram_counts.filter(col("count") == 0).groupBy(
        col("term").alias("context")
    )
    hot_totals = partials.agg(*(F.sum(name).alias(f"all_{name}") for name in stat_cols))
    return (
        ngram_counts.filter(col("count") > 0)
        .withColumn("context", ngram_context(depth))
        .join(broadcast(hot_totals), "context", "left")
        .select(
            "term",
            "count",
            *(coalesce(f"all_{name}", name).alias(name) for name in stat_cols),
        )
    )


def store(terms_df: DataFrame) -> DataFrame:
    """Stage a DataFrame of terms with compression settings tuned for text."""
    with settings(terms_df.sparkSession, _STORAGE_CONF):
        return stage(terms_df)


def releasing(step: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap `step` to release unused Arrow memory before and after it runs.

    Workers are reused across tasks and would otherwise retain their peak allocation. They also run
    garbage collection after each task, so loaded modules are frozen once to exclude them from it.
    """

    def wrapper(batches: Batches) -> Batches:
        if not gc.get_freeze_count():
            gc.freeze()
        pa.default_memory_pool().release_unused()
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def ngram_context(depth: int) -> Column:
    """Extract the `depth`-token context from the n-gram in the `term` column."""
    return concat(substring_index("term", " ", depth), lit(" "))


def _pack_payloads(
    tokens: Tokens,
    depth: int,
    bloom_filter: Sieve,
    hot_hashes: np.ndarray,
    n_buckets: int,
) -> Iterator[dict]:
    """Pre-aggregate a chunk's n-gram counts into one row per bucket to reduce shuffle cost."""
    starts = tokens.starts(depth + 1)
    context_hashes = tokens.hashes(starts, depth)
    candidates = np.flatnonzero(bloom_filter.passes(context_hashes))
    starts = starts[candidates]
    context_hashes = context_hashes[candidates]
    ngram_hashes = tokens.hashes(starts, depth + 1)
    buckets = scaled(context_hashes, n_buckets)
    hot_indices = np.flatnonzero(np.isin(context_hashes, hot_hashes))
    buckets[hot_indices] = ~scaled(ngram_hashes[hot_indices], n_buckets)

    # Sorting by context first improves payload compression. Equal n-grams separated by a hash
    # collision are emitted twice and summed when their bucket is merged.
    order = bucket_order(
        buckets, context_hashes >> 24 << 50 | ngram_hashes >> 14, n_buckets
    )
    ngrams = tokens.spell(starts[order], depth + 1)
    is_new = np.ones(len(order), bool)
    is_new[1:] = pc.not_equal(ngrams[1:], ngrams[:-1]).to_numpy(zero_copy_only=False)
    group_starts = np.flatnonzero(is_new)
    counts = np.diff(group_starts, append=len(order)).astype(np.int32)
    return pack(buckets[order[group_starts]], counts, ngrams.filter(is_new))


def bucket_order(buckets: np.ndarray, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Argsort by bucket, then by the hash prefix that fits in an int64 with bucket and index."""
    index_bits = len(buckets).bit_length()
    free_bits = 63 - n_buckets.bit_length()
    keys = buckets << free_bits | (hashes >> 64 - free_bits).view(np.int64)
    index_mask = (1 << index_bits) - 1
    return np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask


def pack(buckets: np.ndarray, values: np.ndarray, ngrams: pa.Array) -> Iterator[dict]:
    """Yield one compressed payload per bucket from bucket-sorted n-grams with one value each."""
    data, offsets = flatten(ngrams)
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1)).tolist()
    codec = pa.Codec("zstd")
    for bucket, (start, end) in zip(
        buckets[starts].tolist(), pairwise([*starts, len(buckets)])
    ):
        raw = (
            values[start:end].tobytes() + data[offsets[start] : offsets[end]].tobytes()
        )
        packed = codec.compress(raw, asbytes=True)
        yield {
            "bucket": bucket,
            "n_grams": end - start,
            "n_bytes": len(raw),
            "packed": packed,
        }


def unpack_payloads(payloads: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decompress payloads into their values and n-gram bytes, with a space after each token."""
    codec, values, data = pa.Codec("zstd"), [], []
    for payload in payloads.select(["n_grams", "n_bytes", "packed"]).to_pylist():
        raw = codec.decompress(payload["packed"], payload["n_bytes"])
        values.append(np.frombuffer(raw, dtype, payload["n_grams"]))
        data.append(np.frombuffer(raw, np.uint8, offset=values[-1].nbytes))
    return np.concatenate(values), np.concatenate(data)


def _merge_bucket(
    payloads: pa.Table, depth: int, min_count: int, min_top_count: int
) -> pa.Table:
    """Aggregate one bucket's n-gram and context counts, then apply the count thresholds."""
    counts, data = unpack_payloads(payloads, np.int32)
    token_ends = np.flatnonzero(data == _SPACE_BYTE).reshape(-1, depth + 1) + 1
    ngrams, ngram_ids = distinct(unflatten(data, np.append(0, token_ends[:, -1])))
    counts = np.bincount(ngram_ids, counts).astype(np.int64)
    contexts_and_tokens = unflatten(data, np.append(0, token_ends[:, -2:]))
    context_positions = _any_value_per_group(
        2 * np.arange(len(ngram_ids)), ngram_ids, len(ngrams)
    )
    contexts, context_ids = distinct(contexts_and_tokens.take(context_positions))
    totals = np.bincount(context_ids, counts).astype(np.int64)
    n_followers = np.bincount(context_ids)

    def build_table(
        terms: pa.Array, counts: np.ndarray, context_ids: np.ndarray
    ) -> pa.Table:
        columns = [
            terms.cast(pa.string()),
            counts,
            totals[context_ids],
            n_followers[context_ids],
        ]
        return pa.table(columns, ["term", "count", "total", "followers"])

    is_partial = payloads["bucket"][0].as_py() < 0
    keep_context = is_partial | (np.bincount(context_ids, counts >= min_top_count) > 0)
    selected = np.flatnonzero(keep_context[context_ids] & (counts >= min_count))
    result = build_table(
        pc.binary_slice(ngrams.take(selected), 0, -1),
        counts[selected],
        context_ids[selected],
    )
    if not is_partial:
        return result
    return pa.concat_tables(
        [result, build_table(contexts, np.zeros_like(totals), np.arange(len(totals)))]
    )


def _any_value_per_group(
    values: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    result = np.empty(n_groups, values.dtype)
    result[groups] = values
    return result


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Hash each term's tokens, giving the same result for the context and n-gram forms."""
    data, offsets = flatten(terms)
    is_bound = np.append(True, data == _SPACE_BYTE)
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    lengths = np.diff(bounds) - (data[bounds[1:] - 1] == _SPACE_BYTE)
    return _polynomial_hashes(
        _word_hashes(data, bounds[:-1], lengths), bounds.searchsorted(offsets)
    )


def _word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the given byte ranges of `data`, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_block(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _mix_hashes(
            blocks[starts] << np.maximum(64 - 8 * lengths, 0).view(np.uint64)
        )

    def hash_words(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = hash_block(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) // 8
        word_indices = long_words.repeat(counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = hash_block(
            starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += _polynomial_hashes(
            tail_hashes, lengths_to_offsets(counts)
        )
        return _mix_hashes(hashes)

    return _apply_in_batches(hash_words, starts, lengths)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * HASH_MULTIPLIER


def _apply_in_batches(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    split_points = range(_HASH_BATCH_SIZE, len(arrays[0]), _HASH_BATCH_SIZE)
    return np.concatenate(
        list(map(func, *(np.split(array, split_points) for array in arrays)))
    )


def _polynomial_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the values between each pair of consecutive bounds."""
    lengths = np.diff(bounds)
    powers = _multiplier_powers(lengths.max(initial=0))[
        concat_ranges(np.zeros_like(lengths), lengths)
    ]
    return np.diff(np.append(np.uint64(0), np.cumsum(values * powers))[bounds])


def _multiplier_powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, HASH_MULTIPLIER))


def scaled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each hash to the range [0, `size`) using its upper 32 bits."""
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _slots_and_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    bits = (
        1 << (hashes >> 26 & 63) | 1 << (hashes >> 20 & 63) | 1 << (hashes >> 14 & 63)
    )
    return scaled(hashes, size), bits.view(np.int64)
